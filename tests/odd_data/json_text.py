"""Generate fuzzed JSON text, including edge cases that ``json.dumps`` cannot produce."""

from __future__ import annotations

import json
from random import Random

EDGE_CASE_NUMBERS = """
    0 -0 -0.0 1 2 -7 12.0 12.50 0.5 -0.5 -3.9 1e3 1E+2 1.5e1 25e-1 1e-400 1e30 0.0 0e0 0.125 2.675
    9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809 9007199254740993
    9223372036854775807.9 9.007199254740993e15 0.99999999999999999999999 253402300799 253402300800 -62135596801
    1748886224.25 1748886224.123456 1.748886224e9 123456789012345678901234567890123456789012345
""".split()

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "12",
        " 12 ",
        "+5",
        "-9",
        "007",
        "12.75",
        "1e2",
        "\t12",
        "12\n",
        "1.",
        ".5",
        "1,200",
        "NaN",
        "inf",
        "١٢",
    ),
    *(
        "1748886224",
        "1748886224.5",
        "0",
        "9223372036854775808",
        "true",
        "TRUE",
        " true",
        "Yes",
        "1",
        "no",
        "null",
    ),
    *(
        '{"id": 1}',
        "[1]",
        'say "1.50", \\',
        ":12.0,",
        "naïve 龍 😀",
        "two\nlines",
        "${java.version}",
        "Unknown",
    ),
    *(
        "2025-03-09",
        "2025-02-30",
        "0000-01-01",
        "2024-02-29T23:59:59",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00Z",
    ),
    *(
        "2025-06-01T10:00:00.5+05:30",
        "2025-06-01T10:00:00.123456-23:59",
        "2025-06-01T10:00:00.1234567",
        "2025-6-1",
    ),
    *(
        "2025-06-01T24:00:00",
        "2025-06-01T10:00",
        " 2025-06-01",
        "2025-06-01\n",
        "10:20:30",
        "23:59:60",
        "1500-02-28",
    ),
]

EDGE_CASE_VALUES = [
    *EDGE_CASE_NUMBERS,
    *map(json.dumps, EDGE_CASE_STRINGS),
    *["null", "true", "false", "[]", "{}"] * 4,
    *(
        "[3, 4]",
        '["7.5"]',
        "[null]",
        "[[1]]",
        "[{}]",
        '{"z": 1.50, "a": [null, {"7": true}]}',
        '{"id": 5}',
    ),
]

INVALID_DOCUMENTS = [
    None,
    "",
    "null",
    "[1, 2]",
    '"text"',
    "<html>",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{}',
    "{'a': 1}",
]
INVALID_DOCUMENTS += [
    '{"a": 1},"x"',
    '{"a": 1}]',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1.50.0}',
    "{1.0: 2}",
    '{"a": 1,}',
]
INVALID_DOCUMENTS += ['{"a": "\\é"}', '{"a": "\\u00e"}', '{"a": é}']


def to_fuzzed_json(rng: Random, value: object, fuzz_rate: float) -> str:
    """Serialize ``value`` as JSON, randomly replacing, omitting or duplicating entries according to ``fuzz_rate``."""

    def fuzz_child(child: object) -> str:
        return (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < fuzz_rate
            else to_fuzzed_json(rng, child, fuzz_rate)
        )

    whitespace = rng.choice(["", "", " ", "\n  "])
    if isinstance(value, list):
        return (
            f"[{whitespace}{f',{whitespace}'.join(map(fuzz_child, value))}{whitespace}]"
        )
    if not isinstance(value, dict):
        return json.dumps(value, ensure_ascii=rng.random() < 0.5)
    members = []
    for key, child in value.items():
        copies = rng.choices([0, 1, 2], [fuzz_rate, 1, fuzz_rate / 2])[0]
        members += [
            f"{json.dumps(key)}{whitespace}:{whitespace}{fuzz_child(child)}"
            for _ in range(copies)
        ]
    rng.shuffle(members)
    return f"{{{whitespace}{f',{whitespace}'.join(members)}{whitespace}}}"
