"""Table-driven tests for scalar functions. The API keys in the masking tests are fake."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pollhouse.functions import (
    durations,
    endpoints,
    masking,
    numbers,
    sql,
    times,
    tokens,
)
from pollhouse.functions.json_values import (
    Json,
    extract_member_json,
    parse_object,
    with_json,
)
from tests.odd_data.json_text import INVALID_DOCUMENTS, EDGE_CASE_NUMBERS
from tests.support import create_df


def apply(spark, function, inputs, data_type="string"):
    df = create_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return dict(with_json(df, "result", function("given")).collect())


def apply_json_function(spark, function, inputs):
    """Parse each JSON input, apply ``function`` to its ``Json`` value, and return the results keyed by input."""
    df = create_df(
        spark,
        "given string, text string",
        [(value, f'{{"v": {value}}}') for value in inputs],
    )
    parsed_df = with_json(df, "document", parse_object("text"))
    return dict(
        parsed_df.selectExpr("given", function(Json("document")["v"])).collect()
    )


TEXT_CASES = {
    numbers.to_integer: {
        " +12 ": 12,
        "-3.9": -3,
        "1.5e1": 15,
        "1e-999999999": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e999999999",
                "",
                "NaN",
                "1,200",
                "12\n",
                ".5",
                "١٢",
                None,
            ]
        ),
    },
    numbers.to_double: {
        " 1e3 ": 1000.0,
        "-0.25": -0.25,
        **dict.fromkeys(["inf", "NaN", "1d", "0x10"]),
    },
    numbers.to_id: {
        "7": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["0", "07", "-1", "1" * 19, " 7"]),
    },
    numbers.is_whole: {
        "12.0": True,
        "1.5e1": True,
        "100e-2": True,
        "-0.0e-9": True,
        "12.5": False,
        "1e-400": False,
    },
    times.from_iso: {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500000),
        "2025-01-01T01:00:00+05:30": datetime(2024, 12, 31, 19, 30),
        "2025-01-01T01:00:00-00:30": datetime(2025, 1, 1, 1, 30),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2025-01-01T24:00:00",
                "2025-01-01Z",
                "0001-01-01T00:00:00+01:00",
                "today",
            ]
        ),
    },
    times.from_unix_seconds: {
        "-1": datetime(1969, 12, 31, 23, 59, 59),
        "1741487400.0000016": datetime(2025, 3, 9, 2, 30, 0, 2),
        "253402300799.999999": datetime.max,
        "-62135596800": datetime.min,
        **dict.fromkeys(["253402300800", "-62135596800.000001", "1e30", "soon"]),
    },
    durations.duration_seconds: {
        "PT15M": 900,
        "PT1H30M": 5400,
        "P1DT12H": 129600,
        "P1M": 30 * 86400,
        "P1Y2M3DT4H5M6S": (365 + 60 + 3) * 86400 + 4 * 3600 + 306,
        **dict.fromkeys(
            [
                "",
                "P",
                "PT",
                "PT0S",
                "15M",
                "P1H",
                "PT1D",
                "PT-5M",
                "PT1.5H",
                "pt5m",
                f"P{10**12}Y",
                None,
            ]
        ),
    },
    endpoints.endpoint_type: {
        "v2_faction_7_crimes": "crimes",
        "Items_Faction_7_Basic": "basic",
        "user_faction_7_feuds": "user",
        "items_faction": "items",
        "user_items": "user",
        **dict.fromkeys(["v2_faction_7_feuds", "faction", "", None]),
    },
    endpoints.request_url: {
        "https://a.example/x": "https://a.example/x?key={API_KEY}",
        "https://a.example/x?y=1": "https://a.example/x?y=1&key={API_KEY}",
        "https://a.example/x?key=1": "https://a.example/x?key=1",
        **dict.fromkeys(["", None]),
    },
}

TOKEN_CASES = {
    tokens.text: {
        '" a "': " a ",
        "12.50": "12.50",
        "true": "true",
        '"[1]"': "[1]",
        "[1]": None,
        "{}": None,
        "null": None,
    },
    tokens.flag: {
        "true": True,
        "2": True,
        '"YES"': True,
        '"2"': False,
        '"false"': False,
        "0.0": False,
        "[true]": False,
    },
    tokens.json_integer: {
        "-12": -12,
        "12.0": None,
        "1e2": None,
        '"12"': None,
        "9223372036854775808": None,
    },
    tokens.whole_integer: {
        "12.0": 12,
        "1e2": 100,
        '" -7 "': -7,
        '"12.0"': None,
        "12.5": None,
        "true": None,
    },
    tokens.integer_or_boolean: {
        "true": 1,
        "false": 0,
        '"123.45"': 123,
        '"true"': None,
        "[1]": None,
    },
    tokens.api_time: {
        "1.5": datetime(1970, 1, 1, 0, 0, 1, 500000),
        '"1"': None,
        "0": None,
        "-1": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function_returns_expected_values(spark, function):
    assert apply(spark, function, TEXT_CASES[function]) == TEXT_CASES[function]


@pytest.mark.parametrize(
    "function", TOKEN_CASES, ids=lambda function: function.__name__
)
def test_token_function_returns_expected_values(spark, function):
    cases = TOKEN_CASES[function]
    assert (
        apply_json_function(
            spark,
            lambda value: sql.bind("token", value.token, function("token")),
            cases,
        )
        == cases
    )


def test_json_parsing_preserves_number_formatting(spark):
    literals = [
        *EDGE_CASE_NUMBERS,
        "0." + "1" * 45,
        "1" * 20 + "." + "1" * 20,
        "0.0000001",
        "100",
    ]
    assert apply_json_function(spark, lambda value: value.text, literals) == {
        number: number for number in literals
    }


def test_json_parsing_preserves_numeric_strings(spark):
    values = ['["1.50]",1.50,"\\",2.0,","\\\\",3.0]', '{"1.0,":1e3}']
    assert apply_json_function(spark, lambda value: value.json, values) == {
        value: value for value in values
    }


@pytest.mark.parametrize("ensure_ascii", [True, False])
def test_special_characters_round_trip_in_keys_and_strings(spark, ensure_ascii):
    texts = [
        "naïve 龍 😀",
        "\\é",
        "\\u00e9",
        "\\\\u00e9é",
        "\x7f",
        "\x7f#1.50",
        "\x7f00e9",
        '"é"\n\0',
        "~\x80",
    ]
    cases = {
        json.dumps({text: text}, ensure_ascii=ensure_ascii): text for text in texts
    }
    parsed_tokens = apply_json_function(spark, lambda value: value.member_tokens, cases)
    assert parsed_tokens == {
        document: {text: ("string", text)} for document, text in cases.items()
    }
    serialized = apply_json_function(spark, lambda value: value.json, cases)
    assert all(
        json.loads(serialized[document]) == {text: text}
        for document, text in cases.items()
    )


def test_large_documents_are_parsed_without_truncation(spark):
    value = (
        "[" + ",".join(['"a\\"b"', "1"] * 100_000) + ',"' + "\\n" * 100_000 + '",1.50]'
    )
    assert apply_json_function(spark, lambda parsed: parsed.json, [value]) == {
        value: value
    }


def test_parse_object_accepts_only_a_single_complete_object(spark):
    is_valid = apply(
        spark,
        lambda column: f"{parse_object(column)} IS NOT NULL",
        [*INVALID_DOCUMENTS, " {}\n"],
    )
    assert [text for text in is_valid if is_valid[text]] == [" {}\n"]


def test_duplicate_json_key_uses_last_value(spark):
    text = '{"a": [0], "a": {"z": 1.50, "b": 2}}'
    assert apply_json_function(spark, lambda value: value["a"]["b"].text, [text]) == {
        text: "2"
    }
    assert apply(spark, lambda column: extract_member_json(column, "'a'"), [text]) == {
        text: '{"z":1.50,"b":2}'
    }


def test_cron_schedules(spark):
    cases = {
        59: None,
        900: "*/15 * * * *",
        3600: "0 * * * *",
        5400: "*/90 * * *",
        43200: "0 */12 * * *",
        86400: "0 0 * * *",
        None: None,
    }
    assert apply(spark, durations.cron_schedule, cases, "bigint") == cases


def test_time_functions_ignore_session_time_zone(spark):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30, 15, 120000)

    def build_time_struct(column):
        starts = [
            times.period_start(column, period) for period in (times.HOUR, times.WEEK)
        ]
        return f"struct({', '.join(starts)}, {times.to_iso(column)}, {times.from_instant(times.to_instant(column))})"

    result = apply(spark, build_time_struct, [new_york_dst_gap], "timestamp_ntz")[
        new_york_dst_gap
    ]
    assert result == (
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 3),
        "2025-03-09T02:30:15.120000",
        new_york_dst_gap,
    )


@pytest.mark.parametrize(
    ("dividend", "divisor", "expected"),
    [
        (5, 2, 3),
        (-5, 2, -3),
        (5, -2, -3),
        (-5, -2, 3),
        (7, 3, 2),
        (1, 0, None),
        (2**63 - 1, 1, 2**63 - 1),
    ],
)
def test_rounded_quotient(spark, dividend, divisor, expected):
    assert (
        spark.sql(
            f"SELECT {numbers.rounded_quotient(str(dividend), str(divisor))}"
        ).first()[0]
        == expected
    )


def test_masking_rules_are_applied_in_order(spark):
    cases = {
        "GET /x?key=a b\nc&y=1": "GET /x?key=***&y=1",
        "the spares ran out": "the ***s ran out",
        "a" * 35: "******aaa",
        "0123456789spare0123456789": "0123456789***0123456789",
        "key=": "key=",
    }
    assert (
        apply(
            spark,
            lambda column: masking.mask_secrets(column, "array(NULL, '', 'spare')"),
            cases,
        )
        == cases
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${java.version}", "a`b.c", "two\nlines"]
)
def test_sql_literal_escapes_special_characters(spark, text):
    assert spark.range(1).select(F.expr(sql.literal(text))).first()[0] == text
