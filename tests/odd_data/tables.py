"""Synthetic stored tables with low-cardinality columns, so ties, duplicates and boundary values are common."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from pollhouse.schemas import get_table_schema
from tests.odd_data.json_text import INVALID_DOCUMENTS, to_fuzzed_json
from tests.odd_data.responses import START_TIME

_TEXTS = [
    "Heist",
    "heist",
    "Heist ",
    "",
    "Ärger 😀",
    "Admiral's Last Toast",
    'say "hi" \\\n',
]


def _time(random: Random, step: timedelta, num_steps: int) -> datetime:
    return (
        START_TIME
        - step * random.randrange(-2, num_steps)
        + timedelta(microseconds=random.choice([0, 0, 0, 1, -1, 500000]))
    )


def _generate_rows(
    random: Random,
    table: str,
    count: int,
    **choices: list | range | Callable[[], object],
) -> list[dict]:
    """Generate rows from per-column ``choices`` or per-type defaults, with some nulls and repeated values."""
    defaults_by_type = {
        "bigint": [0, 1, 5, 50, -3],
        "double": [0.0, 55.5],
        "string": _TEXTS,
        "boolean": [True, False],
        "timestamp_ntz": lambda: _time(random, timedelta(hours=12), 80),
    }
    rows = []
    for _ in range(count):
        row = {}
        for field in get_table_schema(table):
            source = (
                choices.get(field.name)
                or defaults_by_type[field.dataType.simpleString()]
            )
            is_null = field.nullable and random.random() < 0.12
            row[field.name] = (
                None
                if is_null
                else source() if callable(source) else random.choice(source)
            )
        rows.append(row)
    return rows


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return random.sample(
        rows + random.choices(rows, k=len(rows) // 20), len(rows) + len(rows) // 20
    )


def crime_rows(random: Random) -> list[dict]:
    rows = _generate_rows(
        random,
        "crime_rows",
        2500,
        faction_id=[1] * 30 + [2, 3] * 15 + [4, 5, 20, 21],
        server_timestamp=[
            START_TIME,
            START_TIME - timedelta(hours=1),
            START_TIME - timedelta(hours=1, microseconds=1),
        ],
        id=range(130),
        difficulty=range(12),
        status=["Successful"] * 5
        + ["Recruiting"] * 3
        + ["Planning", "Failure", "successful"],
        created_at=lambda: _time(random, timedelta(days=3.5), 40),
        slots_position=["Lookout", "Muscle", ""],
        slots_user_id=[*range(40), *[None] * 8],
        slots_user_progress=[0.0, 55.5, 100.0] * 5 + [nan, 100.5],
        slots_crime_pass_rate=[0, 50, 79, 80, 80, 90, 100, 140, -1],
        slots_item_requirement_id=range(12),
        rewards_items_id=range(12),
        rewards_money=[0, -5, 1, 5, 25, 1001, 3_000_000_015],
        rewards_payout_type=["balance", "balance", "Balance", "wallet", ""],
        rewards_payout_percentage=[0, 10, 33, 50, 70, 100, 120, -10],
    )
    stale_rows = [
        {**row, "faction_id": 22, "server_timestamp": START_TIME - timedelta(days=30)}
        for row in rows[:6]
    ]
    return _add_duplicates(random, rows + stale_rows)


def faction_members(random: Random) -> list[dict]:
    choices = {
        "faction_id": [1, 1, 2, 3, 4, 30],
        "id": range(45),
        "level": range(100),
        "days_in_faction": range(900),
    }
    return _add_duplicates(
        random,
        _generate_rows(
            random, "faction_members", 160, is_in_oc=[False] * 4 + [True], **choices
        ),
    )


def member_history(random: Random) -> list[dict]:
    rows = _generate_rows(
        random,
        "member_history",
        1200,
        faction_id=[1] * 12 + [*range(2, 14)],
        server_timestamp=lambda: START_TIME
        - timedelta(minutes=10) * random.randrange(40),
        member_id=range(6),
        name=["Ash"] * 12 + ["ash"],
        level=[1] * 12 + [2],
        position=["Chief"],
    )
    return _add_duplicates(random, rows)


def _generate_poll_time(random: Random) -> datetime:
    return random.choice(
        [
            _time(random, timedelta(hours=6), 240),
            _time(random, timedelta(seconds=45), 240),
        ]
    )


def faction_basic(random: Random) -> list[dict]:
    choices = {
        "id": [1] * 40 + [*range(2, 30)],
        "server_timestamp": lambda: _generate_poll_time(random),
    }
    return _add_duplicates(
        random, _generate_rows(random, "faction_basic", 900, **choices)
    )


def faction_currency(random: Random) -> list[dict]:
    choices = {
        "faction_id": [1] * 20 + [2, 3, 4, 40],
        "server_timestamp": lambda: _generate_poll_time(random),
    }
    return _add_duplicates(
        random,
        _generate_rows(
            random,
            "faction_currency",
            900,
            money=[0, 69, 70, 100, 130, 131, -100],
            **choices,
        ),
    )


def item_catalog(random: Random) -> list[dict]:
    return _add_duplicates(
        random, _generate_rows(random, "item_catalog", 20, id=range(10))
    )


def run_log(random: Random) -> list[dict]:
    event_ids = iter(random.sample(range(10**6), 1500))
    metrics = {
        "upload_size": 40,
        "table_name": "a.b.c",
        "api_latency": 0.25,
        "schema_valid": True,
        "retries": [1, 2],
    }
    metrics |= {"régions": ["a"], "龍": {"ç": 1}}
    error_messages = [
        "GET /x?key=abc def&y=1 key=",
        "key=\nspare",
        "a" * 35,
        "no default for spares",
        "k3yk3yk3yk3yk3yk!",
        "*** ok",
    ]
    rows = _generate_rows(
        random,
        "run_log",
        1500,
        event_id=lambda: next(event_ids),
        logged_at=lambda: random.choice(
            [
                _time(random, timedelta(minutes=5), 40),
                _time(random, timedelta(seconds=10), 30),
            ]
        ),
        collector_id=[1] * 10 + [*range(2, 10)],
        endpoint=["v2_world_items"] * 4
        + [f"v2_user_{user_id}" for user_id in range(1, 5)]
        + ["unplanned"],
        event_type=["endpoint_completion"] * 8
        + ["endpoint_error", "Endpoint_Completion"],
        success=[True, True, False],
        duration_seconds=[0.5, 12.25, 300.0, 300.0, 301.0, 900.0, nan, inf, -inf],
        error_text=error_messages,
        metrics=lambda: random.choice(
            [to_fuzzed_json(random, metrics, 0.3)] * 9
            + [random.choice(INVALID_DOCUMENTS)]
        ),
    )
    return _add_duplicates(random, rows)


_RECORD = {
    **dict.fromkeys(
        ["server_timestamp", "created_at", "executed_at", "last_action_timestamp"],
        "2025-03-09T02:30:00",
    ),
    **dict.fromkeys(
        [
            "id",
            "level",
            "days_in_faction",
            "life_current",
            "difficulty",
            "rewards_money",
        ],
        7,
    ),
    **dict.fromkeys(["name", "status", "position", "Name"], "Text"),
    **dict.fromkeys(["is_in_oc", "is_repeat"], True),
    **dict.fromkeys(["value", "slots_user_progress", "né"], 1.5),
    "timestamp": "2025-03-09",
    "Sync_TimeStamp": 1741487400,
    "tags": ["a"],
}


def schema_versions(random: Random) -> list[dict]:
    field_types = [
        "STRING",
        "INTEGER",
        "integer",
        "FLOAT",
        "BOOLEAN",
        "TIMESTAMP",
        "DATETIME",
        "DATE",
        "TIME",
        None,
    ]

    def generate_field() -> dict:
        return {
            "name": random.choice(
                [
                    *_RECORD,
                    *["id", "name", "created_at"] * 6,
                    None,
                    "",
                    "9lives",
                    "id\n",
                    "né",
                ]
            ),
            "type": random.choice(field_types * 4 + ["INT64", "TEXT", " STRING"]),
            "mode": random.choice(
                ["REQUIRED", "required", "NULLABLE", "REPEATED", None] * 6
                + ["OPTIONAL"]
            ),
            "description": random.choice(
                [None, "", "It's a field", "😀" * 1024, "x" * 1025]
            ),
        }

    schemas = [
        [generate_field() for _ in range(random.randint(0, 6))] for _ in range(40)
    ]
    version_ids = iter(random.sample(range(120), 120))
    return _generate_rows(
        random,
        "schema_versions",
        120,
        version_id=lambda: next(version_ids),
        table_name=["a", "a", "A", "b"],
        proposed_at=lambda: _time(random, timedelta(minutes=20), 12),
        field_list=lambda: random.choice(
            [random.choice(schemas), random.sample(schemas[0], len(schemas[0]))]
        ),
    )


def staged_records(random: Random) -> list[dict]:
    record_ids = iter(random.sample(range(10**6), 2000))

    def generate_record_json() -> str | None:
        is_invalid = random.random() < 0.08
        return (
            random.choice([*INVALID_DOCUMENTS, "{}", "{}"])
            if is_invalid
            else to_fuzzed_json(random, _RECORD, random.choice([0.02, 0.5]))
        )

    rows = _generate_rows(
        random,
        "staged_records",
        2000,
        record_id=lambda: next(record_ids),
        row_id=["", *map(str, range(300))],
        dataset=["members", "crimes", "readings"] * 5 + ["Members", "../odd *", ""],
        version_id=range(125),
        staged_at=lambda: datetime(2025, 5, 30)
        + timedelta(hours=random.randint(-5, 5)),
        record_json=generate_record_json,
    )
    return _add_duplicates(random, rows)


def backup_objects(random: Random) -> list[dict]:
    prefixes = [
        "backups/2025/03/",
        "backups/2025/02/01/",
        "backups/",
        "backups//",
        "backups/ü/",
        "Backups/",
        "backups_old/",
    ]
    object_ids = iter(range(500))
    return _generate_rows(
        random,
        "backup_objects",
        500,
        object_path=lambda: f"{random.choice(prefixes)}{next(object_ids)}{random.choice(['.gz'] * 30 + ['/'])}",
        table_name=["a"] * 10 + ["b", "b", "B", ""],
        created_at=lambda: _time(random, timedelta(hours=13), 260),
        size_bytes=[0, -1, 49, 50, 100, 101],
    )


def collector_configs(random: Random, endpoints: list[str]) -> list[dict]:
    frequencies = [
        "PT15M",
        "PT1H",
        "P1D",
        "PT12H",
        "PT90M",
        "PT30S",
        "PT61S",
        "P1Y2M3DT4H5M6S",
        "P1DT",
        "PT005M",
        None,
    ]
    frequencies += [
        "P",
        "PT0S",
        "pt5m",
        "P1W",
        "PT5M\n",
        "P1H",
        "",
        "P1000Y",
        "P1001Y",
        f"PT{2**63 - 1}S",
        f"P{10**12}Y",
    ]

    def generate_endpoint_entry(name: str | None) -> dict:
        return {
            "name": name,
            "url": random.choice(
                [
                    "https://a.example/x",
                    "https://a.example/x?y=1",
                    "https://a.example?key=1",
                ]
                * 8
                + ["", None]
            ),
            "table_name": random.choice(
                [f"p.d.{name}", "p.d.shared"] * 20 + ["p.d", "p..t", "a.b.c.d", None]
            ),
            "frequency": random.choice(frequencies),
            "storage_mode": random.choice(
                ["append", "replace", None] * 8 + ["Replace", ""]
            ),
            "api_key": random.choice([None, "default"] * 10 + ["spare", ""]),
            "max_retries": random.choice([None, 0, 3]),
            "retry_delay": random.choice([None, 60]),
            "use_time_windows": random.choice([None, True]),
        }

    def generate_config(collector_id: int) -> dict:
        endpoint_names = [
            *endpoints,
            *random.choices(
                [*endpoints, None, "", "faction", "user_faction_1_crimes"], k=40
            ),
            None,
            "",
        ]
        defaults = {
            "max_retries": 5,
            "retry_delay": None,
            "rate_limit": random.choice([None, 2, 5]),
            "timeout": 30,
        }
        return {
            "collector_id": collector_id,
            "key_names": random.choice(
                [["default", "spare"], [None, "", "spa", "default", "*"]]
            ),
            "defaults": {
                **defaults,
                "max_pages": [None, 0, 1, 2, 3, -1][collector_id - 1],
            },
            "endpoints": [
                generate_endpoint_entry(name)
                for name in random.sample(endpoint_names, len(endpoint_names) - 5)
            ],
        }

    null_settings = {"key_names": None, "defaults": None}
    return [
        *map(generate_config, range(1, 7)),
        {**generate_config(1), "collector_id": 7, **null_settings},
        {"collector_id": 8, "endpoints": None, **null_settings},
    ]


INDEPENDENT_TABLE_GENERATORS = {
    generator.__name__: generator
    for generator in (
        crime_rows,
        faction_members,
        member_history,
        faction_basic,
        faction_currency,
        item_catalog,
        run_log,
        schema_versions,
        staged_records,
        backup_objects,
    )
}
