"""Synthetic raw API responses for every endpoint, including missing, duplicate, extra and malformed responses."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from random import Random

from tests.odd_data.json_text import INVALID_DOCUMENTS, to_fuzzed_json

# This hour falls in New York's DST gap, which exposes any dependency on the session time zone.
START_TIME = datetime(2025, 3, 9, 2, 0)

_ERROR_PAYLOADS = [
    '{"error": {"code": 5, "error": "Too many requests"}}',
    '{"error": {"code": 5.0, "error": 7}}',
    '{"error": {"code": "5"}, "_metadata": {"next": "x"}}',
    '{"error": "Down"}',
    '{"error": null, "money": 1}',
    "{}",
    '{"data": {}, "money": 1}',
]
_EDGE_CASE_KEYS = ["0", "07", "guest", "", "-1", "1" * 19, "9" * 18, "4\n"]


def _generate_epoch_seconds(random: Random) -> int:
    return random.choice([0, *[1741485600 + random.randrange(10**6)] * 5])


def _generate_records(
    random: Random, make_record: Callable[[Random], dict], max_records: int
) -> list[dict]:
    return [make_record(random) for _ in range(random.randint(0, max_records))]


def _generate_records_by_id(
    random: Random, make_record: Callable[[Random], dict]
) -> dict:
    return {
        random.choice([*map(str, range(1, 13))] * 2 + _EDGE_CASE_KEYS): record
        for record in _generate_records(random, make_record, 6)
    }


def _generate_crime(random: Random) -> dict:
    def generate_slot(_: Random) -> dict:
        return {
            "position": random.choice(["Lookout", "Muscle"]),
            "item_requirement": {
                "id": random.randint(1, 9),
                "is_reusable": True,
                "is_available": False,
            },
            "user": {
                "id": random.randint(1, 9),
                "joined_at": _generate_epoch_seconds(random),
                "progress": 12.25,
            },
            "success_chance": 60,
            "checkpoint_pass_rate": random.randint(0, 100),
        }

    return {
        "id": random.randint(1, 12),
        "name": random.choice(["Heist", "Swindle"]),
        "difficulty": random.randint(1, 10),
        "status": random.choice(["Planning", "Successful"]),
        **{
            f"{stage}_at": _generate_epoch_seconds(random)
            for stage in ("created", "planning", "executed", "ready", "expired")
        },
        "slots": _generate_records(random, generate_slot, 2),
        "rewards": {
            "money": random.randrange(10**10),
            "respect": 5,
            "items": _generate_records(
                random, lambda _: {"id": random.randint(1, 9), "quantity": 2}, 2
            ),
            "payout": {
                "type": "balance",
                "percentage": 80,
                "paid_by": 3,
                "paid_at": _generate_epoch_seconds(random),
            },
        },
    }


def _generate_member(random: Random) -> dict:
    return {
        "id": random.randint(1, 12),
        "name": f"Member {random.randint(1, 99)}",
        **{key: random.randint(1, 99) for key in ("level", "days_in_faction")},
        **{key: key for key in ("revive_setting", "position")},
        **{
            key: random.random() < 0.5
            for key in ("is_revivable", "is_on_wall", "is_in_oc", "has_early_discharge")
        },
        "last_action": {
            "status": "Idle",
            "timestamp": _generate_epoch_seconds(random),
            "relative": "2 hours ago",
        },
        "status": {
            "description": "Fine",
            "details": "Resting",
            "state": "Okay",
            "until": _generate_epoch_seconds(random),
        },
        "life": {"current": 10, "maximum": 20},
    }


def _generate_item(random: Random) -> dict:
    def generate_int_fields(*keys: str) -> dict:
        return {key: random.randint(1, 99) for key in keys}

    return {
        **generate_int_fields("id", "circulation"),
        **{
            key: key
            for key in (
                "name",
                "description",
                "effect",
                "requirement",
                "image",
                "type",
                "sub_type",
            )
        },
        **{
            key: random.random() < 0.5
            for key in ("is_masked", "is_tradable", "is_found_in_city")
        },
        "value": {
            "vendor_country": "Far",
            "vendor_name": "Shop",
            **generate_int_fields("buy_price", "sell_price", "market_price"),
        },
        "details": {
            "coverage_name": "Head",
            "coverage_value": 12.5,
            "category": "Melee",
            "stealth_level": 3.25,
            "base_stats": generate_int_fields("damage", "accuracy", "armor"),
            "ammo": {
                "name": "Darts",
                **generate_int_fields(
                    "id",
                    "magazine_rounds",
                    "rate_of_fire_minimum",
                    "rate_of_fire_maximum",
                ),
            },
            "mods": random.choice([[], [4, 5], 6]),
        },
    }


def _generate_faction_profile(random: Random) -> dict:
    int_keys = (
        "id",
        "leader_id",
        "co-leader_id",
        "respect",
        "days_old",
        "capacity",
        "members",
        "best_chain",
    )
    rank = {
        "name": "Gold",
        **{
            key: random.randint(1, 99)
            for key in ("level", "division", "position", "wins")
        },
    }
    string_fields = {"name": "Crows", "tag": "CRW", "tag_image": "crow.png"}
    return {
        "basic": {
            **{key: random.randint(1, 99) for key in int_keys},
            **string_fields,
            "is_enlisted": True,
            "rank": rank,
        }
    }


def _generate_prices(random: Random) -> dict:
    def generate_timestamp() -> object:
        return random.choice(
            [
                _generate_epoch_seconds(random),
                str(_generate_epoch_seconds(random)),
                "2025-03-09T04:30:00+02:00",
            ]
        )

    return {
        "points": {
            "buy": random.random() * 99,
            "sell": 0.125,
            "total": 7,
            "timestamp": generate_timestamp(),
            "value": "n/a",
        },
        "items": _generate_records_by_id(
            random,
            lambda _: {
                "name": "Rope",
                "value": random.random(),
                "timestamp": generate_timestamp(),
                "buy": "n/a",
            },
        ),
    }


def _generate_player(random: Random) -> dict:
    bar_keys = [
        prefix + bar
        for bar in ("energy", "nerve", "happy", "life")
        for prefix in ("", "max_")
    ]
    return {
        **{
            key: random.randint(1, 99)
            for key in ("player_id", "level", "money", "points", *bar_keys)
        },
        "name": "Player",
        "gender": "Other",
        "status": {"state": "Okay"},
        "last_action": {
            "status": "Idle",
            "timestamp": random.choice(
                [_generate_epoch_seconds(random)] * 5 + ["", "1741485600", "1.5"]
            ),
        },
        "faction": {"faction_id": 1, "faction_name": "Crows"},
        "job": {"position": "Clerk", "company_id": 4, "company_name": "Works"},
        "chain": {"current": 1, "maximum": 10},
        "inventory": {
            "items": _generate_records_by_id(
                random, lambda _: {"name": "Rope", "quantity": 3, "equipped": True}
            )
        },
        **{
            "karma": 12.0,
            "karmä": 1,
            "Name": "other",
            "donor": False,
            "timestamp": 5,
            "extras": "x",
        },
    }


def _generate_legacy_crime(random: Random) -> dict:
    return {
        "crime_id": 3,
        "crime_name": "Heist",
        "participants": random.choices(
            ["11", 12, None, "", [1]], k=random.randint(0, 4)
        ),
        "time_started": _generate_epoch_seconds(random),
        "time_completed": _generate_epoch_seconds(random),
        "success": random.random() < 0.5,
        "rewards_money": 500,
    }


def _generate_collection(
    random: Random, make_record: Callable[[Random], dict]
) -> dict | list:
    return (
        _generate_records_by_id(random, make_record)
        if random.random() < 0.6
        else _generate_records(random, make_record, 5)
    )


def _generate_keyed_members(random: Random) -> dict:
    return {"members": _generate_collection(random, _generate_member)}


def _generate_keyed_items(random: Random) -> dict:
    return (
        {"items": _generate_collection(random, _generate_item)}
        if random.random() < 0.7
        else _generate_records_by_id(random, _generate_item)
    )


_ENDPOINTS = [
    (
        "v2_faction_{}_crimes",
        "window",
        lambda random: {"crimes": _generate_records(random, _generate_crime, 7)},
    ),
    (
        "v2_faction_{}_crimes",
        "page",
        lambda random: {
            "crimes": _generate_records(random, _generate_crime, 4),
            "total": random.random(),
        },
    ),
    (
        "v2_faction_{}_members",
        "single",
        lambda random: {"members": _generate_records(random, _generate_member, 8)},
    ),
    ("v2_faction_{}_basic", "single", _generate_faction_profile),
    (
        "v2_faction_{}_currency",
        "single",
        lambda random: {"points": 5, "money": random.randint(-9, 99)},
    ),
    (
        "v2_faction_{}_feuds",
        "page",
        lambda random: {"feuds": [1, 2], "wins": {"a": random.random(), "ß": {"ç": 1}}},
    ),
    (
        "v2_world_items",
        "single",
        lambda random: {"items": _generate_records(random, _generate_item, 30)},
    ),
    ("v2_world_currency", "single", _generate_prices),
    ("v2_user_{}", "single", _generate_player),
    (
        "v1_faction_{}_crimes",
        "single",
        lambda random: _generate_records_by_id(random, _generate_legacy_crime),
    ),
    ("v1_faction_{}_members", "page", _generate_keyed_members),
    ("Items_Faction_{}_Basic", "single", _generate_faction_profile),
]

KEYED_ENDPOINTS = [
    (
        "v2_faction_{}_crimes",
        "page",
        lambda random: {"crimes": _generate_collection(random, _generate_crime)},
    ),
    ("v2_faction_{}_members", "page", _generate_keyed_members),
    ("v2_world_items", "single", _generate_keyed_items),
]


def _generate_payload(
    random: Random, body: dict, fetch_mode: str, is_last: bool
) -> str | None:
    if random.random() < 0.08:
        return random.choice(INVALID_DOCUMENTS + _ERROR_PAYLOADS * 2)
    document = {"data": body} if random.random() < 0.3 else body
    if fetch_mode == "page":
        document = {
            **document,
            "_metadata": {
                "next": (
                    random.choice([None, "", 7]) if is_last else "https://next.example"
                )
            },
        }
    return to_fuzzed_json(random, document, random.choice([0.01, 0.04, 0.15]))


def api_responses(random: Random, endpoints: list[tuple] = _ENDPOINTS) -> list[dict]:
    rows = []
    for endpoint_index, (template, fetch_mode, make_body) in enumerate(endpoints):
        for run_index, owner_id in enumerate([*range(1, 9), "01"] * 4):
            run_at = START_TIME + timedelta(
                seconds=20 * run_index + endpoint_index,
                microseconds=random.choice([0, 250]),
            )
            num_pages = 1 if fetch_mode == "single" else random.randint(1, 4)
            collector_id = random.randint(1, 9)
            for seq in range(1, num_pages + random.choice([1, 1, 2])):
                row = {
                    "endpoint": template.format(owner_id),
                    "run_at": run_at,
                    "seq": seq,
                    "fetch_mode": fetch_mode,
                    "collector_id": collector_id if seq == 1 else random.randint(1, 9),
                    "key_name": random.choice([None, "default", "spare"]),
                    "requested_at": run_at
                    + timedelta(seconds=random.choice([0, 0.5, 1, 2])),
                    "http_status": random.choices([200, 503, None], [40, 1, 1])[0],
                    "payload": _generate_payload(
                        random, make_body(random), fetch_mode, is_last=seq >= num_pages
                    ),
                }
                rows += [row] * random.choices([0, 1, 3], [1, 20, 2])[0]
    random.shuffle(rows)
    return rows
