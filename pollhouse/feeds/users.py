"""Feed for player profiles. Identity fields are strictly validated, and unknown scalar keys are kept as extras."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse import schemas
from pollhouse.feeds.feed import Feed
from pollhouse.functions import tokens
from pollhouse.functions.endpoints import extract_endpoint_id, matches_template
from pollhouse.functions.numbers import to_id
from pollhouse.functions.sql import bind, literals
from pollhouse.operators import flatten
from pollhouse.operators.flatten import (
    ELEMENT,
    BOOLEAN,
    INTEGER,
    TEXT,
    Field,
    FieldType,
)
from pollhouse.operators.sequences import top_n_per_key
from pollhouse.sources.responses import BODY, RUN_KEYS, parse_envelopes

ENDPOINT = "v2_user_<id>"

_ACTION_TIME = FieldType(
    "variant", flatten.wrap_token_converter(tokens.positive_unix_time)
)

PLAYER_FIELDS = (
    Field("player_id", INTEGER),
    Field("name", TEXT),
    Field("level", INTEGER, "0"),
    Field("gender", TEXT),
    Field("status.state", TEXT),
    Field("last_action.timestamp", _ACTION_TIME, "run_at", name="last_action"),
    Field("last_action.status", TEXT),
    *(
        Field(f"{prefix}{stat}", INTEGER, "0")
        for stat in ("energy", "nerve", "happy", "life")
        for prefix in ("", "max_")
    ),
    Field("chain.current", INTEGER, "0", name="chain"),
    Field("chain.maximum", INTEGER, "0", name="max_chain"),
    Field("money", INTEGER, "0"),
    Field("points", INTEGER, "0"),
    Field("job.position", TEXT, name="job"),
    Field("job.company_id", INTEGER, "0", name="company_id"),
    Field("job.company_name", TEXT, name="company_name"),
    Field("faction.faction_id", INTEGER, "0", name="faction_id"),
    Field("faction.faction_name", TEXT, name="faction_name"),
)

INVENTORY_ITEM_FIELDS = (
    Field("name", TEXT),
    Field("quantity", INTEGER, "0"),
    Field("equipped", BOOLEAN),
)


def _parse_records(opened: DataFrame) -> DataFrame:
    known_columns = literals(schemas.parse_schema(schemas.USERS).names)
    extras = f"""sort_array(array_compact(transform(map_entries(fields),
        _field -> if(_field.key IN ({known_columns}), NULL, concat(_field.key, '=', _field.value.text)))))"""
    records = (
        flatten.read_records(opened, flatten.single_entry(BODY), PLAYER_FIELDS)
        .selectExpr("*", f"{ELEMENT.member_tokens} AS fields")
        .selectExpr("*", f"{extras} AS extras")
    )
    action_time = ELEMENT["last_action"]["timestamp"].token
    rejection_rules = {
        "bad_player_id": f"NOT {tokens.is_json_integer('fields.player_id')}",
        "bad_name": f"{tokens.string('fields.name')} IS NULL",
        "bad_level": f"fields.level IS NOT NULL AND NOT {tokens.is_json_integer('fields.level')}",
        **flatten.REJECT_INVALID_NUMBER,
        "bad_last_action": bind(
            "_time", action_time, f"{tokens.string('_time')} RLIKE '[^0-9]'"
        ),
    }
    return flatten.with_rejections(records, rejection_rules).drop("fields")


def _build_rows(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        *RUN_KEYS, "extras", *flatten.with_defaults("record", PLAYER_FIELDS)
    ).selectExpr(
        "*", "player_id AS user_id", "status_state AS status", "run_at AS timestamp"
    )


def get_latest_inventories(responses: DataFrame) -> DataFrame:
    """Return each player's inventory from their latest usable poll: one row per item, with a nullable ``item_id``."""
    polls = parse_envelopes(
        responses.filter(f"{matches_template('endpoint', ENDPOINT)} AND seq = 1")
    ).filter("is_usable")
    inventories = polls.selectExpr(
        *RUN_KEYS,
        f"{flatten.object_entries(BODY['inventory']['items'])} AS possessions",
    )
    latest = top_n_per_key(inventories, ["endpoint"], [F.desc("run_at")])
    return (
        flatten.read_records(latest, "possessions", INVENTORY_ITEM_FIELDS)
        .filter("record IS NOT NULL")
        .selectExpr(
            f"{extract_endpoint_id('endpoint', ENDPOINT)} AS user_id",
            "concat('item_', key) AS item_key",
            f"{to_id('key')} AS item_id",
            "run_at",
            *flatten.with_defaults("record", INVENTORY_ITEM_FIELDS),
        )
    )


USERS = Feed(
    "users", "user", ENDPOINT, "users", schemas.USERS, _parse_records, _build_rows
)
