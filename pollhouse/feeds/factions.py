"""Faction profile and balance feeds, which append one snapshot row per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollhouse import schemas
from pollhouse.feeds.feed import Feed
from pollhouse.functions.endpoints import extract_endpoint_id
from pollhouse.functions.json_values import Json
from pollhouse.operators import flatten
from pollhouse.operators.flatten import BOOLEAN, INTEGER, TEXT, Field, Layout
from pollhouse.sources.responses import BODY, RUN_KEYS

BALANCE_ENDPOINT = "v2_faction_<id>_currency"

PROFILE_FIELDS = (
    Field("id", INTEGER, "0"),
    Field("name", TEXT),
    Field("tag", TEXT),
    Field("tag_image", TEXT),
    Field("leader_id", INTEGER, "0"),
    Field("co-leader_id", INTEGER, "0", name="co_leader_id"),
    Field("respect", INTEGER, "0"),
    Field("days_old", INTEGER, "0"),
    Field("capacity", INTEGER, "0"),
    Field("members", INTEGER, "0"),
    Field("is_enlisted", BOOLEAN),
    Field("rank.level", INTEGER, "0"),
    Field("rank.name", TEXT),
    Field("rank.division", INTEGER, "0"),
    Field("rank.position", INTEGER, "0"),
    Field("rank.wins", INTEGER, "0"),
    Field("best_chain", INTEGER, "0"),
)

BALANCE_FIELDS = (Field("points", INTEGER, "0"), Field("money", INTEGER, "0"))


def _parse_snapshot(parsed: DataFrame, json_node: Json, layout: Layout) -> DataFrame:
    records = flatten.read_records(parsed, flatten.single_entry(json_node), layout)
    return flatten.with_rejections(
        records, flatten.REJECT_NO_MEMBERS | flatten.REJECT_INVALID_NUMBER
    )


def _build_rows(records: DataFrame, layout: Layout, *extra_columns: str) -> DataFrame:
    columns = flatten.with_defaults("record", layout)
    return records.selectExpr(
        *RUN_KEYS, "run_at AS server_timestamp", *columns, *extra_columns
    )


FACTION_BASIC = Feed(
    name="faction_basic",
    endpoint_type="basic",
    endpoint="v2_faction_<id>_basic",
    table="faction_basic",
    schema=schemas.FACTION_BASIC,
    to_records=lambda parsed: _parse_snapshot(parsed, BODY["basic"], PROFILE_FIELDS),
    to_rows=lambda records: _build_rows(records, PROFILE_FIELDS),
)

# Balance responses don't include the faction id, so extract it from the endpoint name.
FACTION_CURRENCY = Feed(
    name="faction_currency",
    endpoint_type="currency",
    endpoint=BALANCE_ENDPOINT,
    table="faction_currency",
    schema=schemas.FACTION_CURRENCY,
    to_records=lambda parsed: _parse_snapshot(parsed, BODY, BALANCE_FIELDS),
    to_rows=lambda records: _build_rows(
        records,
        BALANCE_FIELDS,
        f"{extract_endpoint_id('endpoint', BALANCE_ENDPOINT)} AS faction_id",
    ),
)
