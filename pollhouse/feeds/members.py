"""Feeds for faction members, in the current list format and the legacy paginated format."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollhouse import schemas
from pollhouse.feeds.feed import Feed
from pollhouse.functions.endpoints import extract_endpoint_id
from pollhouse.operators import flatten
from pollhouse.operators.flatten import (
    BOOLEAN,
    INTEGER,
    TEXT,
    TIME,
    UNKNOWN,
    Field,
    Layout,
)
from pollhouse.operators.sequences import max_row_per_key
from pollhouse.operators.walks import follow_pages
from pollhouse.sources.responses import BODY, RUN_KEYS

ENDPOINT = "v2_faction_<id>_members"
KEYED_ENDPOINT = "v1_faction_<id>_members"

MEMBER_FIELDS = (
    Field("id", INTEGER, "0"),
    Field("name", TEXT, UNKNOWN),
    Field("level", INTEGER, "0"),
    Field("days_in_faction", INTEGER, "0"),
    Field("revive_setting", TEXT),
    Field("position", TEXT),
    Field("is_revivable", BOOLEAN),
    Field("is_on_wall", BOOLEAN),
    Field("is_in_oc", BOOLEAN),
    Field("has_early_discharge", BOOLEAN),
    Field("last_action.status", TEXT, UNKNOWN),
    Field("last_action.timestamp", TIME, "run_at"),
    Field("last_action.relative", TEXT),
    Field("status.description", TEXT),
    Field("status.details", TEXT),
    Field("status.state", TEXT),
    Field("status.until", TEXT),
    Field("life.current", INTEGER),
    Field("life.maximum", INTEGER),
)

KEYED_MEMBER_FIELDS = (
    *flatten.prune_layout(
        MEMBER_FIELDS, "id", "name", "level", "days_in_faction", "position"
    ),
    Field("last_action.timestamp", TIME, "run_at", name="last_action"),
    Field("status.state", TEXT, name="status"),
)


def _parse_records(opened: DataFrame) -> DataFrame:
    records = flatten.read_records(
        opened, flatten.array_entries(BODY["members"]), MEMBER_FIELDS
    )
    return flatten.with_rejections(
        records, flatten.REJECT_NO_MEMBERS | flatten.REJECT_INVALID_NUMBER
    )


def _build_member_rows(records: DataFrame, endpoint: str, layout: Layout) -> DataFrame:
    return records.selectExpr(
        *RUN_KEYS,
        f"{extract_endpoint_id('endpoint', endpoint)} AS faction_id",
        "run_at AS server_timestamp",
        *flatten.with_defaults("record", layout),
    )


MEMBERS = Feed(
    name="members",
    endpoint_type="members",
    endpoint=ENDPOINT,
    table="faction_members",
    schema=schemas.FACTION_MEMBERS,
    to_records=_parse_records,
    to_rows=lambda records: _build_member_rows(records, ENDPOINT, MEMBER_FIELDS),
    replace_by=("faction_id",),
)

KEYED_MEMBERS = Feed(
    name="keyed_members",
    endpoint_type="members",
    endpoint=KEYED_ENDPOINT,
    table="member_history",
    schema=schemas.MEMBER_HISTORY,
    to_records=lambda opened: flatten.read_collection(
        opened, BODY["members"], KEYED_MEMBER_FIELDS
    ),
    to_rows=lambda records: _build_member_rows(
        records, KEYED_ENDPOINT, KEYED_MEMBER_FIELDS
    ).withColumnRenamed("id", "member_id"),
    walk=follow_pages,
    pick_winners=lambda records: max_row_per_key(
        records, [*RUN_KEYS, "record_id"], "seq", "element_no"
    ),
)
