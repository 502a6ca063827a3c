"""Organised crime feeds, flattened to one row per crime, slot and reward item."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse import schemas
from pollhouse.feeds.feed import Feed
from pollhouse.functions.endpoints import extract_endpoint_id, matches_template
from pollhouse.operators.flatten import (
    DOUBLE,
    BOOLEAN,
    INTEGER,
    REJECT_NO_MEMBERS,
    REJECT_MISSING_ID,
    TEXT,
    TIME,
    UNKNOWN,
    REJECT_INVALID_NUMBER,
    Field,
    Layout,
    ArrayField,
    array_entries,
    prune_layout,
    read_records,
    with_defaults,
    with_rejections,
)
from pollhouse.operators.sequences import max_row_per_key
from pollhouse.operators.walks import follow_pages, follow_windows
from pollhouse.sources.responses import BODY, RUN_KEYS, parse_envelopes

ENDPOINT = "v2_faction_<id>_crimes"

SLOT_FIELDS = (
    Field("position", TEXT, name="slots_position"),
    Field("item_requirement.id", INTEGER, name="slots_item_requirement_id"),
    Field(
        "item_requirement.is_reusable",
        BOOLEAN,
        name="slots_item_requirement_is_reusable",
    ),
    Field(
        "item_requirement.is_available",
        BOOLEAN,
        name="slots_item_requirement_is_available",
    ),
    Field("user.id", INTEGER, name="slots_user_id"),
    Field("user.joined_at", TIME, name="slots_user_joined_at"),
    Field(
        "user.progress", DOUBLE, "if(slot IS NULL, NULL, 0)", name="slots_user_progress"
    ),
    Field(
        "success_chance",
        INTEGER,
        "if(slot IS NULL, NULL, 0)",
        name="slots_success_chance",
    ),
    Field(
        "checkpoint_pass_rate",
        INTEGER,
        "if(slot IS NULL, NULL, 0)",
        name="slots_crime_pass_rate",
    ),
)

REWARD_ITEM_FIELDS = (
    Field("id", INTEGER, name="rewards_items_id"),
    Field("quantity", INTEGER, name="rewards_items_quantity"),
)

CRIME_FIELDS = (
    Field("id", INTEGER, "0"),
    Field("name", TEXT, UNKNOWN),
    Field("difficulty", INTEGER, "0"),
    Field("status", TEXT, UNKNOWN),
    Field("created_at", TIME, "run_at"),
    Field("planning_at", TIME),
    Field("executed_at", TIME),
    Field("ready_at", TIME),
    Field("expired_at", TIME),
    ArrayField("slots", SLOT_FIELDS),
    Field("rewards.money", INTEGER),
    Field("rewards.respect", INTEGER),
    ArrayField("rewards.items", REWARD_ITEM_FIELDS),
    Field("rewards.payout.type", TEXT),
    Field("rewards.payout.percentage", INTEGER),
    Field("rewards.payout.paid_by", INTEGER),
    Field("rewards.payout.paid_at", TIME),
)

_FACTION_ID = extract_endpoint_id("endpoint", ENDPOINT)


def read_crimes(parsed: DataFrame, layout: Layout = CRIME_FIELDS) -> DataFrame:
    """Explode each response's crimes array into records, with the crime's id as ``record_id``."""
    return read_records(parsed, array_entries(BODY["crimes"]), layout).selectExpr(
        "*", "record.id AS record_id"
    )


def filter_crime_responses(responses: DataFrame) -> DataFrame:
    """Filter to responses from the crimes endpoints, in any fetch mode, and add ``faction_id``."""
    return responses.filter(matches_template("endpoint", ENDPOINT)).withColumn(
        "faction_id", F.expr(_FACTION_ID)
    )


def _read_landed_crimes(responses: DataFrame, layout: Layout) -> DataFrame:
    return read_crimes(parse_envelopes(filter_crime_responses(responses)), layout)


def _build_crime_rows(records: DataFrame) -> DataFrame:
    """Explode slots and reward items, dropping invalid elements. An empty or missing array yields one row of nulls."""
    return (
        records.selectExpr(
            *RUN_KEYS,
            f"{_FACTION_ID} AS faction_id",
            "run_at AS server_timestamp",
            *with_defaults("record", CRIME_FIELDS),
            "record.slots",
            "record.rewards_items",
        )
        .selectExpr("* EXCEPT (slots)", "posexplode_outer(slots) AS (slot_no, slot)")
        .filter("slot_no IS NULL OR slot IS NOT NULL")
        .selectExpr(
            "*",
            "posexplode_outer(if(slot IS NULL, NULL, rewards_items)) AS (item_no, item)",
        )
        .filter("item_no IS NULL OR item IS NOT NULL")
        .selectExpr(
            "*",
            *with_defaults("slot", SLOT_FIELDS),
            *with_defaults("item", REWARD_ITEM_FIELDS),
        )
    )


def slot_rows(responses: DataFrame) -> DataFrame:
    """Build a child table with one row per slot of each landed crime, without defaults or rejection rules."""
    return (
        _read_landed_crimes(
            responses, prune_layout(CRIME_FIELDS, "id", "name", "status", "slots")
        )
        .selectExpr("*", "posexplode(record.slots) AS (slot_no, slot)")
        .filter("slot IS NOT NULL")
        .selectExpr(
            "faction_id",
            "run_at",
            "seq",
            "element_no AS crime_no",
            "slot_no",
            "record_id AS crime_id",
            "record.name",
            "record.status",
            "slot.slots_position AS position",
            "slot.slots_item_requirement_id AS item_id",
            "slot.slots_user_id AS user_id",
            "slot.slots_user_joined_at AS joined_at",
            "slot.slots_user_progress AS progress",
            "slot.slots_crime_pass_rate AS pass_rate",
        )
    )


def reward_item_rows(responses: DataFrame) -> DataFrame:
    """Build a child table with one row per reward item of each landed crime, without defaults or rejection rules."""
    return (
        _read_landed_crimes(
            responses,
            prune_layout(CRIME_FIELDS, "id", "name", "rewards_money", "rewards_items"),
        )
        .selectExpr("*", "posexplode(record.rewards_items) AS (item_no, item)")
        .filter("item IS NOT NULL")
        .selectExpr(
            "faction_id",
            "run_at",
            "seq",
            "element_no AS crime_no",
            "item_no",
            "record_id AS crime_id",
            "record.name",
            "record.rewards_money AS money",
            "item.rewards_items_id AS item_id",
            "item.rewards_items_quantity AS quantity",
        )
    )


def extract_observations(responses: DataFrame) -> DataFrame:
    """Return every observation of a crime with a parseable id, including its source position, name and status."""
    return (
        _read_landed_crimes(
            responses, prune_layout(CRIME_FIELDS, "id", "name", "status")
        )
        .filter("record_id IS NOT NULL")
        .selectExpr(
            "faction_id",
            "record_id AS crime_id",
            "run_at",
            "seq",
            "element_no",
            *with_defaults("record", prune_layout(CRIME_FIELDS, "name", "status")),
        )
    )


PAGED_CRIMES = Feed(
    name="crimes_paged",
    endpoint_type="crimes",
    endpoint=ENDPOINT,
    table="crime_history",
    schema=schemas.CRIME_ROWS,
    to_records=lambda parsed: with_rejections(
        read_crimes(parsed), REJECT_NO_MEMBERS | REJECT_INVALID_NUMBER
    ),
    to_rows=_build_crime_rows,
    fetch_mode="page",
    walk=follow_pages,
    same_rows_as="crimes",
)

# Windows overlap, so an id is required to deduplicate. The window closest to the poll time has the latest state.
CRIMES = replace(
    PAGED_CRIMES,
    name="crimes",
    table="crime_rows",
    to_records=lambda parsed: with_rejections(
        read_crimes(parsed),
        REJECT_NO_MEMBERS | REJECT_INVALID_NUMBER | REJECT_MISSING_ID,
    ),
    fetch_mode="window",
    walk=follow_windows,
    pick_winners=lambda records: max_row_per_key(
        records, [*RUN_KEYS, "record_id"], "-seq", "element_no"
    ),
    replace_by=("faction_id",),
    same_rows_as=None,
)
