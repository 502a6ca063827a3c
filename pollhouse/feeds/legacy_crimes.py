"""Feed for crimes in the legacy format: a map from crime id to record, with a flat list of participants."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollhouse import schemas
from pollhouse.feeds.feed import Feed
from pollhouse.functions.endpoints import extract_endpoint_id
from pollhouse.functions.json_values import Json
from pollhouse.functions.numbers import to_id
from pollhouse.operators import flatten
from pollhouse.operators.flatten import BOOLEAN, INTEGER, TEXT, TIME, Field, FieldType
from pollhouse.sources.responses import BODY, RUN_KEYS

ENDPOINT = "v1_faction_<id>_crimes"

_TEXT_ARRAY = FieldType(
    "array<variant>",
    lambda leaf: f"transform({leaf}, _one -> {Json('_one').text})",
    default="array()",
)

LEGACY_CRIME_FIELDS = (
    Field("crime_name", TEXT, name="name"),
    Field("success", BOOLEAN),
    Field("time_started", TIME, name="created_at"),
    Field("time_completed", TIME, name="executed_at"),
    Field("rewards_money", INTEGER, "0"),
    Field("participants", _TEXT_ARRAY),
)


def _parse_records(opened: DataFrame) -> DataFrame:
    records = flatten.read_records(
        opened, flatten.object_entries(BODY), LEGACY_CRIME_FIELDS
    )
    records_with_id = records.selectExpr("*", f"{to_id('key')} AS record_id")
    return flatten.with_rejections(
        records_with_id,
        flatten.REJECT_NON_OBJECT
        | flatten.REJECT_MISSING_ID
        | flatten.REJECT_INVALID_NUMBER,
    )


def _build_rows(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        *RUN_KEYS,
        "record_id AS id",
        *flatten.with_defaults("record", LEGACY_CRIME_FIELDS),
    ).selectExpr(
        "*",
        f"{extract_endpoint_id('endpoint', ENDPOINT)} AS faction_id",
        "run_at AS server_timestamp",
        "if(success, 'completed', 'failed') AS status",
        "bigint(size(participants)) AS participant_count",
        "array_join(participants, ',') AS participant_ids",
    )


LEGACY_CRIMES = Feed(
    "legacy_crimes",
    "crimes",
    ENDPOINT,
    "legacy_crimes",
    schemas.LEGACY_CRIMES,
    _parse_records,
    _build_rows,
)
