"""Parse loosely typed flat records from the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollhouse.functions.json_values import Json, parse_object, with_json, with_token
from pollhouse.functions.sql import literal

VALUE = Json("value")


def parse_records(staged: DataFrame) -> DataFrame:
    """Add ``content``: a map from key to JSON value, or null if the record is not a JSON object."""
    return with_json(staged, "content", Json(parse_object("record_json")).members)


def parse_distinct_records(staged: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, then apply ``parse_records``."""
    return parse_records(staged.dropDuplicates(["record_id"]))


def get_parsable_records(staged: DataFrame) -> DataFrame:
    return parse_distinct_records(staged).filter("content IS NOT NULL")


def explode_record_values(staged: DataFrame) -> DataFrame:
    """Return one row per parsable record and key, with ``field_name``, ``value`` and ``token``.

    A record with no keys produces one row with a null ``field_name``.
    """
    exploded = get_parsable_records(staged).selectExpr(
        "*", "explode_outer(content) AS (field_name, value)"
    )
    return with_token(exploded, "token", VALUE)


def get_field_value(key: str) -> Json:
    """Return the JSON value for ``key`` in a parsed record."""
    return Json(f"content[{literal(key)}]")
