"""Validate staged records against their declared schema versions.

A batch consists of all parsable records of one version. Records are joined to one schema row per version,
and all batch-level checks are aggregations, so skew toward one version does not cause a bottleneck.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions import numbers, times, tokens
from pollhouse.functions.json_values import Json, parse_object, with_token
from pollhouse.functions.sql import (
    first_matching_label,
    literal,
    mapping,
    matches_fully,
)
from pollhouse.operators.joins import lookup
from pollhouse.quality.declared_schemas import with_fields
from pollhouse.session import materialize
from pollhouse.sources.staged import VALUE, get_parsable_records, explode_record_values

BATCH_KEYS = ["version_id"]

# Defaults for nulls in required columns, by column name: either a constant or the record's staging time.
STAGING_TIME_COLUMN = "staged_at"
NAMED_DEFAULTS = {
    "server_timestamp": STAGING_TIME_COLUMN,
    "created_at": STAGING_TIME_COLUMN,
    "id": 0,
    "difficulty": 0,
    "name": "Unknown",
    "status": "Unknown",
}

# String format check for each temporal type.
_TEMPORAL_FORMAT_CHECKS = {
    "DATE": times.is_date("token.text"),
    "TIME": times.is_time("token.text"),
    "DATETIME": times.is_datetime("token.text"),
    "TIMESTAMP": times.is_iso_time("token.text"),
}

# Conditions that non-null values must satisfy for each declared type. Unlisted types accept any value.
_TYPE_CHECKS = {
    "INTEGER": f"token.kind IN ('number', 'boolean') OR {matches_fully('token.text', numbers.SIGNED_DIGITS)}",
    "FLOAT": f"token.kind = 'boolean' OR {matches_fully('token.text', numbers.NUMERIC_TEXT)}",
    "BOOLEAN": "token.kind = 'boolean'",
    **{
        name: f"token.kind != 'string' OR {format_check}"
        for name, format_check in _TEMPORAL_FORMAT_CHECKS.items()
    },
}


def _with_schemas(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Join parsable records to their version's ``fields``, dropping unknown versions and unnamed fields."""
    fields_expr = (
        "transform(fields, field -> struct(field.name, field.type, field.mode))"
    )
    schemas = with_fields(versions).selectExpr(
        *BATCH_KEYS, f"filter({fields_expr}, field -> field.name IS NOT NULL) AS fields"
    )
    return lookup(get_parsable_records(staged), schemas, BATCH_KEYS)


def _find_violations(
    staged: DataFrame, versions: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Return the first violated rule for each record and declared field."""
    field_values = (
        _with_schemas(staged, versions)
        .selectExpr("*", "inline(fields) AS (field_name, field_type, mode)")
        .selectExpr("*", "content[field_name] AS value")
    )
    violated_rule = f"explode(array({first_matching_label(rules)})) AS rule"
    return (
        with_token(field_values, "token", VALUE)
        .selectExpr("*", violated_rule)
        .filter("rule IS NOT NULL")
    )


def type_violations(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Find type mismatches and nulls in required fields."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN coalesce({condition}, false)"
        for name, condition in _TYPE_CHECKS.items()
    )
    rules = {
        "required_null": "mode = 'REQUIRED' AND is_variant_null(value)",
        "bad_type": f"mode != 'REPEATED' AND {VALUE.is_given} AND NOT CASE field_type {when_clauses} ELSE true END",
    }
    violations = _find_violations(staged, versions, rules)
    return violations.select(
        *BATCH_KEYS, "record_id", "field_name", "field_type", "rule"
    ).distinct()


def find_mode_violations(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Find required fields that are missing or null, and repeated fields that are not arrays or contain nulls."""
    contains_null = f"exists({VALUE.elements}, element -> is_variant_null(element))"
    rules = {
        "required_missing": "mode = 'REQUIRED' AND value IS NULL",
        "required_null": "mode = 'REQUIRED' AND is_variant_null(value)",
        "not_a_list": f"mode = 'REPEATED' AND {VALUE.is_given} AND NOT {VALUE.is_list}",
        "null_element": f"mode = 'REPEATED' AND {contains_null}",
    }
    return (
        _find_violations(staged, versions, rules)
        .select("record_id", "field_name", "rule")
        .distinct()
    )


def get_batch_records(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the deduplicated, parsable records for the versions in ``batches``."""
    batch_records = lookup(
        staged, batches.select(*BATCH_KEYS).distinct(), BATCH_KEYS, "left_semi"
    )
    return get_parsable_records(batch_records).select(*staged.columns)


def plan_required_column_actions(
    staged: DataFrame,
    versions: DataFrame,
    defaults: Mapping[str, object] = NAMED_DEFAULTS,
) -> DataFrame:
    """Return the null count and fill action per batch and required column, and whether the batch passes."""
    defaults_map = mapping(
        {name: literal(str(default)) for name, default in defaults.items()}
    )
    action_rules = {
        "missing_column": "holders = 0",
        "ok": "null_count = 0",
        "filled": "default_text IS NOT NULL",
    }
    required_names = (
        "array_distinct(filter(fields, field -> field.mode = 'REQUIRED').name)"
    )
    column_actions = materialize(
        _with_schemas(staged, versions)
        .selectExpr("*", f"explode({required_names}) AS field_name")
        .selectExpr("*", "content[field_name] AS value")
        .groupBy(*BATCH_KEYS, "field_name")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(f"count_if(NOT {VALUE.is_given}) AS null_count"),
            F.expr("count(value) AS holders"),
        )
        .withColumn("default_text", F.expr(f"{defaults_map}[field_name]"))
        .withColumn(
            "action", F.expr(first_matching_label(action_rules, otherwise="error"))
        )
        .withColumn("fill_value", F.expr("if(action = 'filled', default_text, NULL)"))
        .drop("holders", "default_text"),
        "columns",
    )
    batch_results = column_actions.groupBy(*BATCH_KEYS).agg(
        F.expr("every(action IN ('ok', 'filled')) AS batch_passes")
    )
    return column_actions.join(batch_results, BATCH_KEYS)


def fill_batch_defaults(
    staged: DataFrame,
    versions: DataFrame,
    actions: DataFrame,
    defaults: Mapping[str, object] = NAMED_DEFAULTS,
) -> DataFrame:
    """Return records from passing batches, with defaults applied to ``record_json`` according to ``actions``."""
    batch_results = actions.groupBy(*BATCH_KEYS, "batch_passes").agg(
        F.expr("collect_set(if(action = 'filled', field_name, NULL)) AS to_fill")
    )
    passing_batches = (
        versions.select(*BATCH_KEYS)
        .join(batch_results, BATCH_KEYS, "left")
        .filter("batch_passes IS NOT FALSE")
    )
    defaults_map = Json(parse_object(literal(json.dumps(dict(defaults))))).members
    staging_time = f"CAST({times.to_iso('staged_at')} AS variant)"
    needs_default = (
        f"array_contains(to_fill, name) AND NOT {Json('content[name]').is_given}"
    )
    fill_values = f"""transform_values(map_filter({defaults_map}, (name, fill) -> {needs_default}),
        (name, fill) -> if(string(fill) = '{STAGING_TIME_COLUMN}', {staging_time}, fill))"""
    filled_json = Json(parse_object("record_json")).updated(fill_values).json
    return (
        get_parsable_records(lookup(staged, passing_batches, BATCH_KEYS))
        .withColumn(
            "record_json",
            F.expr(
                f"if(exists(to_fill, name -> {needs_default}), {filled_json}, record_json)"
            ),
        )
        .select(*staged.columns)
    )


def count_temporal_formats(staged: DataFrame) -> DataFrame:
    """Count date, time, datetime and timestamp strings per dataset and field."""
    counts = [
        F.expr(f"count_if({format_check}) AS {name.lower()}s")
        for name, format_check in _TEMPORAL_FORMAT_CHECKS.items()
    ]
    string_values = explode_record_values(staged).filter("token.kind = 'string'")
    return string_values.groupBy("dataset", "field_name").agg(
        F.expr("count(*) AS strings"), *counts
    )


def infer_batch_schemas(staged: DataFrame) -> DataFrame:
    """Infer each batch's schema from its first record and count type conflicts per field."""
    type_rules = {
        "BOOLEAN": "token.kind = 'boolean'",
        "INTEGER": tokens.is_json_integer("token"),
        "FLOAT": "token.kind = 'number'",
    }
    type_counts = materialize(
        explode_record_values(staged.filter("version_id IS NOT NULL"))
        .groupBy(
            *BATCH_KEYS,
            "field_name",
            F.expr(first_matching_label(type_rules, otherwise="STRING")).alias(
                "field_type"
            ),
        )
        .agg(
            F.min("record_id").alias("first_record"),
            F.expr(f"count_if({VALUE.is_given}) AS holders"),
        ),
        "census",
    )
    first_record_ids = type_counts.groupBy(*BATCH_KEYS).agg(
        F.min("first_record").alias("batch_start")
    )
    return (
        lookup(
            type_counts.filter("field_name IS NOT NULL"), first_record_ids, BATCH_KEYS
        )
        .groupBy(*BATCH_KEYS, "field_name")
        .agg(
            F.expr(
                "max(if(first_record = batch_start, field_type, NULL)) AS field_type"
            ),
            F.lit("NULLABLE").alias("mode"),
            F.expr("sum(if(first_record = batch_start, 0, holders)) AS conflicts"),
        )
        .filter("field_type IS NOT NULL")
    )
