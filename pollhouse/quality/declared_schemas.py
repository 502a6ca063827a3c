"""Validation, compatibility checks and revision history for schemas declared as field lists."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from pollhouse.errors import SchemaError
from pollhouse.functions.sql import all_matching_labels, literals, matches_fully, struct
from pollhouse.functions.times import HOUR, period_index
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import top_n_per_key, with_neighbours, with_position
from pollhouse.session import materialize

# Spark types for the field types used by staged records. TIME is stored as an hh:mm:ss string.
RECORD_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATETIME": TimestampNTZType(),
    "DATE": DateType(),
    "TIME": StringType(),
}

# All supported field types. A record with no declared subfields maps to VARIANT; GEOGRAPHY is a WKT string.
FIELD_TYPES = RECORD_TYPES | {
    "INT64": LongType(),
    "FLOAT64": DoubleType(),
    "BOOL": BooleanType(),
    "BYTES": BinaryType(),
    "NUMERIC": DecimalType(38, 9),
    "BIGNUMERIC": DecimalType(38, 18),
    "RECORD": VariantType(),
    "STRUCT": VariantType(),
    "GEOGRAPHY": StringType(),
}
FIELD_MODES = ("NULLABLE", "REQUIRED", "REPEATED")
FIELD_NAME = "[A-Za-z_][A-Za-z0-9_]*"
MAX_DESCRIPTION_LENGTH = 1024

_VERSION_ORDER = ["proposed_at", "version_id"]
_VERSION_BUCKET = period_index("proposed_at", HOUR)


def with_fields(versions: DataFrame) -> DataFrame:
    """Add a non-null ``fields`` array, with types and modes defaulted and uppercased."""
    normalized_field = struct(
        {
            "name": "given.name",
            "type": "upper(coalesce(given.type, 'STRING'))",
            "mode": "upper(coalesce(given.mode, 'NULLABLE'))",
            "description": "given.description",
        }
    )
    return versions.selectExpr(
        "*",
        f"transform(coalesce(field_list, array()), given -> {normalized_field}) AS fields",
    )


def to_spark_schema(fields: Iterable[Mapping[str, str | None]]) -> StructType:
    """Build a Spark schema from fields with a ``name`` and optional ``type``, ``mode`` and ``description``."""
    schema = StructType()
    for field in fields:
        name = field.get("name") or ""
        description = field.get("description")
        type_name = (field.get("type") or "STRING").upper()
        mode = (field.get("mode") or "NULLABLE").upper()
        if (
            not re.fullmatch(FIELD_NAME, name)
            or type_name not in FIELD_TYPES
            or mode not in FIELD_MODES
        ):
            raise SchemaError(
                f"Invalid field: name {name!r}, type {type_name!r}, mode {mode!r}"
            )
        data_type = (
            ArrayType(FIELD_TYPES[type_name])
            if mode == "REPEATED"
            else FIELD_TYPES[type_name]
        )
        schema.add(
            name,
            data_type,
            mode != "REQUIRED",
            {"comment": description} if description else None,
        )
    if not schema.fields:
        raise SchemaError("A schema needs at least one field")
    return schema


def validate_definitions(versions: DataFrame) -> DataFrame:
    """Return one row per version, field and violated rule. Empty schemas are reported with ``field_no`` -1."""
    rules = {
        "empty_schema": "field_no IS NULL",
        "missing_name": "field_no IS NOT NULL AND coalesce(field.name, '') = ''",
        "bad_name": f"field.name != '' AND NOT {matches_fully('field.name', FIELD_NAME)}",
        "bad_type": f"field.type NOT IN ({literals(FIELD_TYPES)})",
        "bad_mode": f"field.mode NOT IN ({literals(FIELD_MODES)})",
        "long_description": f"length(field.description) > {MAX_DESCRIPTION_LENGTH}",
    }
    return (
        with_fields(versions)
        .selectExpr("version_id", "posexplode_outer(fields) AS (field_no, field)")
        .selectExpr(
            "version_id",
            "coalesce(field_no, -1) AS field_no",
            f"explode({all_matching_labels(rules)}) AS rule",
            "field.name AS field_name",
        )
    )


def get_latest_valid_versions(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest version per dataset that is referenced by its records and valid for table creation."""
    is_valid = f"""size(fields) > 0
        AND size(array_distinct(transform(fields, field -> lower(field.name)))) = size(fields)
        AND forall(fields, field -> {matches_fully("field.name", FIELD_NAME)}
            AND field.type IN ({literals(RECORD_TYPES)}) AND field.mode IN ({literals(FIELD_MODES)}))"""
    referenced_versions = (
        staged.select("dataset", "version_id")
        .distinct()
        .join(with_fields(versions).filter(is_valid), "version_id")
    )
    latest_versions = top_n_per_key(
        referenced_versions, ["dataset"], [F.desc(column) for column in _VERSION_ORDER]
    )
    return latest_versions.select("dataset", "version_id", "fields")


def _with_previous_version(versions: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add a ``previous`` struct with their values from the table's previous version."""
    return with_neighbours(
        versions.select("table_name", *_VERSION_ORDER, *columns),
        ["table_name"],
        _VERSION_ORDER,
        _VERSION_BUCKET,
        lambda window: {
            "previous": F.lag(F.struct("version_id", *columns)).over(window)
        },
    )


def check_compatibility(versions: DataFrame) -> DataFrame:
    """Compare each version with its table's previous one and list changes that break readers or existing rows."""
    last_field_by_name = """map_from_entries(filter(reverse(fields),
        (field, place) -> field.name != '' AND array_position(reverse(fields.name), field.name) = place + 1))"""
    rules = {
        "required_removed": "old.mode = 'REQUIRED' AND new IS NULL",
        "type_changed": "old.type != new.type",
        "required_relaxed": "old.mode = 'REQUIRED' AND new.mode != 'REQUIRED'",
        "required_added": "old IS NULL AND new.mode = 'REQUIRED' AND table_rows > 0",
    }
    breaking_changes = f"""sort_array(flatten(map_values(map_zip_with(previous.by_name, by_name,
        (name, old, new) -> transform({all_matching_labels(rules)}, rule -> concat(rule, ':', name))))))"""
    field_maps = (
        with_fields(versions)
        .withColumn(
            "fields",
            F.expr(
                "transform(fields, field -> struct(field.name, struct(field.type, field.mode)))"
            ),
        )
        .withColumn("by_name", F.expr(last_field_by_name))
    )
    return (
        _with_previous_version(field_maps, "table_rows", "by_name")
        .selectExpr(
            "version_id",
            "table_name",
            "previous.version_id AS previous_version_id",
            f"coalesce({breaking_changes}, array()) AS problems",
        )
        .selectExpr("*", "size(problems) = 0 AS is_compatible")
    )


def get_schema_revisions(versions: DataFrame) -> DataFrame:
    """Return versions that change their table's field set, with revision numbers and added and removed names."""
    canonical_fields = """sort_array(array_distinct(transform(
        filter(fields, field -> field.name IS NOT NULL), field -> struct(field.name, field.type, field.mode))))"""
    fingerprints = (
        with_fields(versions)
        .selectExpr("*", f"{canonical_fields} AS shape")
        .selectExpr(
            "*",
            "sha2(to_json(shape), 256) AS fingerprint",
            "array_distinct(shape.name) AS names",
        )
    )
    changes = materialize(
        _with_previous_version(fingerprints, "fingerprint", "names").filter(
            "NOT fingerprint <=> previous.fingerprint"
        ),
        "changes",
    )
    first_occurrences = changes.groupBy("table_name", "fingerprint").agg(
        F.min(F.struct(*_VERSION_ORDER)).alias("debut")
    )
    return (
        with_position(
            changes, ["table_name"], _VERSION_ORDER, _VERSION_BUCKET, "revision"
        )
        .transform(lookup, first_occurrences, ["table_name", "fingerprint"])
        .selectExpr(
            "table_name",
            "int(revision) AS revision",
            "version_id",
            "proposed_at",
            "array_except(names, coalesce(previous.names, array())) AS added",
            "array_except(coalesce(previous.names, array()), names) AS removed",
            "version_id != debut.version_id AS is_rollback",
            "fingerprint",
        )
    )
