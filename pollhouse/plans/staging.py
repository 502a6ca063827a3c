"""Jobs that validate, convert and write the loosely typed staged records."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from pollhouse.quality import conform, records
from pollhouse.schemas import parse_schema
from pollhouse.session import run_concurrently, materialize
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.tables import read_table, read_tables

MEMBER_RECORD_SCHEMA = """
    server_timestamp timestamp_ntz NOT NULL, id bigint NOT NULL, name string NOT NULL, level bigint NOT NULL,
    days_in_faction bigint NOT NULL, position string, is_in_oc boolean, last_action_timestamp timestamp_ntz,
    life_current bigint
"""

CRIME_RECORD_SCHEMA = """
    server_timestamp timestamp_ntz NOT NULL, id bigint NOT NULL, name string NOT NULL, difficulty bigint NOT NULL,
    status string NOT NULL, created_at timestamp_ntz NOT NULL, executed_at timestamp_ntz,
    slots_user_progress double, rewards_money bigint, is_repeat boolean
"""

READING_RECORD_SCHEMA = (
    "id bigint, timestamp timestamp_ntz, name string, value double, status string"
)
READING_TEMPLATE = {"name": "", "value": 0.0, "status": "unknown"}

INTEGER_KEYS = (
    "id",
    "level",
    "days_in_faction",
    "life_current",
    "difficulty",
    "rewards_money",
    "currency_id",
    "circulation",
)


def _read_staged_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_records").filter(
        f"dataset = '{dataset}'"
    )


def _append_records(warehouse: Warehouse, **batches: DataFrame) -> None:
    """Append each batch to the table named by its keyword, skipping existing record IDs."""
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).append_new(batches[name], ["record_id"]),
        batches,
    )


def conform_fill_defaults(
    spark: SparkSession, data_dir: str, schema: str = MEMBER_RECORD_SCHEMA
) -> DataFrame:
    """Coerce the staged member records to a schema, filling required columns with defaults."""
    return conform.conform_leniently(
        _read_staged_dataset(spark, data_dir, "members"), parse_schema(schema)
    )


def strict_validation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    schema: str = CRIME_RECORD_SCHEMA,
) -> DataFrame:
    """Validate the staged crime records, write the valid ones and quarantine the rest with a failure reason."""
    target_schema = parse_schema(schema)
    validated = materialize(
        conform.validate_strictly(
            _read_staged_dataset(spark, data_dir, "crimes"), target_schema
        ),
        "validated",
    )
    _append_records(
        Warehouse.open(spark, warehouse_dir),
        valid_crime_records=validated.filter("is_valid").select(
            "record_id", *target_schema.names
        ),
        invalid_crime_records=validated.filter("NOT is_valid").selectExpr(
            "record_id",
            "if(is_parsable, 'bad_fields', 'unparsable') AS reason",
            "bad_fields",
            "record_json",
        ),
    )
    return validated.filter("is_parsable").drop("is_parsable", "record_json")


def template_fill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    schema: str = READING_RECORD_SCHEMA,
    template: Mapping[str, object] = READING_TEMPLATE,
) -> DataFrame:
    """Fill missing values in the staged readings from a template row and append them to ``readings``."""
    table = Warehouse.open(spark, warehouse_dir).table("readings")
    filled = conform.fill_from_template(
        _read_staged_dataset(spark, data_dir, "readings"),
        parse_schema(schema),
        template,
    )
    table.append_new(filled, ["record_id"])
    return table.read()


def conform_named_defaults(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write batches whose required columns are populated or can be filled with defaults, and quarantine the rest."""
    staged, versions = read_tables(spark, data_dir, "staged_records", "schema_versions")
    actions = records.plan_required_column_actions(staged, versions)
    _append_records(
        Warehouse.open(spark, warehouse_dir),
        conformed_records=records.fill_batch_defaults(staged, versions, actions),
        held_records=records.get_batch_records(
            staged, actions.filter("NOT batch_passes")
        ),
    )
    return actions


def record_type_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report values that do not match their declared type, then write the batches with no violations."""
    staged, versions = read_tables(spark, data_dir, "staged_records", "schema_versions")
    warehouse = Warehouse.open(spark, warehouse_dir)
    violations_table = warehouse.table("type_violations")
    violations_table.overwrite(records.type_violations(staged, versions))
    passing_versions = versions.join(
        violations_table.read().select("version_id").distinct(),
        "version_id",
        "left_anti",
    )
    _append_records(
        warehouse,
        type_checked_records=records.get_batch_records(staged, passing_versions),
    )
    return violations_table.read().drop("version_id")


def record_mode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the REQUIRED and REPEATED field modes."""
    return records.find_mode_violations(
        *read_tables(spark, data_dir, "staged_records", "schema_versions")
    )


def temporal_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date, time, datetime and timestamp strings per dataset and field."""
    return records.count_temporal_formats(read_table(spark, data_dir, "staged_records"))


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each batch's schema from its first record and count type conflicts per field."""
    return records.infer_batch_schemas(read_table(spark, data_dir, "staged_records"))


def normalize_timestamps(
    spark: SparkSession, data_dir: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Convert fields with "timestamp" in their name to UTC, except those in ``exclude``."""
    return conform.parse_timestamp_fields(
        read_table(spark, data_dir, "staged_records"), exclude
    )


def safe_integers(
    spark: SparkSession, data_dir: str, keys: Collection[str] = INTEGER_KEYS
) -> DataFrame:
    """Coerce the fields in ``keys`` to integers, defaulting invalid values to 0 instead of failing."""
    return conform.coerce_integer_fields(
        read_table(spark, data_dir, "staged_records"), keys
    )
