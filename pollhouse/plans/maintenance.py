"""Table maintenance jobs: schema management, replacement, export and backups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.functions.times import time_of_day
from pollhouse.monitoring import backups
from pollhouse.quality import declared_schemas
from pollhouse.quality.guarded_replace import GuardedTable
from pollhouse.schemas import get_table_schema
from pollhouse.session import materialize, new_scratch_path
from pollhouse.sinks.backup import Backup, compare_rows
from pollhouse.sinks.json_lines import write_json_lines
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.tables import read_table, read_tables

STORED_TABLES = (
    "crime_rows",
    "faction_members",
    "member_history",
    "faction_basic",
    "faction_currency",
    "item_catalog",
)

# Roster columns that are missing from the member history, and those that are named differently there.
_HISTORY_ADDED_COLUMNS = ("is_in_oc", "life_current", "life_maximum")
_HISTORY_COLUMN_RENAMES = {
    "id": "member_id",
    "last_action_timestamp": "last_action",
    "status_state": "status",
}


def schema_definition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid name, type, mode and description in the declared schemas."""
    return declared_schemas.validate_definitions(
        read_table(spark, data_dir, "schema_versions")
    )


def schema_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each proposed schema for compatibility with the previous version and report any violations."""
    return declared_schemas.check_compatibility(
        read_table(spark, data_dir, "schema_versions")
    )


def schema_version_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each table's actual schema changes into a revision log. A backdated version renumbers later revisions."""
    table = Warehouse.open(spark, warehouse_dir).table("schema_revisions")
    revisions = declared_schemas.get_schema_revisions(
        read_table(spark, data_dir, "schema_versions")
    )
    table.replace_keys(
        revisions.subtract(table.read()) if table.exists() else revisions,
        ["table_name", "revision"],
    )
    return table.read()


def schema_evolution_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evolve the member history schema to include the newer roster columns, then append the rosters idempotently."""
    history, members = read_tables(spark, data_dir, "member_history", "faction_members")
    base_schema = get_table_schema("member_history")
    evolved_schema = StructType(
        [
            *base_schema,
            *(
                get_table_schema("faction_members")[name]
                for name in _HISTORY_ADDED_COLUMNS
            ),
        ]
    )
    table = Warehouse.open(spark, warehouse_dir).table(
        "wide_member_history", base_schema
    )
    is_new = not table.exists()
    if is_new:
        table.overwrite(history)
    table.evolve(evolved_schema)
    new_rows = members.withColumnsRenamed(_HISTORY_COLUMN_RENAMES).select(
        *evolved_schema.names
    )
    if not is_new:
        new_rows = new_rows.unionByName(history, allowMissingColumns=True).exceptAll(
            table.read()
        )
    table.write(new_rows, "append")
    return table.read()


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test each dataset's latest valid schema by creating, describing and dropping a scratch table."""
    staged_records, versions = read_tables(
        spark, data_dir, "staged_records", "schema_versions"
    )
    latest_versions = materialize(
        declared_schemas.get_latest_valid_versions(staged_records, versions), "versions"
    )
    warehouse, datasets = Warehouse.open(spark), []
    for dataset, _, fields in latest_versions.toLocalIterator():
        warehouse.table(
            dataset,
            declared_schemas.to_spark_schema(field.asDict() for field in fields),
        ).create()
        datasets.append(dataset)
    columns = warehouse.describe(datasets).withColumnRenamed("table_name", "dataset")
    warehouse.drop(datasets)
    return columns.join(latest_versions, "dataset").select(
        "dataset",
        "column_no",
        "version_id",
        "column_name",
        "data_type",
        "is_required",
        "description",
    )


def guarded_replace_with_backup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace each faction's roster with its latest valid snapshot, keeping the previous one as a backup."""
    rosters = GuardedTable(
        Warehouse.open(spark, warehouse_dir),
        "rosters",
        key="faction_id",
        time="server_timestamp",
    )
    rosters.offer(read_table(spark, data_dir, "member_history"))
    return rosters.read()


def export_json_lines(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the rosters as JSON Lines to a new directory, then read them back and return the main columns."""
    output_dir = export_dir or new_scratch_path(spark, "rosters")
    rosters = read_table(spark, data_dir, "faction_members").selectExpr(
        "*",
        "string(date(server_timestamp)) AS snapshot_date",
        f"{time_of_day('server_timestamp')} AS snapshot_time",
    )
    exported_df = spark.read.schema(write_json_lines(rosters, output_dir)).json(
        output_dir, mode="FAILFAST"
    )
    time_columns = [
        "server_timestamp",
        "last_action_timestamp",
        "snapshot_date",
        "snapshot_time",
    ]
    return exported_df.select(
        "faction_id", "id", "name", "level", "is_in_oc", *time_columns
    )


def backup_and_restore(
    spark: SparkSession, data_dir: str, bucket_dir: str | None = None
) -> DataFrame:
    """Back up the stored tables, dated the day after their latest poll, and compare a test restore to the originals."""
    tables = dict(
        zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES), strict=True)
    )
    poll_times = reduce(
        DataFrame.union, (df.select("server_timestamp") for df in tables.values())
    )
    backup_date = poll_times.selectExpr(
        "string(nvl(date(max(server_timestamp)) + 1, current_date()))"
    ).first()[0]
    folder = f"{backups.BACKUP_PREFIX}{backup_date.replace('-', '/')}/"
    backup = Backup(
        spark,
        f"{(bucket_dir or new_scratch_path(spark, 'bucket')).rstrip('/')}/{folder}",
    )
    backup.write(tables)
    scratch_warehouse = Warehouse.open(spark)
    table_sizes = backup.restore(scratch_warehouse)
    comparisons = (
        compare_rows(scratch_warehouse.table(name).read(), original_df).select(
            F.lit(name).alias("table_name"),
            F.lit(folder).alias("folder"),
            F.lit(table_sizes[name]).cast("bigint").alias("size_bytes"),
            "*",
        )
        for name, original_df in tables.items()
    )
    return reduce(DataFrame.union, comparisons)


def backup_listing(
    spark: SparkSession, data_dir: str, prefix: str = backups.BACKUP_PREFIX
) -> DataFrame:
    """Roll up the stored objects under a prefix at every folder level."""
    return backups.summarize_folders(
        read_table(spark, data_dir, "backup_objects"), prefix
    )


def backup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which backups are kept under the retention policy of 7 daily, 4 weekly and 3 monthly backups."""
    return backups.evaluate_retention(read_table(spark, data_dir, "backup_objects"))


def backup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's nightly backups that are missing, are empty or have dropped in size."""
    return backups.validate_nightly_backups(
        read_table(spark, data_dir, "backup_objects")
    )
