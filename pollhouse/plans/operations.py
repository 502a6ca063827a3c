"""Operational jobs for the collectors: configuration, scheduling, logs and polling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.monitoring import catalog, polling, runs
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.tables import read_table, read_tables


def endpoint_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the catalog of all configured endpoints, routing entries with a missing name to an error table."""
    configs = read_table(spark, data_dir, "collector_configs")
    warehouse = Warehouse.open(spark, warehouse_dir)
    missing_name_errors = catalog.validate_entries(configs).filter(
        "problem = 'missing_name'"
    )
    warehouse.table("endpoint_catalog_errors").overwrite(missing_name_errors)
    table = warehouse.table("endpoint_catalog")
    table.overwrite(catalog.catalog(configs))
    return table.read()


def config_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors in the configuration entries before anything runs."""
    return catalog.validate_entries(read_table(spark, data_dir, "collector_configs"))


def endpoint_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each endpoint's frequency to an interval in seconds and a cron schedule."""
    return catalog.build_schedule(read_table(spark, data_dir, "collector_configs"))


def overdue_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalog with the run log to find endpoints that are overdue, never ran or are not configured."""
    return catalog.get_schedule_status(
        *read_tables(spark, data_dir, "collector_configs", "run_log")
    )


def mask_log_secrets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    key_values: Sequence[str] = (),
) -> DataFrame:
    """Write a copy of the run log with API keys and key names masked in error messages, and return those messages."""
    table = Warehouse.open(spark, warehouse_dir).table("masked_log")
    table.overwrite(
        runs.masked_log(
            *read_tables(spark, data_dir, "run_log", "collector_configs"), key_values
        )
    )
    return (
        table.read()
        .filter("masked_text IS NOT NULL")
        .select("event_id", "masked_text", "was_masked")
    )


def run_metric_points(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each run's free-form metrics to a table of typed metric points."""
    table = Warehouse.open(spark, warehouse_dir).table("metric_points")
    table.write(
        runs.extract_metric_points(
            table.not_yet_stored(read_table(spark, data_dir, "run_log"), ["event_id"])
        )
    )
    return table.read()


def run_success_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's daily success rate, processing time, volume and last error."""
    return runs.compute_daily_run_stats(read_table(spark, data_dir, "run_log"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each endpoint's outages and when they ended."""
    return runs.find_outages(read_table(spark, data_dir, "run_log"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail processing times per hour."""
    return runs.hourly_duration_quantiles(read_table(spark, data_dir, "run_log"))


def api_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each API key against its rate limit and the one-second minimum interval between requests."""
    return polling.compute_key_usage(
        *read_tables(spark, data_dir, "api_responses", "collector_configs")
    )


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling gaps in the two tables that expect a snapshot every 12 hours."""

    def find_gaps(table_name: str, faction_column: str) -> DataFrame:
        snapshots = read_table(spark, data_dir, table_name).withColumnRenamed(
            faction_column, "faction_id"
        )
        return polling.find_polling_gaps(snapshots, "faction_id").select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return find_gaps("faction_basic", "id").union(
        find_gaps("faction_currency", "faction_id")
    )


def backfill_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which weeks of each faction's crimes a backfill would cover and which it would miss."""
    return polling.plan_backfill_windows(read_table(spark, data_dir, "crime_rows"))
