"""Jobs that load landed responses into the stored tables.

Each load is idempotent and also populates ``<feed>_quarantine`` and ``<feed>_runs``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.feeds import inferred, loading
from pollhouse.feeds.crimes import CRIMES, PAGED_CRIMES
from pollhouse.feeds.dispatch import dispatch
from pollhouse.feeds.factions import FACTION_BASIC, FACTION_CURRENCY
from pollhouse.feeds.feed import Feed
from pollhouse.feeds.items import ITEMS
from pollhouse.feeds.keyed import KEYED_FEEDS
from pollhouse.feeds.legacy_crimes import LEGACY_CRIMES
from pollhouse.feeds.members import KEYED_MEMBERS, MEMBERS
from pollhouse.feeds.prices import PRICES
from pollhouse.feeds.registry import FEEDS
from pollhouse.feeds.users import USERS
from pollhouse.functions.times import HOUR, add_seconds
from pollhouse.reports.publishing import REPORTS, publish_reports
from pollhouse.session import run_concurrently
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.configs import read_config_files, with_page_limits
from pollhouse.sources.configured import table_freshness
from pollhouse.sources.tables import read_table, read_tables, resolve_table_paths


def _run_feed_load(
    feed: Feed, data_dir: str, warehouse: Warehouse, responses: DataFrame | None = None
) -> DataFrame:
    """Load a feed. A new table is seeded from the same table's files in ``data_dir``, without copying them."""
    spark = warehouse.spark
    table = loading.get_feed_table(warehouse, feed)
    table.create_if_missing(resolve_table_paths(spark, data_dir, feed.table))
    responses = (
        read_table(spark, data_dir, "api_responses") if responses is None else responses
    )
    loading.load(
        feed, loading.filter_pending_responses(feed, responses, warehouse), warehouse
    )
    return loading.read_loaded_rows(warehouse, feed)


def _read_pages(
    spark: SparkSession, data_dir: str, table: str, stop_at_max_pages: bool
) -> DataFrame:
    responses = read_table(spark, data_dir, table)
    if stop_at_max_pages:
        return with_page_limits(
            responses, read_table(spark, data_dir, "collector_configs")
        )
    return responses


def load_crimes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace each faction's crimes with its latest backfill, fetched in 7-day windows."""
    return _run_feed_load(CRIMES, data_dir, Warehouse.open(spark, warehouse_dir))


def load_crimes_paged(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_at_max_pages: bool = False,
) -> DataFrame:
    """Append every complete paginated crimes run to the crime history.

    With ``stop_at_max_pages``, a run also counts as complete once it reaches its collector's page limit.
    """
    pages = _read_pages(spark, data_dir, "api_responses", stop_at_max_pages)
    return _run_feed_load(
        PAGED_CRIMES, data_dir, Warehouse.open(spark, warehouse_dir), pages
    )


def load_legacy_crimes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the crimes that arrive in the legacy id-keyed format."""
    return _run_feed_load(LEGACY_CRIMES, data_dir, Warehouse.open(spark, warehouse_dir))


def load_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace each faction's roster with its latest non-empty poll."""
    return _run_feed_load(MEMBERS, data_dir, Warehouse.open(spark, warehouse_dir))


def load_keyed_members(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_at_max_pages: bool = False,
) -> DataFrame:
    """Append paginated rosters (id-keyed maps or lists) to the member history. Later pages take precedence.

    With ``stop_at_max_pages``, a run also counts as complete once it reaches its collector's page limit.
    """
    pages = _read_pages(spark, data_dir, "api_responses", stop_at_max_pages)
    return _run_feed_load(
        KEYED_MEMBERS, data_dir, Warehouse.open(spark, warehouse_dir), pages
    )


def load_keyed_lists(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_at_max_pages: bool = True,
) -> DataFrame:
    """Append the crimes, members and items of ``keyed_responses``, and list each loaded record with its row count.

    Payloads may be id-keyed maps or lists and may span several pages. Later pages take precedence.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    pages = _read_pages(spark, data_dir, "keyed_responses", stop_at_max_pages)

    def load_and_count_rows(feed: Feed) -> DataFrame:
        _run_feed_load(feed, data_dir, warehouse, pages)
        loaded_df = loading.get_feed_table(warehouse, feed).read()
        row_counts = loaded_df.groupBy(
            F.lit(feed.endpoint_type), *loading.LINEAGE_COLUMNS, "id", "name"
        ).count()
        return row_counts.toDF("kind", "endpoint", "run_at", "id", "name", "row_count")

    return reduce(
        DataFrame.union, run_concurrently(spark, load_and_count_rows, KEYED_FEEDS)
    )


def load_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the item catalog with the latest non-empty poll."""
    return _run_feed_load(ITEMS, data_dir, Warehouse.open(spark, warehouse_dir))


def load_faction_basic(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one profile snapshot per faction and poll."""
    return _run_feed_load(FACTION_BASIC, data_dir, Warehouse.open(spark, warehouse_dir))


def load_faction_currency(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one snapshot of points and money per faction and poll."""
    return _run_feed_load(
        FACTION_CURRENCY, data_dir, Warehouse.open(spark, warehouse_dir)
    )


def load_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the points quote and the item values of every poll."""
    return _run_feed_load(PRICES, data_dir, Warehouse.open(spark, warehouse_dir))


def load_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one profile per player and poll, keeping fields outside the table schema as extras."""
    return _run_feed_load(USERS, data_dir, Warehouse.open(spark, warehouse_dir))


def load_run_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every feed and return the run logs: row, rejected and null counts and any error for each run."""
    warehouse = Warehouse.open(spark, warehouse_dir)

    def load_and_read_log(feed: Feed) -> DataFrame:
        _run_feed_load(feed, data_dir, warehouse)
        columns = [
            "endpoint",
            "run_at",
            "row_count",
            "rejected_count",
            "null_counts",
            "error",
        ]
        return (
            loading.run_log(warehouse, feed)
            .read()
            .select(F.lit(feed.name).alias("feed"), *columns)
        )

    return reduce(DataFrame.union, run_concurrently(spark, load_and_read_log, FEEDS))


def load_any_endpoint(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all endpoints without a declared schema into tables and child tables, and return column statistics."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    inferred.load_inferred(read_table(spark, data_dir, "api_responses"), warehouse)
    return inferred.compute_column_stats(warehouse)


def run_endpoints(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    endpoint: str | None = None,
    config_dir: str | None = None,
) -> DataFrame:
    """Validate every landed run against its configuration, load the valid runs and report each run's outcome.

    Configuration is read from the JSON files in ``config_dir`` if given, otherwise from ``collector_configs``.
    """
    responses = read_table(spark, data_dir, "api_responses")
    configs = (
        read_config_files(spark, config_dir)
        if config_dir
        else read_table(spark, data_dir, "collector_configs")
    )
    return dispatch(
        responses, configs, Warehouse.open(spark, warehouse_dir), endpoint
    ).select(
        "endpoint",
        "run_at",
        "collector_id",
        "endpoint_type",
        "storage_mode",
        "table_name",
        "outcome",
        "row_count",
    )


def query_configured_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every configured endpoint, then return each table's size and freshness and the five reports' row counts."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    run_endpoints(spark, data_dir, warehouse.folder)
    freshness_cutoff = (
        read_table(spark, data_dir, "api_responses")
        .selectExpr(add_seconds("max(run_at)", -HOUR))
        .scalar()
    )
    table_stats = table_freshness(warehouse, freshness_cutoff)
    for name, (build_report, source_tables) in REPORTS.items():
        report = build_report(*read_tables(spark, warehouse.folder, *source_tables))
        report_stats = report.selectExpr(
            f"'report_{name}' AS table_name",
            "'report' AS layout",
            "count(*) AS row_count",
        )
        table_stats = table_stats.unionByName(report_stats, allowMissingColumns=True)
    return table_stats


def refresh_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load crimes, members and items, then publish the five standard reports from one consistent snapshot."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda feed: _run_feed_load(feed, data_dir, warehouse),
        [CRIMES, MEMBERS, ITEMS],
    )
    return publish_reports(warehouse)
