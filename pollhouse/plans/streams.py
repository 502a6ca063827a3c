"""Jobs that read landed files as a stream.

Each job processes the backlog and returns its output table. Rerunning with the same ``warehouse_dir``
resumes from the checkpoint. Passing an ``interval`` keeps the stream running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollhouse.feeds import loading
from pollhouse.feeds.factions import FACTION_CURRENCY
from pollhouse.feeds.feed import Feed
from pollhouse.feeds.members import MEMBERS
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.tables import stream_table
from pollhouse.streaming import alerts, ingest


def _follow_feed(
    feed: Feed, data_dir: str, warehouse: Warehouse, interval: str | None
) -> DataFrame:
    responses = stream_table(warehouse.spark, data_dir, "api_responses")
    ingest.start_feed_stream(feed, responses, warehouse, interval).awaitTermination()
    return loading.read_loaded_rows(warehouse, feed)


def _follow_log(
    rule: alerts.AlertRule, data_dir: str, warehouse: Warehouse, interval: str | None
) -> DataFrame:
    run_log = stream_table(warehouse.spark, data_dir, "run_log")
    alerts.start_alerts(rule, run_log, warehouse, interval).awaitTermination()
    return warehouse.table(rule.table).read()


def stream_append_currency(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append one balance snapshot per landed poll, exactly once."""
    return _follow_feed(
        FACTION_CURRENCY, data_dir, Warehouse.open(spark, warehouse_dir), interval
    )


def stream_replace_members(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Replace each faction's roster with its latest non-empty snapshot."""
    return _follow_feed(
        MEMBERS, data_dir, Warehouse.open(spark, warehouse_dir), interval
    )


def stream_dedup_crimes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate crimes across overlapping windows, pages and polls, keeping the first occurrence."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    ingest.start_first_seen_stream(
        stream_table(spark, data_dir, "api_responses"), warehouse, interval
    ).awaitTermination()
    return warehouse.table(ingest.FIRST_SEEN_TABLE).read()


def stream_error_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert when more than 5% of a collector's runs fail in an hourly tumbling window."""
    return _follow_log(
        alerts.ERROR_RATE, data_dir, Warehouse.open(spark, warehouse_dir), interval
    )


def stream_slow_run_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert when an endpoint's average run duration exceeds 300 seconds in a 15-minute window."""
    return _follow_log(
        alerts.SLOW_RUNS, data_dir, Warehouse.open(spark, warehouse_dir), interval
    )
