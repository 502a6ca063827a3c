"""Polling checks: rate limit usage, missed polls and backfill coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.functions.times import (
    HOUR,
    MINUTE,
    WEEK,
    elapsed,
    period_index,
    period_start,
    add_seconds,
)
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import with_neighbours
from pollhouse.sources.configs import DEFAULT_KEY_NAME, DEFAULT_RATE_LIMIT
from pollhouse.sources.responses import RESPONSE_KEYS

_API_KEY_COLUMNS = ["collector_id", "key_name"]


def compute_key_usage(
    responses: DataFrame, configs: DataFrame, min_interval_seconds: int = 1
) -> DataFrame:
    """Count requests and minimum-interval violations per API key and minute, and flag minutes over the rate limit."""
    request_counts = (
        responses.dropDuplicates(RESPONSE_KEYS)
        .fillna({"key_name": DEFAULT_KEY_NAME})
        .groupBy(*_API_KEY_COLUMNS, "requested_at")
        .agg(F.expr("count(*) AS requests"))
    )
    requests_with_previous = with_neighbours(
        request_counts,
        _API_KEY_COLUMNS,
        ["requested_at"],
        period_index("requested_at", MINUTE),
        lambda window_spec: {"previous_at": F.lag("requested_at").over(window_spec)},
    )
    is_too_soon = f"requested_at < {add_seconds('previous_at', min_interval_seconds)}"
    return (
        requests_with_previous.groupBy(
            *_API_KEY_COLUMNS,
            F.expr(period_start("requested_at", MINUTE)).alias("minute_start"),
        )
        .agg(
            F.sum("requests").alias("requests"),
            F.expr(f"sum(if({is_too_soon}, requests, requests - 1)) AS too_soon"),
        )
        .join(
            configs.select("collector_id", "defaults.rate_limit"),
            "collector_id",
            "left",
        )
        .fillna({"rate_limit": DEFAULT_RATE_LIMIT})
        .selectExpr("*", "requests > rate_limit AS over_limit")
    )


def find_polling_gaps(
    snapshots: DataFrame, key: str, interval_seconds: int = 12 * HOUR
) -> DataFrame:
    """Find gaps in each key's ``server_timestamp`` that, rounded to whole intervals, indicate a missed poll.

    Such a gap cannot fit within one time bucket of ``interval_seconds``, so only the first and last
    snapshots of each bucket are compared, however often a key is polled.
    """
    window_spec = Window.partitionBy(key).orderBy("gap_to")
    half_intervals = elapsed("gap_from", "gap_to", interval_seconds / 2)
    return (
        snapshots.groupBy(
            key, F.expr(period_index("server_timestamp", interval_seconds))
        )
        .agg(
            F.min("server_timestamp").alias("gap_to"),
            F.max("server_timestamp").alias("last_at"),
        )
        .withColumn("gap_from", F.lag("last_at").over(window_spec))
        .selectExpr(
            key,
            "gap_from",
            "gap_to",
            f"({half_intervals} + 1) DIV 2 - 1 AS missed_polls",
        )
        .filter("missed_polls > 0")
    )


def plan_backfill_windows(crimes: DataFrame, window_seconds: int = WEEK) -> DataFrame:
    """Count each faction's crimes per window, going back from its last poll, and flag the windows a backfill would reach.

    Window bounds are inclusive, so a crime on a boundary counts in two windows. A backfill stops at
    the first empty window. The final window function processes one row per faction and week.
    """
    anchors = crimes.groupBy("faction_id").agg(
        F.expr(period_start("max(server_timestamp)", 1)).alias("anchor")
    )

    def subtract_windows(num_windows: str) -> str:
        return add_seconds("anchor", f"-({num_windows}) * {window_seconds}L")

    is_on_boundary = f"whole > 0 AND created_at = {subtract_windows('whole')}"
    window_spec = Window.partitionBy("faction_id").orderBy("filled_no")
    non_empty_windows = (
        lookup(crimes.select("faction_id", "id", "created_at"), anchors, ["faction_id"])
        .filter("created_at <= anchor")
        .selectExpr(
            "*", f"int({elapsed('created_at', 'anchor', window_seconds)}) AS whole"
        )
        .selectExpr(
            "*",
            f"explode(if({is_on_boundary}, array(whole, whole + 1), array(whole + 1))) AS filled_no",
        )
        .groupBy("faction_id", "anchor", "filled_no")
        .agg(F.count_distinct("id").alias("crimes"))
        .withColumns(
            {
                "previous_no": F.lag("filled_no", 1, 0).over(window_spec),
                "filled_so_far": F.row_number().over(window_spec),
            }
        )
    )
    return non_empty_windows.selectExpr(
        "*", "explode(sequence(previous_no + 1, filled_no)) AS window_no"
    ).selectExpr(
        "faction_id",
        "window_no",
        f"{subtract_windows('window_no')} AS window_from",
        f"{subtract_windows('window_no - 1')} AS window_to",
        "if(window_no = filled_no, crimes, 0) AS crimes",
        "filled_so_far = filled_no AS is_reached",
    )
