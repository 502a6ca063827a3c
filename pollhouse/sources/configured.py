"""Read the tables defined in collector configurations and loaded by ``feeds.dispatch``.

Configurations define one table per faction, far too many to write individually. All tables with
the same layout therefore share one physical table, sorted by its ``table_name`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.errors import ConfigurationError, TableNotFoundError
from pollhouse.feeds.feed import Feed
from pollhouse.feeds.registry import FEEDS
from pollhouse.schemas import parse_schema
from pollhouse.session import empty_dataframe
from pollhouse.sinks.table import Table
from pollhouse.sinks.warehouse import Warehouse

COMPLETIONS = "completions"


def _routed_schema(feed: Feed) -> StructType:
    return StructType(
        [
            *parse_schema("table_name string NOT NULL, _replaces boolean NOT NULL"),
            *feed.stored_schema,
        ]
    )


def get_routed_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the physical table that stores all configured tables with the feed's layout."""
    return warehouse.table(f"routed_{feed.layout}", _routed_schema(feed))


def _read_routed_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    table = get_routed_table(warehouse, feed)
    return (
        table.read()
        if table.exists()
        else empty_dataframe(warehouse.spark, _routed_schema(feed))
    )


def read_configured_table(
    warehouse: Warehouse, name: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read a configured table by name. A standard name such as ``crime_rows`` returns all rows of that layout.

    Raise ``TableNotFoundError`` if no run has written to the table, or ``ConfigurationError`` if
    it has rows in multiple layouts and ``feeds`` does not narrow them down to one.
    """
    not_found_error = TableNotFoundError(
        f"There is no table {name} in {warehouse.folder}"
    )
    if not warehouse.table(COMPLETIONS).exists():
        raise not_found_error
    feeds_by_layout = {feed.layout: feed for feed in feeds}
    for feed in feeds:
        if name == feed.table:
            return _read_routed_rows(warehouse, feed).select(*feed.columns.names)
    name_filter = F.col("table_name") == name
    dfs = {
        layout: _read_routed_rows(warehouse, feed).filter(name_filter)
        for layout, feed in feeds_by_layout.items()
    }
    nonempty_layouts = reduce(
        DataFrame.union,
        (df.select(F.lit(layout)).limit(1) for layout, df in dfs.items()),
    )
    layouts = sorted(layout for (layout,) in nonempty_layouts.collect())
    if not layouts:
        raise not_found_error
    if len(layouts) > 1:
        raise ConfigurationError(
            f"The table {name} is configured for several kinds of rows: {', '.join(layouts)}"
        )
    return dfs[layouts[0]].select(*feeds_by_layout[layouts[0]].columns.names)


def table_freshness(
    warehouse: Warehouse, cutoff: Column, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return row count, snapshot count, latest timestamp and rows since ``cutoff`` per configured table and layout."""

    def read_timestamps(feed: Feed) -> DataFrame:
        ts_col = next(
            name
            for name in ("server_timestamp", "timestamp", "_run_at")
            if name in feed.stored_schema.names
        )
        return _read_routed_rows(warehouse, feed).select(
            "table_name", F.lit(feed.layout), ts_col
        )

    timestamps = reduce(
        DataFrame.union,
        map(read_timestamps, {feed.layout: feed for feed in feeds}.values()),
    )
    snapshots = (
        timestamps.toDF("table_name", "layout", "at")
        .groupBy("table_name", "layout", "at")
        .count()
    )
    return (
        snapshots.withColumn("is_recent", F.col("at") >= cutoff)
        .groupBy("table_name", "layout")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS snapshots"),
            F.expr("max(at) AS latest_at"),
            F.expr("sum(if(is_recent, count, 0)) AS recent_rows"),
        )
    )
