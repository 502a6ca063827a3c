"""Streaming ingestion of responses.

The target table is the only state. Duplicate and stale responses are detected against it however late
they arrive, so there is no watermark to drop late data and no growing state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pollhouse.errors import ConfigurationError
from pollhouse.feeds import crimes, loading
from pollhouse.feeds.crime_states import FIRST_SEEN_SCHEMA, merge_first_seen
from pollhouse.feeds.feed import Feed
from pollhouse.functions.endpoints import matches_template
from pollhouse.schemas import parse_schema
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.streaming.runner import start_stream

FIRST_SEEN_TABLE = "crime_first_sightings"


def start_feed_stream(
    feed: Feed,
    responses_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads responses into a feed's table, quarantine table and run log."""
    if feed.walk:
        raise ConfigurationError(
            f"A run of {feed.name} may be spread over micro-batches; load it as a batch"
        )
    loading.get_feed_table(warehouse, feed).create_if_missing()
    return start_stream(
        responses_df.filter(feed.condition),
        warehouse,
        feed.name,
        lambda batch_df, target: loading.load(feed, batch_df, target),
        interval,
    )


def start_first_seen_stream(
    responses_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains one row per crime, taken from the earliest response containing it."""
    warehouse.table(
        FIRST_SEEN_TABLE, parse_schema(FIRST_SEEN_SCHEMA)
    ).create_if_missing()
    return start_stream(
        responses_df.filter(matches_template("endpoint", crimes.ENDPOINT)),
        warehouse,
        FIRST_SEEN_TABLE,
        lambda batch_df, target: merge_first_seen(
            target.table(FIRST_SEEN_TABLE), batch_df
        ),
        interval,
    )
