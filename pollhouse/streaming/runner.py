"""Run streaming queries that write micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pollhouse.sinks.warehouse import Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, Warehouse], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``"15 minutes"``), or drains the backlog and stops if unset.

    The checkpoint is stored in the warehouse under ``name``, so a restarted query resumes from it.
    Spark may replay the last micro-batch after a restart, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{warehouse.folder}/_checkpoints/{name}"
        )
        .foreachBatch(
            lambda batch_df, _: write_batch(
                batch_df, Warehouse(batch_df.sparkSession, warehouse.folder)
            )
        )
        .trigger(**trigger)
        .start()
    )
