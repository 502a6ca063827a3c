"""Alerts over tumbling windows of the collector log.

The stream is stateless. Each micro-batch appends its new log lines to a history table that is read by
date, and the affected windows are recomputed from that table, so late-arriving lines are always counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollhouse.functions.times import HOUR, MINUTE, period_start
from pollhouse.monitoring.runs import HAS_DURATION, HAS_OUTCOME
from pollhouse.operators.joins import lookup
from pollhouse.session import scratch_tables
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.streaming.runner import start_stream


@dataclass(frozen=True)
class AlertRule:
    """Filter the log by ``lines``, aggregate ``measures`` by ``keys`` and window, and alert if ``when`` is true."""

    table: str
    lines: str
    keys: tuple[str, ...]
    window_seconds: int
    measures: tuple[str, ...]
    when: str


ERROR_RATE = AlertRule(
    table="error_rate_alerts",
    lines=HAS_OUTCOME,
    keys=("collector_id",),
    window_seconds=HOUR,
    measures=(
        "count(*) AS runs",
        "count_if(NOT success) AS failures",
        "count_if(NOT success) / count(*) AS error_rate",
    ),
    when="100 * failures > 5 * runs",
)

SLOW_RUNS = AlertRule(
    table="slow_run_alerts",
    lines=HAS_DURATION,
    keys=("collector_id", "endpoint"),
    window_seconds=15 * MINUTE,
    measures=(
        "count(*) AS runs",
        "avg(duration_seconds) AS mean_seconds",
        "max(duration_seconds) AS max_seconds",
    ),
    when="mean_seconds > 300",
)


def start_alerts(
    rule: AlertRule,
    log_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the rule's table of alerting windows. Alerts invalidated by later data are deleted."""
    keys = [*rule.keys, "window_start"]
    events_df = log_df.filter(rule.lines).selectExpr(
        "* EXCEPT (error_text, metrics)",
        f"{period_start('logged_at', rule.window_seconds)} AS window_start",
        "date(window_start) AS window_date",
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*map(F.expr, rule.measures))

    def write_batch(batch_df: DataFrame, target: Warehouse) -> None:
        history_table = target.table(f"{rule.table}_lines")
        with scratch_tables(target.spark, "alerts") as materialize:
            incoming_df = materialize(batch_df.distinct())
            history_table.append_new(incoming_df, ["event_id"], since="window_date")
            history_df = history_table.read_around(incoming_df, "window_date")
            windows_df = materialize(
                aggregate_windows(
                    lookup(
                        history_df,
                        incoming_df.select(*keys).distinct(),
                        keys,
                        "left_semi",
                    )
                )
            )
            target.table(rule.table).replace_keys(
                windows_df.filter(rule.when), keys, also_remove=windows_df
            )

    warehouse.table(rule.table, aggregate_windows(events_df).schema).create_if_missing()
    return start_stream(events_df, warehouse, rule.table, write_batch, interval)
