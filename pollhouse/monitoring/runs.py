"""Run statistics, outages and metrics derived from the collector log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions import tokens
from pollhouse.functions.json_values import (
    Json,
    extract_member_json,
    parse_object,
    with_json,
)
from pollhouse.functions.masking import mask_secrets
from pollhouse.functions.numbers import is_finite
from pollhouse.functions.sql import bind
from pollhouse.functions.times import HOUR, MINUTE, period_index, period_start
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import collapse_consecutive_states

ENDPOINT_KEYS = ["collector_id", "endpoint"]

IS_COMPLETION = "event_type = 'endpoint_completion'"
HAS_OUTCOME = f"{IS_COMPLETION} AND success IS NOT NULL"
HAS_DURATION = f"{IS_COMPLETION} AND {is_finite('duration_seconds')}"

_METRICS = Json("parsed_metrics")


def _deduplicate_events(log: DataFrame, condition: str) -> DataFrame:
    return log.filter(condition).dropDuplicates(["event_id"])


def _with_metrics(events: DataFrame) -> DataFrame:
    return with_json(events, _METRICS.root, parse_object("metrics"))


def compute_daily_run_stats(log: DataFrame) -> DataFrame:
    """Compute run counts, success rate, processing time, uploaded rows and the last error per endpoint and day."""
    runs = _with_metrics(_deduplicate_events(log, IS_COMPLETION)).selectExpr(
        "*",
        "date(logged_at) AS run_date",
        f"if({is_finite('duration_seconds')}, duration_seconds, NULL) AS seconds",
        f"{bind('_size', _METRICS['upload_size'].token, tokens.json_integer('_size'))} AS upload_size",
    )
    return runs.groupBy(*ENDPOINT_KEYS, "run_date").agg(
        F.expr("count(*) AS runs"),
        F.expr("count_if(NOT success) AS failures"),
        F.expr("avg(int(success)) AS success_rate"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.expr("try_sum(coalesce(upload_size, 0)) AS rows_uploaded"),
        F.expr(
            "max(if(NOT success, struct(logged_at, event_id, error_text), NULL)).error_text AS last_error"
        ),
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Find each endpoint's streaks of consecutive failed runs, with the time of recovery."""
    streaks = collapse_consecutive_states(
        _deduplicate_events(log, HAS_OUTCOME),
        keys=ENDPOINT_KEYS,
        at="struct(logged_at, event_id)",
        section=period_index("logged_at", MINUTE),
        state=["success"],
    )
    return streaks.filter("NOT success").selectExpr(
        "first_at.event_id AS first_event_id",
        *ENDPOINT_KEYS,
        "first_at.logged_at AS started_at",
        "last_at.logged_at AS last_failed_at",
        "length AS failures",
        "next_at.logged_at AS recovered_at",
    )


def hourly_duration_quantiles(log: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute hourly p50, p95 and p99 processing times, with a relative rank error of at most ``1 / accuracy``."""
    return (
        _deduplicate_events(log, HAS_DURATION)
        .groupBy(F.expr(period_start("logged_at", HOUR)).alias("hour_start"))
        .agg(
            F.expr("count(*) AS runs"),
            F.percentile_approx("duration_seconds", [0.5, 0.95, 0.99], accuracy).alias(
                "at"
            ),
        )
        .selectExpr(
            "hour_start", "runs", "at[0] AS p50", "at[1] AS p95", "at[2] AS p99"
        )
    )


def extract_metric_points(log: DataFrame) -> DataFrame:
    """Return one point per numeric or boolean entry in an event's metrics, with the remaining entries as labels."""
    # Nested values keep their raw JSON. With duplicate keys, the shorter parsed form is used (keys sorted, last value kept).
    raw_json = extract_member_json("metrics", "name")
    parsed_json = Json(f"{_METRICS.members}[name]").json
    nested_json = (
        f"if(length({parsed_json}) < length({raw_json}), {parsed_json}, {raw_json})"
    )
    label_text = f"if(token.kind = 'null', 'null', coalesce(token.text, {nested_json}))"
    is_point = "token.kind IN ('number', 'boolean')"
    labels = f"""sort_array(map_values(transform_values(
        map_filter(entries, (name, token) -> NOT {is_point}), (name, token) -> concat(name, '=', {label_text}))))"""
    return (
        _with_metrics(_deduplicate_events(log, "metrics IS NOT NULL"))
        .selectExpr("*", f"{_METRICS.member_tokens} AS entries")
        .selectExpr("*", f"{labels} AS labels")
        .selectExpr(
            "*",
            f"explode(map_filter(entries, (name, token) -> {is_point})) AS (metric_name, token)",
        )
        .selectExpr(
            "event_id",
            "metric_name",
            f"{period_start('logged_at', 1)} AS point_at",
            "endpoint",
            "storage_mode",
            "if(token.kind = 'number', double(token.text), NULL) AS double_value",
            "if(token.kind = 'boolean', token.text = 'true', NULL) AS bool_value",
            "labels",
        )
    )


def masked_log(
    log: DataFrame, configs: DataFrame, key_values: Sequence[str] = ()
) -> DataFrame:
    """Replace ``error_text`` with ``masked_text``, masking API keys, key names and known ``key_values``.

    The values are passed as data because literals would be exposed in query plans and event logs.
    """
    known_values = F.array()
    if key_values:
        known_values = log.sparkSession.createDataFrame(
            [(list(key_values),)], "secrets array<string>"
        ).scalar()
    secrets = "concat(known_values, coalesce(key_names, array()))"
    return (
        lookup(
            log.dropDuplicates(["event_id"]),
            configs.select("collector_id", "key_names"),
            ["collector_id"],
            "left",
        )
        .withColumn("known_values", known_values)
        .selectExpr(
            *log.columns, f"{mask_secrets('error_text', secrets)} AS masked_text"
        )
        .selectExpr("* EXCEPT (error_text)", "masked_text != error_text AS was_masked")
    )
