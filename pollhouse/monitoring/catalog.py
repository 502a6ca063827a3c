"""The catalog of configured endpoints: validation, schedules and overdue runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.durations import YEAR, cron_schedule, duration_seconds
from pollhouse.functions.endpoints import endpoint_type, request_url
from pollhouse.functions.sql import all_matching_labels, first_matching_label
from pollhouse.functions.times import add_seconds
from pollhouse.monitoring.runs import ENDPOINT_KEYS, IS_COMPLETION
from pollhouse.sources.configs import (
    ENTRY_VALIDATION_RULES,
    get_effective_entries,
    explode_entries,
)

# Cap the interval so that the next run stays within the supported timestamp range.
_MAX_FREQUENCY_SECONDS = 1000 * YEAR


def catalog(configs: DataFrame) -> DataFrame:
    """Return one row per collector and endpoint, with defaults applied and the request URL built."""
    return get_effective_entries(configs).selectExpr(
        *ENDPOINT_KEYS,
        "table_name",
        "storage_mode",
        "api_key",
        "frequency",
        "use_time_windows",
        "max_retries",
        "retry_delay",
        "rate_limit",
        "timeout",
        f"{request_url('url')} AS request_url",
    )


def validate_entries(configs: DataFrame) -> DataFrame:
    """Return all validation errors for every entry, so that a configuration can be fixed in one pass."""
    validation_rules = ENTRY_VALIDATION_RULES | {
        "shadowed": "is_shadowed",
        "no_processor": f"is_named AND {endpoint_type('endpoint')} IS NULL",
    }
    return explode_entries(configs).selectExpr(
        "collector_id",
        "entry_no",
        f"explode({all_matching_labels(validation_rules)}) AS problem",
        "endpoint",
    )


def build_schedule(configs: DataFrame) -> DataFrame:
    """Return each endpoint's frequency in seconds and as a cron schedule, or null where it is invalid."""
    return (
        get_effective_entries(configs)
        .selectExpr(
            *ENDPOINT_KEYS,
            "frequency",
            f"{duration_seconds('frequency')} AS interval_seconds",
        )
        .selectExpr("*", f"{cron_schedule('interval_seconds')} AS cron")
    )


def get_schedule_status(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each configured or logged endpoint's last run, next run and state as of the latest log event."""
    schedule = build_schedule(configs).selectExpr(
        *ENDPOINT_KEYS,
        "frequency",
        f"if(interval_seconds <= {_MAX_FREQUENCY_SECONDS}, interval_seconds, NULL) AS seconds",
    )
    last_runs = (
        log.filter(IS_COMPLETION)
        .groupBy(*ENDPOINT_KEYS)
        .agg(F.max("logged_at").alias("last_run_at"))
    )
    state_conditions = {
        "not_configured": "frequency IS NULL",
        "invalid_frequency": "seconds IS NULL",
        "never_ran": "last_run_at IS NULL",
        "overdue": "next_run_at < log_end",
    }
    return (
        schedule.join(last_runs, ENDPOINT_KEYS, "full")
        .withColumn("next_run_at", F.expr(add_seconds("last_run_at", "seconds")))
        .withColumn("log_end", log.agg(F.max("logged_at")).scalar())
        .selectExpr(
            *ENDPOINT_KEYS,
            "last_run_at",
            "next_run_at",
            f"{first_matching_label(state_conditions, otherwise='on_time')} AS state",
        )
    )
