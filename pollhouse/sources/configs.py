"""Read collector configuration files and their endpoint entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollhouse.functions.endpoints import is_qualified_table
from pollhouse.operators.joins import lookup
from pollhouse.schemas import get_table_schema

# Defaults for settings that a configuration omits.
DEFAULT_STORAGE_MODE = "append"
DEFAULT_KEY_NAME = "default"
DEFAULT_FREQUENCY = "PT15M"
DEFAULT_RATE_LIMIT = 60

# Validation errors that prevent an entry from running, as SQL predicates on the output of ``explode_entries``.
ENTRY_VALIDATION_RULES = {
    "missing_name": "NOT is_named",
    "bad_storage_mode": "storage_mode NOT IN ('append', 'replace')",
    "missing_key": "NOT has_key",
    "missing_url": "coalesce(url, '') = ''",
    "bad_table": f"NOT {is_qualified_table('table_name')}",
}


def read_config_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files containing one collector configuration each. A malformed file fails the read."""
    return spark.read.schema(get_table_schema("collector_configs")).json(
        path, multiLine=True, mode="FAILFAST"
    )


def explode_entries(configs: DataFrame) -> DataFrame:
    """Return one row per collector and endpoint entry, filling nulls with defaults.

    ``is_shadowed`` marks an entry overridden by a later one with the same name in the same collector.
    """
    last_entry_no = "max(entry_no) OVER (PARTITION BY collector_id, entry.name)"
    key_name = f"coalesce(entry.api_key, '{DEFAULT_KEY_NAME}')"
    return configs.selectExpr(
        "*", "posexplode(endpoints) AS (entry_no, entry)"
    ).selectExpr(
        "collector_id",
        "entry_no",
        "entry.name AS endpoint",
        "coalesce(entry.name != '', false) AS is_named",
        f"coalesce(entry.name != '' AND entry_no < {last_entry_no}, false) AS is_shadowed",
        "entry.url",
        "entry.table_name",
        f"coalesce(entry.storage_mode, '{DEFAULT_STORAGE_MODE}') AS storage_mode",
        f"{key_name} AS api_key",
        f"coalesce(array_contains(key_names, {key_name}), false) AS has_key",
        f"coalesce(entry.frequency, '{DEFAULT_FREQUENCY}') AS frequency",
        "coalesce(entry.use_time_windows, false) AS use_time_windows",
        "coalesce(entry.max_retries, defaults.max_retries) AS max_retries",
        "coalesce(entry.retry_delay, defaults.retry_delay) AS retry_delay",
        "defaults.rate_limit",
        "defaults.timeout",
    )


def get_effective_entries(configs: DataFrame) -> DataFrame:
    """Return the effective entry for each collector and endpoint name."""
    return explode_entries(configs).filter("is_named AND NOT is_shadowed")


def with_page_limits(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``max_pages``, the pagination limit of each response's collector, or null if it has none."""
    limits = configs.filter("defaults.max_pages > 0").select(
        "collector_id", "defaults.max_pages"
    )
    return lookup(responses, limits, ["collector_id"], "left")
