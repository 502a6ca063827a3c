"""Route and load landed responses according to each collector's configuration."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.errors import ConfigurationError, LoadError
from pollhouse.feeds import loading
from pollhouse.feeds.feed import Feed
from pollhouse.feeds.registry import FEEDS
from pollhouse.functions.endpoints import endpoint_type
from pollhouse.functions.sql import first_matching_label
from pollhouse.operators.joins import lookup
from pollhouse.session import (
    Materializer,
    run_concurrently,
    empty_dataframe,
    scratch_tables,
)
from pollhouse.sinks.table import StorageMode, Table
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.configs import ENTRY_VALIDATION_RULES, get_effective_entries
from pollhouse.sources.configured import COMPLETIONS, get_routed_table
from pollhouse.sources.responses import RESPONSE_KEYS, RUN_KEYS, parse_envelopes

logger = logging.getLogger(__name__)

SERVER_TIMESTAMPS = "server_timestamps"
DISPATCHED = "dispatched"

_LOAD_FAILURE = "load broke down"
_RESULT_SCHEMA = "endpoint string, run_at timestamp_ntz, row_count bigint, error string, duration_seconds double"


def _classify_outcome(fetch_failed: str) -> str:
    checks = {
        "not_configured": "entry_no IS NULL",
        "no_processor": "endpoint_type IS NULL",
        "bad_storage_mode": ENTRY_VALIDATION_RULES["bad_storage_mode"],
        "missing_key": ENTRY_VALIDATION_RULES["missing_key"],
        "missing_url": ENTRY_VALIDATION_RULES["missing_url"],
        "fetch_failed": fetch_failed,
        "bad_table": ENTRY_VALIDATION_RULES["bad_table"],
    }
    return first_matching_label(checks, otherwise=DISPATCHED)


def _join_runs_with_configs(
    responses: DataFrame, configs: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return each run with its collector config, ``responses`` count and ``route_hash``, without reading payloads."""
    response_counts = responses.groupBy(*RUN_KEYS).agg(
        F.count_distinct("seq").alias("responses")
    )
    first_responses = (
        responses.filter("seq = 1")
        .select(*RESPONSE_KEYS, "collector_id", "fetch_mode")
        .distinct()
    )
    runs = first_responses.join(response_counts, RUN_KEYS).selectExpr(
        *RUN_KEYS,
        "collector_id",
        "responses",
        f"{endpoint_type('endpoint', tuple(feed.endpoint_type for feed in feeds))} AS endpoint_type",
        f"{first_matching_label({feed.name: feed.condition for feed in feeds})} AS feed",
    )
    return lookup(
        runs, get_effective_entries(configs), ["collector_id", "endpoint"], "left"
    ).selectExpr(
        "*",
        f"xxhash64({_classify_outcome('false')}, feed, storage_mode, table_name) AS route_hash",
    )


def _filter_pending_runs(runs: DataFrame, completions: DataFrame) -> DataFrame:
    """Keep new runs, runs with additional responses, and failed runs whose route changed or whose load raised."""
    return runs.join(
        completions.selectExpr(*RUN_KEYS, "struct(*) AS logged"), RUN_KEYS, "left"
    ).filter(
        f"""logged IS NULL OR responses > logged.responses
        OR NOT logged.success AND (route_hash != logged.route_hash OR startswith(logged.error, '{_LOAD_FAILURE}'))"""
    )


def _route_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Parse each run's first response and classify the run's ``outcome``."""
    first_responses = parse_envelopes(
        responses.filter("seq = 1").join(runs, RUN_KEYS, "left_semi")
    )
    return runs.join(first_responses.select(*RUN_KEYS, "failure"), RUN_KEYS).selectExpr(
        *RUN_KEYS,
        "date(run_at) AS run_date",
        *(
            "collector_id",
            "responses",
            "route_hash",
            "failure",
            "endpoint_type",
            "feed",
            "storage_mode",
            "table_name",
        ),
        f"{_classify_outcome('failure IS NOT NULL')} AS outcome",
    )


def dispatch(
    responses: DataFrame,
    configs: DataFrame,
    warehouse: Warehouse,
    endpoint: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Load the landed runs for one or all configured endpoints and return their completion records.

    A run is reprocessed only if it has late-arriving responses, or if it failed and either its
    configuration has changed or its load raised. Use ``sources.configured`` to read the tables.
    """
    spark = warehouse.spark
    completions = warehouse.table(COMPLETIONS)
    if endpoint is not None:
        if (
            get_effective_entries(configs)
            .filter(F.col("endpoint") == endpoint)
            .isEmpty()
        ):
            raise ConfigurationError(
                f"No collector is configured for the endpoint {endpoint!r}"
            )
        responses = responses.filter(F.col("endpoint") == endpoint)
    runs = _join_runs_with_configs(responses, configs, feeds)
    with scratch_tables(spark, "dispatch") as materialize:
        routes = materialize(
            _route_runs(
                materialize(
                    _filter_pending_runs(runs, completions.read())
                    if completions.exists()
                    else runs
                ),
                responses,
            )
        )
        dispatched = routes.filter(F.col("outcome") == DISPATCHED)
        feed_names = {
            name for (name,) in dispatched.select("feed").distinct().collect()
        }
        active_feeds = [feed for feed in feeds if feed.name in feed_names]

        def load_layout(layout: str) -> DataFrame:
            layout_feeds = [feed for feed in active_feeds if feed.layout == layout]
            layout_routes = dispatched.filter(
                F.col("feed").isin([feed.name for feed in layout_feeds])
            )
            return _load_isolated(
                layout_feeds, responses, layout_routes, warehouse, materialize
            )

        layout_results = run_concurrently(
            spark, load_layout, {feed.layout for feed in active_feeds}
        )
        results = reduce(
            DataFrame.unionByName,
            layout_results,
            empty_dataframe(spark, _RESULT_SCHEMA),
        )
        completions.replace_keys(
            _build_completions(routes, results), ["run_date", *RUN_KEYS]
        )
    _record_run_times(completions.read(), warehouse.table(SERVER_TIMESTAMPS))
    return completions.read().join(
        responses.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_semi"
    )


def raise_for_load_failures(runs: DataFrame, warehouse: Warehouse) -> None:
    """Raise ``LoadError`` if loading any of the dispatched ``runs`` raised, so schedulers detect the failure."""
    failed_loads = (
        warehouse.table(COMPLETIONS)
        .read()
        .filter(F.col("error").startswith(_LOAD_FAILURE))
    )
    if failure := failed_loads.join(runs, RUN_KEYS, "left_semi").first():
        raise LoadError(f"Feed {failure.feed}: {failure.error}")


def _load_isolated(
    feeds: Sequence[Feed],
    responses: DataFrame,
    routes: DataFrame,
    warehouse: Warehouse,
    materialize: Materializer,
) -> DataFrame:
    """Load the runs for feeds that share a layout. On error, mark them failed so other layouts can continue."""
    start_time = time.monotonic()
    try:
        with ExitStack() as stack:

            def extract_batch(feed: Feed) -> loading.Batch:
                feed_responses = responses.join(
                    routes.filter(F.col("feed") == feed.name), RUN_KEYS, "left_semi"
                )
                batch = stack.enter_context(loading.extract(feed, feed_responses))
                loading.append_new_findings(
                    warehouse.table(f"routed_{feed.name}_quarantine"), batch.rejected
                )
                return batch

            batches = run_concurrently(warehouse.spark, extract_batch, feeds)
            runs = reduce(DataFrame.union, (batch.runs for batch in batches))
            results = materialize(
                runs.selectExpr(*RUN_KEYS, "row_count", "detail AS error")
            )
            incoming_runs = routes.join(results.filter("row_count > 0"), RUN_KEYS)
            rows = reduce(DataFrame.union, (batch.rows for batch in batches))
            _write_routed(
                get_routed_table(warehouse, feeds[0]), rows, incoming_runs, materialize
            )
    except Exception as error:
        logger.exception("Loading %s failed", feeds[0].layout)
        error_summary = f"{_LOAD_FAILURE}: {type(error).__name__}: {str(error).strip()}".splitlines()[
            0
        ]
        results = routes.select(
            *RUN_KEYS, F.lit(0).alias("row_count"), F.lit(error_summary).alias("error")
        )
    # The runs were loaded together, so prorate the elapsed time by row count.
    weight = (F.col("row_count") + 1) / results.selectExpr(
        "sum(row_count + 1)"
    ).scalar()
    return results.withColumn(
        "duration_seconds", weight * (time.monotonic() - start_time)
    )


def _write_routed(
    table: Table, rows: DataFrame, incoming_runs: DataFrame, materialize: Materializer
) -> None:
    """Update each configured table as if its runs were applied chronologically, regardless of arrival order.

    Each table retains its latest replace-mode run and any later append-mode runs. A stored run is
    rewritten if late-arriving responses have added rows. All changes are applied in a single commit.
    """
    key_columns = ["table_name", *loading.LINEAGE_COLUMNS]
    runs = incoming_runs.selectExpr(
        "table_name",
        "endpoint AS _endpoint",
        "run_at AS _run_at",
        f"storage_mode = '{StorageMode.REPLACE}' AS _replaces",
        "row_count AS arriving",
        "0L AS stored",
    )
    if table.exists():
        stored_runs = (
            table.read_around(runs, "table_name")
            .groupBy(*key_columns, "_replaces")
            .agg(F.lit(0), F.count("*"))
        )
        runs = runs.union(stored_runs)
    runs = runs.groupBy(*key_columns).agg(
        *(F.max(name).alias(name) for name in ("_replaces", "arriving", "stored"))
    )
    cutoffs = (
        runs.filter("_replaces")
        .groupBy("table_name")
        .agg(F.expr("max(struct(_run_at, _endpoint)) AS cutoff"))
    )
    changes = materialize(
        lookup(runs, cutoffs, ["table_name"], "left")
        .withColumn("is_wiped", F.expr("(struct(_run_at, _endpoint) < cutoff) IS TRUE"))
        .filter("if(is_wiped, stored > 0, arriving > stored)")
    )
    upserts = rows.join(
        changes.filter("NOT is_wiped").select(*key_columns, "_replaces"),
        loading.LINEAGE_COLUMNS,
    )
    table.replace_keys(upserts, key_columns, also_remove=changes.filter("is_wiped"))


def _build_completions(routes: DataFrame, results: DataFrame) -> DataFrame:
    """Build one completion record per run."""
    skip_reason = f"if(outcome = '{DISPATCHED}', 'no feed reads this endpoint', concat_ws(': ', outcome, failure))"
    return routes.join(results, RUN_KEYS, "left").selectExpr(
        "* EXCEPT (failure, row_count, error, duration_seconds)",
        "coalesce(duration_seconds, 0) AS duration_seconds",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(row_count > 0, false) AS success",
        f"if(row_count IS NULL, {skip_reason}, error) AS error",
    )


def _record_run_times(completions: DataFrame, table: Table) -> None:
    run_times = completions.selectExpr("run_at AS timestamp")
    table.write(run_times.exceptAll(table.read()) if table.exists() else run_times)
