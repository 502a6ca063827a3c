"""Loading a feed: from landed responses to its table, its quarantine and its log of runs.

Every loaded row carries the run it came from. Each write looks at these to decide what is new,
so a load can be stopped anywhere and repeated, or be given overlapping batches.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.feeds.feed import Feed
from pollhouse.functions.sql import first_matching_label
from pollhouse.operators.joins import lookup
from pollhouse.operators.walks import ABSENT
from pollhouse.session import run_concurrently, materialized, scratch_tables
from pollhouse.sinks.table import Table
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.responses import RESPONSE_KEYS, RUN_KEYS, parse_envelopes

LINEAGE_COLUMNS = ["_endpoint", "_run_at"]
REJECTED_COLUMNS = [*RESPONSE_KEYS, "element_no", "reason", "bad_columns", "raw_json"]


@dataclass(frozen=True)
class Batch:
    """What a feed makes of some responses.

    Attributes:
        rows: The rows for the table, in the feed's ``stored_schema``.
        rejected: The elements that cannot be loaded, each with its place, reason and JSON.
        runs: Per run, the ``responses`` read, ``row_count``, ``rejected_count``, ``null_counts`` as sorted
            ``column=count``, the ``error`` (fetch_failed, incomplete or no_rows) and its ``detail``.
    """

    rows: DataFrame
    rejected: DataFrame
    runs: DataFrame


def read_feed(feed: Feed, responses: DataFrame) -> DataFrame:
    """The typed records of all ``responses``, rejected ones included, without the raw payloads.

    If they have a column ``max_pages``, that page is the last of its run whatever it links to.
    """
    has_next = (
        "has_next AND NOT seq <=> max_pages"
        if "max_pages" in responses.columns
        else "has_next"
    )
    opened = parse_envelopes(responses).selectExpr(
        *RESPONSE_KEYS, "failure", f"{has_next} AS has_next", "body"
    )
    return feed.to_records(opened).drop("body", "element")


@contextmanager
def extract(feed: Feed, responses: DataFrame) -> Iterator[Batch]:
    """Turn the feed's share of ``responses`` into a batch, which lasts for the block and is parsed only once."""
    with scratch_tables(responses.sparkSession, feed.name) as store:
        records = store(read_feed(feed, responses.filter(feed.condition)))
        counted, ends = records, records.filter(
            "coalesce(element_no, 0) = 0"
        ).withColumnRenamed("seq", "stop_seq")
        if feed.walk:
            ends = store(feed.walk(records))
            counted = lookup(
                records, ends.select(*RUN_KEYS, "last_seq"), RUN_KEYS
            ).filter("seq <= last_seq")
        if feed.pick_winners:
            counted = store(feed.pick_winners(counted.filter("record_id IS NOT NULL")))
        rows = feed.to_rows(
            counted.filter("record IS NOT NULL AND reason IS NULL")
        ).selectExpr(
            *feed.columns.names,
            "endpoint AS _endpoint",
            "run_at AS _run_at",
            "date(run_at) AS _run_date",
        )
        runs = _summarize_runs(
            feed,
            responses,
            ends,
            rows,
            counted.filter(~F.col("reason").isin(*feed.ignored)),
        )
        yield Batch(
            rows, records.filter("reason IS NOT NULL").select(*REJECTED_COLUMNS), runs
        )


def _get_landed_runs(feed: Feed, responses: DataFrame) -> DataFrame:
    """The feed's runs, with the number of distinct ``responses`` that it reads of each. No payload is touched."""
    readable = (
        "count(DISTINCT if(seq >= 1, seq, NULL))"
        if feed.walk
        else "max(bigint(seq = 1))"
    )
    return (
        responses.filter(feed.scope)
        .groupBy(*RUN_KEYS)
        .agg(F.expr(readable).alias("responses"))
    )


def _summarize_runs(
    feed: Feed, responses: DataFrame, ends: DataFrame, rows: DataFrame, lost: DataFrame
) -> DataFrame:
    optional = [field.name for field in feed.columns if field.nullable]
    null_counts = ", ".join(
        f"'{name}=' || nullif(count_if({name} IS NULL), 0)" for name in optional
    )
    yields = rows.groupBy(
        F.col("_endpoint").alias("endpoint"), F.col("_run_at").alias("run_at")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr(
            f"sort_array(array_compact(CAST(array({null_counts}) AS array<string>))) AS null_counts"
        ),
    )
    failures = ends.select(*RUN_KEYS, "stop_seq", "failure")
    facts = [
        _get_landed_runs(feed, responses),
        failures,
        yields,
        lost.select(*RUN_KEYS, "reason"),
    ]
    error = first_matching_label(
        {
            "fetch_failed": "responses = 0 OR failure IS NOT NULL AND stop_seq = 1",
            "incomplete": "failure IS NOT NULL",
            "no_rows": "row_count = 0",
        }
    )
    return (
        reduce(
            lambda some, more: some.unionByName(more, allowMissingColumns=True), facts
        )
        .groupBy(*RUN_KEYS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in (
                    "responses",
                    "stop_seq",
                    "failure",
                    "null_counts",
                    "reason",
                )
            ),
            F.zeroifnull(F.max("row_count")).alias("row_count"),
            F.count("reason").alias("rejected_count"),
        )
        .selectExpr(
            *RUN_KEYS,
            "date(run_at) AS run_date",
            "responses",
            "row_count",
            "rejected_count",
            "coalesce(null_counts, array()) AS null_counts",
            f"{error} AS error",
            f"""CASE WHEN responses = 0 THEN '{ABSENT}' WHEN failure IS NOT NULL THEN failure
                WHEN row_count = 0 THEN concat_ws(': ', 'no rows', reason) END AS detail""",
        )
    )


def get_feed_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(feed.table, feed.stored_schema)


def read_loaded_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """The feed's table without the columns that say where a row came from."""
    return get_feed_table(warehouse, feed).read().selectExpr(*feed.columns.names)


def run_log(warehouse: Warehouse, feed: Feed) -> Table:
    """One entry per run of the feed, as ``Batch.runs`` describes."""
    return warehouse.table(f"{feed.name}_runs")


def load(feed: Feed, responses: DataFrame, warehouse: Warehouse) -> None:
    """Load the feed's responses into its table, appending or replacing as the feed says.

    Rejected elements go to ``<feed>_quarantine`` and every run to ``<feed>_runs``, where a response
    that lands late corrects its run's entry.
    """
    table = get_feed_table(warehouse, feed)
    with extract(feed, responses) as batch:

        def write_rows() -> None:
            if feed.replace_by is None:
                table.append_new(batch.rows, LINEAGE_COLUMNS, since="_run_date")
            else:
                overwrite_with_latest_run(table, batch.rows, feed.replace_by)

        def write_findings() -> None:
            append_new_findings(
                warehouse.table(f"{feed.name}_quarantine"), batch.rejected
            )
            _log_runs(run_log(warehouse, feed), batch.runs)

        run_concurrently(warehouse.spark, operator.call, [write_rows, write_findings])


def _log_runs(log: Table, runs: DataFrame) -> None:
    """Enter the runs that are new, or that now have more responses than their entry knows of."""
    if not log.exists():
        log.overwrite(runs)
        return
    with materialized(runs, "runs") as entries:
        logged = log.read_around(entries, "run_date").selectExpr(
            *RUN_KEYS, "responses AS logged"
        )
        changed = (
            entries.join(logged, RUN_KEYS, "left")
            .filter("logged IS NULL OR responses > logged")
            .drop("logged")
        )
        log.replace_keys(changed, ["run_date", *RUN_KEYS])


def filter_pending_responses(
    feed: Feed, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Leave out the runs that need no second parse, failed ones too.

    Those are logged with all the responses that have landed, and any rows that they yield are
    stored or have been replaced by a newer run's.
    """
    table = get_feed_table(warehouse, feed)
    log = run_log(warehouse, feed)
    if not (table.exists() and log.exists()):
        return responses
    stored = (
        table.read()
        .groupBy(F.col("_endpoint").alias("endpoint"), F.col("_run_at").alias("run_at"))
        .count()
    )
    runs = (
        _get_landed_runs(feed, responses)
        .join(
            log.read().selectExpr(*RUN_KEYS, "responses AS logged", "row_count"),
            RUN_KEYS,
            "left",
        )
        .join(stored, RUN_KEYS, "left")
    )
    is_kept = "row_count <= zeroifnull(count)"
    if feed.replace_by is not None:
        runs = lookup(
            runs,
            stored.groupBy("endpoint").agg(F.max("run_at").alias("newest")),
            ["endpoint"],
            "left",
        )
        is_kept += " OR run_at < newest"
    unsettled = runs.filter(f"(responses <= logged AND ({is_kept})) IS NOT TRUE")
    return lookup(responses, unsettled.select(*RUN_KEYS), RUN_KEYS, "left_semi")


def append_new_findings(table: Table, findings: DataFrame) -> None:
    """Append what is said about responses, unless the table says it already."""
    table.append_new(
        findings.selectExpr("*", "date(run_at) AS run_date"),
        RESPONSE_KEYS,
        since="run_date",
    )


def overwrite_with_latest_run(
    table: Table, rows: DataFrame, scope: Sequence[str]
) -> None:
    """In each ``scope``, put the newest run in place of the stored rows, unless those are newer still.

    A run that is already stored is only written again if it now has more rows, because late
    windows have made it longer.
    """

    def runs(frame: DataFrame, is_stored: bool) -> DataFrame:
        precedence = f"struct(_run_at, _endpoint, count(*) AS row_count, {is_stored} AS is_stored)"
        return frame.groupBy(*scope, *LINEAGE_COLUMNS).agg(
            F.expr(precedence).alias("run")
        )

    candidates = runs(rows, is_stored=False)
    if table.exists():
        candidates = candidates.union(
            runs(table.read().filter("_run_at IS NOT NULL"), is_stored=True)
        )
    winners = (
        candidates.groupBy(*scope)
        .agg(F.max("run").alias("run"))
        .filter("NOT run.is_stored")
    )
    newest = lookup(
        rows,
        winners.select("run._endpoint", "run._run_at", *scope),
        [*scope, *LINEAGE_COLUMNS],
        "left_semi",
    )
    if scope:
        table.replace_keys(newest, scope)
    else:
        table.write(newest, "replace")
