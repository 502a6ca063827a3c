"""Tables with one row per crime, upserted from observations rather than overwritten per faction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.feeds.crimes import extract_observations
from pollhouse.functions.sql import first_matching_label
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import top_n_per_key
from pollhouse.session import materialized
from pollhouse.sinks.table import Table

CRIME_KEY = ["faction_id", "crime_id"]

FIRST_SEEN_SCHEMA = """
    faction_id bigint NOT NULL, crime_id bigint NOT NULL, first_run_at timestamp_ntz NOT NULL,
    first_seq int NOT NULL, name string NOT NULL, status string NOT NULL
"""


def get_latest_stored_states(crimes: DataFrame) -> DataFrame:
    """Return each crime's latest state from the flattened table, to seed ``merge_latest_states``."""
    return (
        crimes.groupBy("faction_id", F.col("id").alias("crime_id"))
        .agg(F.max(F.struct("server_timestamp", "status", "name")).alias("newest"))
        .selectExpr(
            *CRIME_KEY,
            "newest.name",
            "newest.status",
            "newest.server_timestamp AS seen_at",
            "'kept' AS action",
        )
    )


def merge_latest_states(table: Table, responses: DataFrame) -> None:
    """Upsert crimes that are new or have a newer observation; ``action`` records the last merge action."""
    action = first_matching_label(
        {
            "inserted": "stored IS NULL",
            "confirmed": "name = stored.name AND status = stored.status",
        },
        otherwise="updated",
    )
    with _join_with_stored(
        table, responses, [F.desc("run_at"), "seq", F.desc("element_no")]
    ) as latest:
        changes = latest.filter("stored IS NULL OR run_at > stored.seen_at")
        table.replace_keys(
            changes.selectExpr(
                *CRIME_KEY, "name", "status", "run_at AS seen_at", f"{action} AS action"
            ),
            CRIME_KEY,
        )


def merge_first_seen(table: Table, responses: DataFrame) -> None:
    """Upsert crimes that are new or have an earlier observation in a late-arriving response."""
    with _join_with_stored(
        table, responses, ["run_at", "seq", F.desc("element_no")]
    ) as earliest:
        changes = earliest.filter(
            "stored IS NULL OR (run_at, seq) < (stored.first_run_at, stored.first_seq)"
        )
        table.replace_keys(
            changes.selectExpr(
                *CRIME_KEY,
                "run_at AS first_run_at",
                "seq AS first_seq",
                "name",
                "status",
            ),
            CRIME_KEY,
        )


@contextmanager
def _join_with_stored(
    table: Table, responses: DataFrame, order: Sequence[Column | str]
) -> Iterator[DataFrame]:
    """Left join each crime's first observation by ``order`` to its ``stored`` row, for the batch's factions only."""
    with materialized(
        top_n_per_key(extract_observations(responses), CRIME_KEY, order), "sightings"
    ) as observations:
        factions = observations.select("faction_id").distinct()
        stored = lookup(
            table.read_around(observations, "faction_id"),
            factions,
            ["faction_id"],
            "left_semi",
        )
        yield observations.join(
            stored.selectExpr(*CRIME_KEY, "struct(*) AS stored"), CRIME_KEY, "left"
        )
