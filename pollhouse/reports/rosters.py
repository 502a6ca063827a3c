"""Member history reports derived from the append-only roster snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.sql import struct
from pollhouse.operators.sequences import collapse_consecutive_states, with_neighbours
from pollhouse.reports.factions import SNAPSHOT_KEYS, SNAPSHOT_HOUR
from pollhouse.reports.standard import MEMBER_KEYS


def build_validity_periods(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a member's name, level and position are unchanged."""
    states = (
        history.groupBy(*MEMBER_KEYS, "server_timestamp")
        .agg(F.max(F.struct("level", "name", "position")).alias("state"))
        .select(*MEMBER_KEYS, "server_timestamp", "state.*")
    )
    state_cols = ["name", "level", "position"]
    return collapse_consecutive_states(
        states, MEMBER_KEYS, "server_timestamp", SNAPSHOT_HOUR, state_cols
    ).selectExpr(
        *MEMBER_KEYS,
        "first_at AS valid_from",
        "next_at AS valid_to",
        *state_cols,
        "length AS snapshots",
    )


def find_membership_changes(history: DataFrame) -> DataFrame:
    """Find members who joined, rejoined or left a faction between consecutive snapshots.

    A member joined or rejoined if their previous appearance is not the faction's previous
    snapshot, and left if their next appearance is not the faction's next snapshot.
    """

    def get_adjacent_timestamps(
        keys: list[str], prev_col: str, next_col: str
    ) -> DataFrame:
        return with_neighbours(
            history.select(*keys, "server_timestamp").distinct(),
            keys,
            ["server_timestamp"],
            SNAPSHOT_HOUR,
            lambda window: {
                prev_col: F.lag("server_timestamp").over(window),
                next_col: F.lead("server_timestamp").over(window),
            },
        )

    faction_snapshots = get_adjacent_timestamps(
        ["faction_id"], "polled_before", "polled_after"
    )
    member_snapshots = get_adjacent_timestamps(MEMBER_KEYS, "seen_before", "seen_after")
    arrival_type = "CASE WHEN NOT seen_before <=> polled_before THEN if(seen_before IS NULL, 'joined', 'rejoined') END"
    departure_type = "CASE WHEN NOT seen_after <=> polled_after THEN 'left' END"
    arrival = struct(
        {
            "changed_at": "server_timestamp",
            "previous_at": "polled_before",
            "change_type": arrival_type,
        }
    )
    departure = struct(
        {
            "changed_at": "polled_after",
            "previous_at": "server_timestamp",
            "change_type": departure_type,
        }
    )
    return (
        member_snapshots.join(faction_snapshots, SNAPSHOT_KEYS)
        .selectExpr(*MEMBER_KEYS, f"inline(array({arrival}, {departure}))")
        .filter("change_type IS NOT NULL")
    )
