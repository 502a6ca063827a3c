"""Crew reports: connected players, open slot assignments and active player counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.sketches import distinct_sketch
from pollhouse.operators.components import connected_components
from pollhouse.operators.joins import lookup
from pollhouse.operators.matching import assign_greedily
from pollhouse.operators.sequences import with_position, with_range_buckets
from pollhouse.reports.earnings import CRIME_KEYS
from pollhouse.reports.standard import IS_SUCCESSFUL, MEMBER_KEYS, PROVEN_PASS_RATE
from pollhouse.session import materialize, scratch_tables

_LEVEL_KEYS = ["faction_id", "difficulty"]


def find_connected_players(crimes: DataFrame) -> DataFrame:
    """Group players into connected components based on shared crimes, across all factions.

    Each crew member is linked to the crew's lowest member ID rather than pairwise, so the edge count
    never exceeds the row count. Crime ID 0 is excluded: it is a load default shared by unrelated crimes.
    """
    filled_slots = crimes.filter("slots_user_id IS NOT NULL AND id != 0")
    participants = filled_slots.selectExpr(
        "faction_id", "id AS crime_id", "slots_user_id AS member_id"
    )
    min_member_ids = participants.groupBy(*CRIME_KEYS).agg(
        F.min("member_id").alias("a")
    )
    components = connected_components(
        lookup(participants, min_member_ids, CRIME_KEYS).selectExpr(
            "a", "member_id AS b"
        )
    )
    memberships = materialize(
        participants.select(*MEMBER_KEYS)
        .distinct()
        .join(components.withColumnRenamed("node", "member_id"), "member_id", "left")
        .selectExpr(*MEMBER_KEYS, "coalesce(component, member_id) AS component"),
        "memberships",
    )
    groups = memberships.groupBy("component").agg(
        F.min("member_id").alias("group_id"),
        F.count_distinct("member_id").alias("group_size"),
        F.count_distinct("faction_id").alias("group_factions"),
    )
    return lookup(
        memberships.select("member_id", "component").distinct(), groups, ["component"]
    ).drop("component")


def assign_open_slots(
    crimes: DataFrame, members: DataFrame, min_score: int = PROVEN_PASS_RATE
) -> DataFrame:
    """Assign each open slot to the highest-scoring available member qualified at its difficulty or above.

    Slots are filled in descending order of difficulty. Slots with no eligible candidate get a null member.
    """
    open_slots = (
        crimes.filter(
            "status = 'Recruiting' AND slots_user_id IS NULL AND slots_position != ''"
        )
        .groupBy(
            "faction_id",
            F.col("id").alias("crime_id"),
            F.col("slots_position").alias("position"),
        )
        .agg(F.max("difficulty").alias("difficulty"))
    )
    with scratch_tables(crimes.sparkSession, "staffing") as store:
        slots = with_range_buckets(
            open_slots, [*_LEVEL_KEYS, "crime_id", "position"], "section", store
        )
        matches = assign_greedily(
            _score_candidates(crimes, members, slots, min_score), store
        )
        numbered = with_position(
            slots, _LEVEL_KEYS, ["crime_id", "position"], "section", "place"
        )
        assigned = numbered.join(
            matches.toDF(*_LEVEL_KEYS, "place", "member_id", "score"),
            [*_LEVEL_KEYS, "place"],
            "left",
        )
        return materialize(
            assigned.select(*open_slots.columns, "member_id", "score"), "slots"
        )


def _score_candidates(
    crimes: DataFrame, members: DataFrame, slots: DataFrame, min_score: int
) -> DataFrame:
    """Return each available member's best pass rate at or above each difficulty with open slots in the faction."""
    available_members = (
        members.groupBy("faction_id", F.col("id").alias("member_id"))
        .agg(F.count_if("is_in_oc").alias("engagements"))
        .filter("engagements = 0")
    )
    qualifying_rates = (
        crimes.filter(IS_SUCCESSFUL)
        .filter(F.col("slots_crime_pass_rate") >= min_score)
        .groupBy(
            "faction_id",
            F.col("slots_user_id").alias("member_id"),
            F.col("difficulty").alias("proven_at"),
        )
        .agg(F.max("slots_crime_pass_rate").alias("rate"))
        .join(available_members, MEMBER_KEYS, "left_semi")
    )
    return (
        lookup(
            qualifying_rates,
            slots.groupBy(*_LEVEL_KEYS).agg(F.expr("count(*) AS places")),
            ["faction_id"],
        )
        .filter("proven_at >= difficulty")
        .groupBy(*_LEVEL_KEYS, "places", "member_id")
        .agg(F.max("rate"))
        .toDF("group", "level", "places", "candidate", "score")
    )


def estimate_active_players(
    crimes: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct players over trailing windows for each day with a successful crime.

    The input is scanned once to build a small HyperLogLog sketch per day; sketches are then merged per window.
    """
    daily_sketches = (
        crimes.filter(
            f"{IS_SUCCESSFUL} AND executed_at IS NOT NULL AND slots_user_id IS NOT NULL"
        )
        .groupBy(F.expr("date(executed_at) AS day"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(distinct_sketch("slots_user_id")).alias("players"),
        )
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, players, NULL))) AS members_{days}d"
        )
        for days in window_days
    ]
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
        )
        .groupBy(F.expr("date_add(day, age) AS activity_date"))
        .agg(F.expr("max(if(age = 0, row_count, NULL)) AS row_count"), *estimates)
        .filter("row_count IS NOT NULL")
    )
