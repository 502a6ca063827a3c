"""Checks of the stored crimes: value ranges, links to other tables, and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.sql import all_matching_labels
from pollhouse.functions.times import HOUR, add_seconds
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import top_n_per_key

_PERCENTAGE_COLUMNS = (
    "slots_user_progress",
    "slots_success_chance",
    "slots_crime_pass_rate",
    "rewards_payout_percentage",
)
_REWARD_COLUMNS = ("rewards_money", "rewards_respect", "rewards_items_quantity")
_STAGE_TIME_COLUMNS = (
    "created_at",
    "planning_at",
    "ready_at",
    "executed_at",
    "rewards_payout_paid_at",
)

# When a row breaks each rule. NaN is greater than any number, so it is out of range too.
RANGE_RULES = {
    "difficulty": "difficulty NOT BETWEEN 1 AND 10",
    "percent": " OR ".join(
        f"{column} NOT BETWEEN 0 AND 100" for column in _PERCENTAGE_COLUMNS
    ),
    "negative_reward": " OR ".join(f"{column} < 0" for column in _REWARD_COLUMNS),
    "time_order": " OR ".join(
        f"{later} < {earlier}"
        for place, later in enumerate(_STAGE_TIME_COLUMNS)
        for earlier in _STAGE_TIME_COLUMNS[:place]
    ),
    "future": "executed_at > server_timestamp",
}


def find_range_violations(crimes: DataFrame) -> DataFrame:
    """Per crime and rule of ``RANGE_RULES``, the number of rows that break it."""
    return (
        crimes.filter(" OR ".join(RANGE_RULES.values()))
        .selectExpr(
            "faction_id",
            "id AS crime_id",
            f"explode({all_matching_labels(RANGE_RULES)}) AS rule",
        )
        .groupBy("faction_id", "crime_id", "rule")
        .agg(F.expr("count(*) AS row_count"))
    )


def find_orphaned_references(
    crimes: DataFrame, members: DataFrame, items: DataFrame
) -> DataFrame:
    """The members and items that crime rows name but the faction's roster or the catalog lacks."""
    mention = ["faction_id", "column_name", "missing_id"]

    def unknown(columns: list[str], known: DataFrame) -> DataFrame:
        return (
            crimes.unpivot(["faction_id", "id"], columns, "column_name", "missing_id")
            .filter("missing_id IS NOT NULL")
            .transform(lookup, known, known.columns, "left_anti")
            .groupBy(*mention)
            .agg(
                F.expr("count(*) AS row_count"), F.count_distinct("id").alias("crimes")
            )
        )

    rosters = members.selectExpr("faction_id", "id AS missing_id").distinct()
    players = members.selectExpr(
        "id AS missing_id", "true AS found_elsewhere"
    ).distinct()
    strangers = unknown(["slots_user_id", "rewards_payout_paid_by"], rosters)
    missing_members = lookup(strangers, players, ["missing_id"], "left")
    missing_items = unknown(
        ["slots_item_requirement_id", "rewards_items_id"],
        items.selectExpr("id AS missing_id"),
    )
    return missing_members.unionByName(
        missing_items, allowMissingColumns=True
    ).selectExpr(
        *mention,
        "row_count",
        "crimes",
        "coalesce(found_elsewhere, false) AS found_elsewhere",
    )


def check_freshness(
    crimes: DataFrame, max_age_seconds: int = HOUR, sample_size: int = 5
) -> DataFrame:
    """Per faction, how many rows are recent compared with the table's newest, and the ids of the very newest."""
    cutoff = crimes.selectExpr(
        add_seconds("max(server_timestamp)", -max_age_seconds)
    ).scalar()
    polls = crimes.groupBy("faction_id", "server_timestamp").count()
    totals = (
        polls.withColumn("is_recent", F.col("server_timestamp") >= cutoff)
        .groupBy("faction_id")
        .agg(
            F.max("server_timestamp").alias("latest_at"),
            F.expr("sum(if(is_recent, count, 0)) AS recent_rows"),
        )
    )
    recent = crimes.select("faction_id", "server_timestamp", "id").filter(
        F.col("server_timestamp") >= cutoff
    )
    samples = (
        top_n_per_key(
            recent,
            ["faction_id"],
            [F.desc("server_timestamp"), F.desc("id")],
            sample_size,
        )
        .groupBy("faction_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(server_timestamp, id)), false).id AS newest_ids"
            )
        )
    )
    return totals.join(samples, "faction_id", "left").selectExpr(
        *totals.columns,
        "recent_rows > 0 AS is_fresh",
        "coalesce(newest_ids, array()) AS newest_ids",
    )
