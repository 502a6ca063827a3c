"""The five standard reports for faction leaders.

No broadcast hints are used. Spark broadcasts the roster and item catalog when their measured size
is under the threshold, and otherwise falls back to a shuffle join with skew handling.
Sorting uses range partitioning, so a large faction's report is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.numbers import rounded_quotient, widen_to_decimal
from pollhouse.functions.sql import literal
from pollhouse.functions.times import DAY, HOUR, elapsed
from pollhouse.operators.sequences import top_n_per_key

PROFILE_URL = "https://game.example/profile?id="
DIFFICULTIES = range(1, 11)

# Minimum pass rate for a member to qualify at a difficulty.
PROVEN_PASS_RATE = 80

IS_SUCCESSFUL = "status = 'Successful'"
IS_PAID = (
    f"{IS_SUCCESSFUL} AND rewards_payout_paid_at IS NOT NULL AND rewards_money > 0"
)
IS_SPLIT = "rewards_payout_type = 'balance'"

MEMBER_KEYS = ["faction_id", "member_id"]

# Sort order of each report within a faction. A leading minus sign means descending.
SORT_COLUMNS = {
    "crime_earnings": "payout_date crime_id crime_name",
    "crimes_with_names": "crime_id position started_at member_id",
    "member_activity": (
        "-recommended_difficulty is_in_oc crimes_7d crimes_30d -level -days_in_faction position -days_inactive name"
    ),
    "required_items": "difficulty name position",
    "crime_overview": "difficulty name",
}


def in_report_order(rows: DataFrame, report: str) -> DataFrame:
    sort_keys = [
        F.desc(key[1:]) if key.startswith("-") else key
        for key in SORT_COLUMNS[report].split()
    ]
    return rows.orderBy("faction_id", *sort_keys)


def crime_earnings(crimes: DataFrame, payouts_per_faction: int = 100) -> DataFrame:
    """Return each faction's earliest payouts, split into faction and participant shares.

    Sums run over the denormalized rows, so a crime's money is counted once per slot and reward item;
    ``earnings.compute_member_earnings`` counts it once per crime. Amounts are cast to strings so
    spreadsheets do not reformat them.
    """

    def build_share_expr(fraction: str) -> str:
        amount = f"round(rewards_money * ({fraction}))"
        return f"coalesce(try_cast({amount} AS bigint), try_cast({amount} AS decimal(38, 0)))"

    crew_fraction = "rewards_payout_percentage / 100D"
    amount_exprs = {
        "total_money": widen_to_decimal("rewards_money"),
        "faction_money": f"if({IS_SPLIT}, {build_share_expr(f'1 - {crew_fraction}')}, 0)",
        "participant_money": f"if({IS_SPLIT}, {build_share_expr(crew_fraction)}, rewards_money)",
    }
    sort_keys = ["payout_date", "crime_id", "crime_name"]
    payouts = (
        crimes.filter(IS_PAID)
        .selectExpr(
            "*",
            "date(rewards_payout_paid_at) AS payout_date",
            "id AS crime_id",
            "name AS crime_name",
        )
        .groupBy("faction_id", *sort_keys)
        .agg(
            *(
                F.expr(f"string(sum({expr})) AS {name}")
                for name, expr in amount_exprs.items()
            )
        )
    )
    return in_report_order(
        top_n_per_key(payouts, ["faction_id"], sort_keys, payouts_per_faction),
        "crime_earnings",
    )


def crimes_with_names(
    crimes: DataFrame,
    members: DataFrame,
    items: DataFrame,
    profile_url: str = PROFILE_URL,
) -> DataFrame:
    """Enrich each crime row with the member name, required item name and member profile URL."""
    member_names = members.selectExpr(
        "faction_id", "id AS slots_user_id", "name AS member_name"
    )
    item_names = items.selectExpr(
        "id AS slots_item_requirement_id", "name AS item_name"
    )
    return (
        crimes.join(member_names, ["faction_id", "slots_user_id"], "left")
        .join(item_names, "slots_item_requirement_id", "left")
        .selectExpr(
            "faction_id",
            "id AS crime_id",
            "name AS crime_name",
            "difficulty",
            "status",
            "created_at AS started_at",
            "planning_at AS planning_started",
            "ready_at",
            "executed_at",
            "expired_at AS expires_at",
            "slots_position AS position",
            "coalesce(member_name, 'Empty') AS member_name",
            "slots_user_id AS member_id",
            "slots_user_joined_at AS member_joined_at",
            "slots_user_progress AS member_progress",
            "slots_success_chance AS success_chance",
            "slots_crime_pass_rate AS pass_rate",
            "coalesce(item_name, 'None') AS required_item",
            "slots_item_requirement_id AS required_item_id",
            "slots_item_requirement_is_reusable AS item_is_reusable",
            "slots_item_requirement_is_available AS item_is_available",
            "rewards_money AS money_reward",
            "rewards_respect AS respect_reward",
            "rewards_items_id AS reward_item_id",
            "rewards_items_quantity AS reward_item_quantity",
            "rewards_payout_type AS payout_type",
            "rewards_payout_percentage AS payout_percentage",
            "rewards_payout_paid_by AS paid_by_id",
            "rewards_payout_paid_at AS paid_at",
            f"concat({literal(profile_url)}, slots_user_id) AS member_profile",
        )
        .transform(in_report_order, "crimes_with_names")
    )


def member_activity(
    crimes: DataFrame, members: DataFrame, profile_url: str = PROFILE_URL
) -> DataFrame:
    """Return each member's recent successful crime counts, best pass rate per difficulty and recommended difficulty.

    Members are sorted by highest recommended difficulty, then availability, then fewest recent crimes.
    """
    successful_crimes = crimes.filter(
        f"{IS_SUCCESSFUL} AND slots_user_id IS NOT NULL"
    ).withColumnRenamed("slots_user_id", "member_id")
    recent_counts = (
        successful_crimes.selectExpr(
            *MEMBER_KEYS,
            "id",
            f"{elapsed('executed_at', 'server_timestamp', DAY)} AS age",
        )
        .filter("age <= 30")
        .groupBy(*MEMBER_KEYS, "id")
        .agg(F.min("age").alias("age"))
        .groupBy(*MEMBER_KEYS)
        .agg(
            F.expr("count(*) AS crimes_30d"), F.expr("count_if(age <= 7) AS crimes_7d")
        )
    )
    best_rates = (
        successful_crimes.groupBy(*MEMBER_KEYS, "difficulty")
        .agg(F.expr("coalesce(max(slots_crime_pass_rate), 0) AS rate"))
        .groupBy(*MEMBER_KEYS)
        .agg(
            F.max("difficulty").alias("hardest"),
            F.max_by("rate", "difficulty").alias("rate_at_hardest"),
            *(
                F.expr(f"max(if(difficulty = {level}, rate, NULL)) AS rate_{level}")
                for level in DIFFICULTIES
            ),
        )
    )
    roster = members.selectExpr(
        "faction_id",
        "id AS member_id",
        "name",
        "level",
        "days_in_faction",
        "position",
        f"{elapsed('last_action_timestamp', 'server_timestamp', DAY)} AS days_inactive",
        "is_in_oc",
    ).distinct()
    return (
        roster.join(
            recent_counts.join(best_rates, MEMBER_KEYS, "right"), MEMBER_KEYS, "left"
        )
        .selectExpr(
            *roster.columns,
            "coalesce(crimes_30d, 0) AS crimes_30d",
            "coalesce(crimes_7d, 0) AS crimes_7d",
            f"if(hardest > 1, hardest - int(rate_at_hardest < {PROVEN_PASS_RATE}), 1) AS recommended_difficulty",
            f"concat({literal(profile_url)}, member_id) AS profile_url",
            *(f"rate_{level}" for level in DIFFICULTIES),
        )
        .transform(in_report_order, "member_activity")
    )


def required_items(crimes: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct required items per faction, crime type and position."""
    requirements = crimes.selectExpr(
        "faction_id",
        "difficulty",
        "name",
        "slots_position AS position",
        "slots_item_requirement_id AS item_id",
        "slots_item_requirement_is_reusable AS is_reusable",
    )
    enriched = requirements.join(
        items.selectExpr("id AS item_id", "name AS item_needed"), "item_id", "left"
    )
    deduplicated = enriched.select(
        "faction_id", "difficulty", "name", "position", "item_needed", "is_reusable"
    ).distinct()
    return in_report_order(deduplicated, "required_items")


def crime_overview(crimes: DataFrame) -> DataFrame:
    """Return average respect, reward, planning days and pay per position for each faction and crime type.

    The averages weight each crime instance by its row count times its rewarded row count. This is
    equivalent to a self-join of those rows, but uses two aggregations to avoid the quadratic cost.
    """
    planning_hours = elapsed("planning_at", "ready_at", HOUR)
    instances = crimes.groupBy("faction_id", "name", "id").agg(
        F.min("difficulty").alias("difficulty"),
        F.expr("count(*) AS row_count"),
        F.expr("count(coalesce(rewards_respect, rewards_money)) AS rewarded_rows"),
        F.max("rewards_respect").alias("respect"),
        F.max("rewards_money").alias("money"),
        F.expr(f"sum({planning_hours}) AS hours"),
        F.expr(f"count({planning_hours}) AS timed_rows"),
    )
    reward_weight = f"{widen_to_decimal('row_count')} * rewarded_rows"
    time_weight = widen_to_decimal("greatest(rewarded_rows, 1)")

    def build_weighted_mean(reward: str) -> str:
        return rounded_quotient(
            f"sum({reward_weight} * {reward})",
            f"sum(if({reward} IS NULL, 0, {reward_weight}))",
        )

    avg_planning_days = rounded_quotient(
        f"sum({time_weight} * hours)", f"24 * sum({time_weight} * timed_rows)"
    )
    return (
        instances.groupBy("faction_id", "name")
        .agg(
            F.min("difficulty").alias("difficulty"),
            F.expr(build_weighted_mean("respect")).alias("avg_respect"),
            F.expr(avg_planning_days).alias("days"),
            F.max("row_count").alias("positions"),
            F.expr(build_weighted_mean("money")).alias("avg_reward"),
        )
        .selectExpr(
            "*",
            f"{rounded_quotient('avg_reward', 'positions')} AS pay_per_position",
            f"{rounded_quotient('avg_reward', 'positions * days')} AS pay_per_position_day",
        )
        .transform(in_report_order, "crime_overview")
    )
