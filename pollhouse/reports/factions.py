"""Time series reports over the append-only faction balance and profile snapshots.

Unbucketed window functions run only after the snapshots are aggregated to one row per day or week,
so partition size is bounded by the date range regardless of polling frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.functions.numbers import widen_to_decimal
from pollhouse.functions.times import DAY, HOUR, elapsed_micros, period_index
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import (
    as_of_join,
    with_neighbours,
    with_rank,
    with_range_buckets,
)
from pollhouse.session import materialize, scratch_tables

SNAPSHOT_KEYS = ["faction_id", "server_timestamp"]
SNAPSHOT_HOUR = period_index("server_timestamp", HOUR)


def _get_snapshot_balances(currency: DataFrame) -> DataFrame:
    return currency.groupBy(*SNAPSHOT_KEYS).agg(F.max("money").alias("money"))


def _with_known_respect(profiles: DataFrame) -> DataFrame:
    """Filter out profiles with a respect of 0, the load default when the API omits the value."""
    return profiles.filter("respect != 0").withColumnRenamed("id", "faction_id")


def compute_daily_balances(currency: DataFrame) -> DataFrame:
    """Compute each faction's daily closing balance and change, forward-filling days without a snapshot."""
    daily_window = Window.partitionBy("faction_id").orderBy("polled_on")
    polled_days = (
        currency.groupBy("faction_id", F.expr("date(server_timestamp) AS polled_on"))
        .agg(
            F.count_distinct("server_timestamp").alias("snapshots"),
            F.max(F.struct("server_timestamp", "money", "points")).alias("closing"),
        )
        .withColumns(
            {
                "previous": F.lag("closing").over(daily_window),
                "next_polled_on": F.lead("polled_on").over(daily_window),
            }
        )
    )
    filled_days = polled_days.selectExpr(
        "*",
        "explode(sequence(polled_on, coalesce(date_sub(next_polled_on, 1), polled_on))) AS balance_date",
    )
    return filled_days.selectExpr(
        "faction_id",
        "balance_date",
        "if(balance_date = polled_on, snapshots, 0) AS snapshots",
        "closing.money",
        "closing.points",
        "if(balance_date = polled_on, try_subtract(closing.money, previous.money), 0) AS money_change",
        "if(balance_date = polled_on, try_subtract(closing.points, previous.points), 0) AS points_change",
    )


def rank_weekly_respect(profiles: DataFrame) -> DataFrame:
    """Rank factions within each week by week-over-week respect gain."""
    weekly_window = Window.partitionBy("faction_id").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(weekly_window)) == 7
    )
    gains = (
        _with_known_respect(profiles)
        .groupBy(
            "faction_id", F.expr("trunc(date(server_timestamp), 'week') AS week_start")
        )
        .agg(F.max(F.struct("server_timestamp", "respect", "name")).alias("closing"))
        .select("faction_id", "week_start", "closing.name", "closing.respect")
        .withColumn(
            "respect_gain",
            F.when(
                is_consecutive,
                F.try_subtract("respect", F.lag("respect").over(weekly_window)),
            ),
        )
    )
    ranked = with_rank(gains, ["week_start"], "respect_gain", "gain_rank")
    return ranked.select(*gains.columns, "gain_rank")


def money_per_member(currency: DataFrame, profiles: DataFrame) -> DataFrame:
    """Divide each balance by the faction's member count as of the balance timestamp."""
    member_counts = profiles.groupBy(
        F.col("id").alias("faction_id"), "server_timestamp"
    ).agg(F.max("members").alias("members"))
    joined = as_of_join(
        _get_snapshot_balances(currency),
        member_counts,
        ["faction_id"],
        "server_timestamp",
        SNAPSHOT_HOUR,
        "profile",
    )
    return joined.selectExpr(
        *SNAPSHOT_KEYS,
        "money",
        "profile.server_timestamp AS profile_at",
        "profile.members",
        "if(profile.members > 0, money / profile.members, NULL) AS money_per_member",
    )


def detect_balance_anomalies(
    currency: DataFrame,
    lookback: int = 14,
    min_history: int = 5,
    tolerance_percent: int = 30,
) -> DataFrame:
    """Return balances that deviate from the preceding snapshots' lower median by more than ``tolerance_percent``."""
    with scratch_tables(currency.sparkSession, "balances") as store:
        with_history = with_neighbours(
            with_range_buckets(
                _get_snapshot_balances(currency),
                SNAPSHOT_KEYS,
                "section",
                store,
                border_rows=4 * lookback,
            ),
            ["faction_id"],
            ["server_timestamp"],
            "section",
            lambda window: {
                "history": F.collect_list("money").over(
                    window.rowsBetween(-lookback, -1)
                )
            },
            reach=lookback,
        )
        anomalies = (
            with_history.filter(F.size("history") >= min_history)
            .selectExpr(
                *SNAPSHOT_KEYS,
                "money",
                "get(sort_array(history), int((size(history) - 1) DIV 2)) AS baseline",
            )
            .filter(
                f"100 * abs({widen_to_decimal('money')} - baseline) > {tolerance_percent} * abs({widen_to_decimal('baseline')})"
            )
            .selectExpr("*", "if(money > baseline, 'jump', 'drop') AS direction")
        )
        return materialize(anomalies, "anomalies")


def fit_respect_trends(
    profiles: DataFrame, days_ahead: int = 7, min_snapshots: int = 3
) -> DataFrame:
    """Fit a least-squares respect trend per faction and forecast ``days_ahead`` days past its latest snapshot.

    Time and respect are measured relative to the latest snapshot. This avoids precision loss with
    large absolute values and gives a slope of exactly 0 when respect is constant.
    """
    snapshots = (
        _with_known_respect(profiles)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.max("respect").alias("respect"))
    )
    latest_snapshots = snapshots.groupBy("faction_id").agg(
        F.max("server_timestamp").alias("last_at"),
        F.max_by("respect", "server_timestamp").alias("last_respect"),
    )
    observations = lookup(snapshots, latest_snapshots, ["faction_id"]).selectExpr(
        *latest_snapshots.columns,
        f"{elapsed_micros('last_at', 'server_timestamp')} / {DAY}E6D AS day",
        f"double({widen_to_decimal('respect')} - last_respect) AS gain",
    )
    return (
        observations.groupBy(*latest_snapshots.columns)
        .agg(
            F.expr("count(*) AS snapshots"),
            F.regr_slope("gain", "day").alias("respect_per_day"),
            F.regr_intercept("gain", "day").alias("intercept"),
        )
        .filter(F.col("snapshots") >= min_snapshots)
        .selectExpr(
            "faction_id",
            "snapshots",
            "last_at",
            "respect_per_day",
            f"last_respect + (intercept + respect_per_day * {days_ahead}) AS forecast_respect",
        )
    )
