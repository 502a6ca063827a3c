"""Jobs that report on the stored game tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pollhouse.reports import (
    crews,
    earnings,
    factions,
    models,
    rosters,
    standard,
    stored_sql,
)
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.tables import read_table, read_tables


def report_crime_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each faction's first 100 payouts between the faction and the participants."""
    return standard.crime_earnings(read_table(spark, data_dir, "crime_rows"))


def report_crimes_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every crime row with the names of its member and required item."""
    return standard.crimes_with_names(
        *read_tables(spark, data_dir, "crime_rows", "faction_members", "item_catalog")
    )


def report_member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each member's recent crimes and best pass rates, and recommend a difficulty."""
    return standard.member_activity(
        *read_tables(spark, data_dir, "crime_rows", "faction_members")
    )


def report_required_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required items for each crime type and position."""
    return standard.required_items(
        *read_tables(spark, data_dir, "crime_rows", "item_catalog")
    )


def report_crime_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crime types by respect, reward, planning days and pay per position."""
    return standard.crime_overview(read_table(spark, data_dir, "crime_rows"))


def parameterized_crime_report(
    spark: SparkSession,
    data_dir: str,
    statement: str = stored_sql.CRIMES_BY_DIFFICULTY,
    parameters: Mapping[str, str] = stored_sql.CRIMES_BY_DIFFICULTY_DEFAULTS,
    table_name: str = "crime_rows",
) -> DataFrame:
    """Run a SQL report with named string parameters against a table referenced as ``IDENTIFIER(:crimes)``."""
    return stored_sql.run_sql(
        spark,
        statement,
        {"crimes": read_table(spark, data_dir, table_name)},
        parameters,
    )


def member_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members of each faction by their share of crime payouts."""
    return earnings.compute_member_earnings(
        *read_tables(spark, data_dir, "crime_rows", "faction_members")
    )


def crime_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each successful crime at market prices, net of consumed items."""
    return earnings.compute_crime_net_values(
        *read_tables(spark, data_dir, "crime_rows", "item_catalog")
    )


def missing_items_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items each faction still needs for its open crimes."""
    return earnings.find_missing_items(
        *read_tables(spark, data_dir, "crime_rows", "item_catalog")
    )


def faction_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each faction's daily closing balance and its change."""
    return factions.compute_daily_balances(
        read_table(spark, data_dir, "faction_currency")
    )


def weekly_respect_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all factions each week by the respect they gained."""
    return factions.rank_weekly_respect(read_table(spark, data_dir, "faction_basic"))


def wealth_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each balance by the faction's member count as of that time."""
    return factions.money_per_member(
        *read_tables(spark, data_dir, "faction_currency", "faction_basic")
    )


def balance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden spikes and drops in faction balances."""
    return factions.detect_balance_anomalies(
        read_table(spark, data_dir, "faction_currency")
    )


def respect_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each faction's respect trend one week ahead."""
    return factions.fit_respect_trends(read_table(spark, data_dir, "faction_basic"))


def member_change_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Collapse roster snapshots into a table of validity periods (SCD Type 2) for name, level and position."""
    table = Warehouse.open(spark, warehouse_dir).table("member_periods")
    table.overwrite(
        rosters.build_validity_periods(read_table(spark, data_dir, "member_history"))
    )
    return table.read()


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find who joined, rejoined or left a faction, and when."""
    return rosters.find_membership_changes(
        read_table(spark, data_dir, "member_history")
    )


def crew_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of players linked by shared crimes, across factions."""
    return crews.find_connected_players(read_table(spark, data_dir, "crime_rows"))


def slot_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an available, qualified member for each open slot, hardest crimes first."""
    return crews.assign_open_slots(
        *read_tables(spark, data_dir, "crime_rows", "faction_members")
    )


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and monthly number of players in successful crimes."""
    return crews.estimate_active_players(read_table(spark, data_dir, "crime_rows"))


def crime_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the success probability of newer crimes with a model trained on older ones."""
    return models.predict_success_probabilities(
        read_table(spark, data_dir, "crime_rows")
    )


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the members into five segments by level, tenure and successes."""
    return models.segment_members(
        *read_tables(spark, data_dir, "faction_members", "crime_rows")
    )
