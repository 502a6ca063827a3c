"""Data quality jobs for the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.quality import crimes, profile
from pollhouse.sources.tables import read_table, read_tables

GATED_TABLES = ("crime_rows", "faction_members", "member_history")


def column_profile(
    spark: SparkSession, data_dir: str, table_name: str = "crime_rows"
) -> DataFrame:
    """Profile every column of a table: nulls, numeric range and mean, empty and distinct strings."""
    return profile.profile_columns(read_table(spark, data_dir, table_name))


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, table_name: str = "crime_rows"
) -> DataFrame:
    """Estimate the distinct count of every column of a table in one pass."""
    return profile.estimate_cardinalities(read_table(spark, data_dir, table_name))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each table and faction with too many null values or duplicate rows."""

    def check_table(name: str) -> DataFrame:
        faction_quality = profile.check_group_quality(
            read_table(spark, data_dir, name), ["faction_id"], uncounted=["faction_id"]
        )
        return faction_quality.select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(check_table, GATED_TABLES))


def relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by finding orphaned member and item references in crime rows."""
    return crimes.find_orphaned_references(
        *read_tables(spark, data_dir, "crime_rows", "faction_members", "item_catalog")
    )


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crimes with out-of-range values or out-of-order timestamps."""
    return crimes.find_range_violations(read_table(spark, data_dir, "crime_rows"))


def recent_rows_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check freshness: report which factions have crime rows from the last hour, with the latest five."""
    return crimes.check_freshness(read_table(spark, data_dir, "crime_rows"))
