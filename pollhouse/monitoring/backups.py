"""Totals, retention and nightly checks over a listing of stored backups. Nothing is deleted here.

Objects are first reduced to one per table and day, so window partitions are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.functions.numbers import widen_to_decimal
from pollhouse.functions.sql import first_matching_label

BACKUP_PREFIX = "backups/"


def _filter_by_prefix(objects: DataFrame, prefix: str) -> DataFrame:
    return objects.filter(F.col("object_path").startswith(prefix))


def _filter_backups(objects: DataFrame, prefix: str) -> DataFrame:
    return _filter_by_prefix(objects, prefix).filter("table_name IS NOT NULL")


def _get_latest_per_day(backups: DataFrame) -> DataFrame:
    return (
        backups.groupBy("table_name", F.expr("date(created_at) AS day"))
        .agg(F.max(F.struct("created_at", "object_path", "size_bytes")).alias("newest"))
        .select("table_name", "day", "newest.object_path", "newest.size_bytes")
    )


def summarize_folders(objects: DataFrame, prefix: str = BACKUP_PREFIX) -> DataFrame:
    """Return recursive object, byte and table counts for the folder ``prefix`` and each of its subfolders."""
    folder_totals = (
        _filter_by_prefix(objects, prefix)
        .selectExpr("*", "split(object_path, '/') AS pieces")
        .groupBy(F.expr("slice(pieces, 1, size(pieces) - 1) AS folders"), "table_name")
        .agg(
            F.expr("count(*) AS objects"),
            F.sum("size_bytes").alias("bytes"),
            F.max("created_at").alias("newest_at"),
        )
    )
    return (
        folder_totals.selectExpr(
            "*", f"explode(sequence({prefix.count('/')}, size(folders))) AS depth"
        )
        .groupBy(
            F.expr("concat(array_join(slice(folders, 1, depth), '/'), '/') AS folder"),
            "depth",
        )
        .agg(
            F.sum("objects").alias("objects"),
            F.sum("bytes").alias("total_bytes"),
            F.count_distinct("table_name").alias("table_count"),
            F.max("newest_at").alias("newest_at"),
        )
    )


def evaluate_retention(
    objects: DataFrame,
    daily: int = 7,
    weekly: int = 4,
    monthly: int = 3,
    prefix: str = BACKUP_PREFIX,
) -> DataFrame:
    """Mark the latest backup in each of a table's most recent days, weeks and months as retained, and the rest as expired."""
    policies = {
        "keep_daily": (F.col("day"), daily),
        "keep_weekly": (F.trunc("day", "week"), weekly),
        "keep_monthly": (F.trunc("day", "month"), monthly),
    }
    backups = _filter_backups(objects, prefix)
    window_spec = Window.partitionBy("table_name").orderBy(F.desc("day"))
    is_latest_in_period = {
        name: ~period.eqNullSafe(F.lag(period).over(window_spec))
        for name, (period, _) in policies.items()
    }
    is_retained = {
        name: F.col(name) & (F.count_if(name).over(window_spec) <= count)
        for name, (_, count) in policies.items()
    }
    retained = (
        _get_latest_per_day(backups)
        .withColumns(is_latest_in_period)
        .withColumns(is_retained)
        .filter(" OR ".join(policies))
    )
    return (
        backups.select("object_path", "table_name", "created_at")
        .join(
            retained.selectExpr("object_path", *policies, "false AS is_expired"),
            "object_path",
            "left",
        )
        .fillna(dict.fromkeys(policies, False) | {"is_expired": True})
    )


def validate_nightly_backups(
    objects: DataFrame, prefix: str = BACKUP_PREFIX
) -> DataFrame:
    """Classify each night since a table's first backup as missing, empty, shrunk (by more than half) or ok."""
    backups = _filter_backups(objects, prefix)
    window_spec = Window.partitionBy("table_name").orderBy("day")
    verdict_conditions = {
        "missing": "size_bytes IS NULL",
        "empty": "size_bytes <= 0",
        "shrunk": f"2 * {widen_to_decimal('size_bytes')} < previous_bytes",
    }
    return (
        _get_latest_per_day(backups)
        .withColumns(
            {
                "earlier_bytes": F.lag("size_bytes").over(window_spec),
                "next_day": F.lead("day").over(window_spec),
            }
        )
        .withColumn("last_day", backups.selectExpr("date(max(created_at))").scalar())
        .selectExpr(
            "*",
            "explode(sequence(day, coalesce(date_sub(next_day, 1), last_day))) AS backup_date",
        )
        .selectExpr(
            "table_name",
            "backup_date",
            "if(backup_date = day, size_bytes, NULL) AS size_bytes",
            "if(backup_date = day, earlier_bytes, size_bytes) AS previous_bytes",
        )
        .selectExpr(
            "*",
            f"{first_matching_label(verdict_conditions, otherwise='ok')} AS verdict",
        )
    )
