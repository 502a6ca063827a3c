"""Replace a table's rows by key only with snapshots that pass quality checks, keeping a backup."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.functions.sql import first_matching_label
from pollhouse.operators.sequences import top_n_per_key
from pollhouse.quality.profile import check_group_quality
from pollhouse.session import scratch_tables
from pollhouse.sinks.warehouse import Warehouse

ROLLED_BACK = "rolled_back"


class GuardedTable:
    """A quality-checked snapshot table, stored as ``<name>``, ``<name>_backup`` and ``<name>_refused``.

    A snapshot is the set of rows with the same ``key`` and ``time``. For each key, the main table holds
    the latest valid snapshot and the backup table holds the one it replaced.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str, time: str) -> None:
        self.current = warehouse.table(name)
        self.backup = warehouse.table(f"{name}_backup")
        self.refused = warehouse.table(f"{name}_refused")
        self._key, self._time = key, time

    def offer(self, df: DataFrame) -> None:
        """Validate and apply snapshots, with the same result as processing them one by one in time order.

        The backup is written first and each write is atomic, so an interrupted run leaves the current
        table intact and can be completed by retrying with the same rows.
        """
        snapshot_keys = [self._key, self._time]
        reason = first_matching_label(
            {"too_many_nulls": "null_alert", "too_many_duplicates": "duplicate_alert"}
        )
        quality_checks = check_group_quality(
            df, snapshot_keys, uncounted=[self._key]
        ).selectExpr(*snapshot_keys, f"{reason} AS reason")
        with scratch_tables(df.sparkSession, "snapshots") as materialize:
            check_results = materialize(quality_checks)
            self.refused.append_new(
                check_results.filter("reason IS NOT NULL"), check_results.columns
            )
            rolled_back = self.refused.read().filter(F.col("reason") == ROLLED_BACK)
            valid_snapshots = check_results.filter("reason IS NULL").join(
                rolled_back, snapshot_keys, "left_anti"
            )

            existing_rows = (
                self.current.read() if self.current.exists() else df.limit(0)
            ).withColumn("is_held", F.lit(True))
            replacements = materialize(self._moves(valid_snapshots, existing_rows))
            candidate_rows = df.withColumn("is_held", F.lit(False)).unionByName(
                existing_rows
            )
            for table, is_newest in ((self.backup, False), (self.current, True)):
                rows_to_write = candidate_rows.join(
                    replacements.filter(F.col("is_newest") == is_newest),
                    [*snapshot_keys, "is_held"],
                    "left_semi",
                )
                table.replace_keys(rows_to_write.select(*df.columns), [self._key])

    def _moves(self, valid_snapshots: DataFrame, existing_rows: DataFrame) -> DataFrame:
        """Return the two latest snapshots for each key whose current snapshot changes."""
        snapshot_keys = [self._key, self._time]
        candidates = (
            valid_snapshots.selectExpr(*snapshot_keys, "false AS is_held")
            .union(existing_rows.select(*snapshot_keys, "is_held"))
            .groupBy(*snapshot_keys)
            .agg(F.max("is_held").alias("is_held"))
        )
        newest_first = Window.partitionBy(self._key).orderBy(F.desc(self._time))
        return (
            top_n_per_key(candidates, [self._key], [F.desc(self._time)], count=2)
            .withColumn("is_newest", F.row_number().over(newest_first) == 1)
            .withColumn("stays", F.first("is_held").over(newest_first))
            .filter("NOT stays")
        )

    def roll_back(self, keys: Collection[object] | None = None) -> None:
        """Restore ``keys`` (all by default) from the backup. Rolled-back snapshots are rejected in later loads."""
        backups = self.backup.read()
        if keys is not None:
            backups = backups.filter(F.col(self._key).isin(list(keys)))
        restored = backups.select(
            self._key, F.col(self._time).alias("restored_at")
        ).distinct()
        rolled_back = (
            self.current.read()
            .select(self._key, self._time)
            .distinct()
            .join(restored, self._key)
            .filter(F.col(self._time) > F.col("restored_at"))
            .select(self._key, self._time, F.lit(ROLLED_BACK).alias("reason"))
        )
        self.refused.append_new(rolled_back, rolled_back.columns)
        self.current.replace_keys(backups, [self._key])

    def read(self) -> DataFrame:
        """Return the union of the current and backup tables, with a ``role`` column identifying the source."""
        current = self.current.read().selectExpr("'current' AS role", "*")
        return current.union(self.backup.read().selectExpr("'backup' AS role", "*"))
