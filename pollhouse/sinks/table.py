"""Parquet tables with atomic writes.

Spark's built-in overwrite deletes before it writes, so a failure in between loses the table. Here,
each write goes to a new directory and is then recorded in the commit log. Readers see either the old
or the new snapshot, interrupted writes are never visible, and previous versions stay readable.
Committed files are never modified or deleted. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from enum import StrEnum
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType

from pollhouse.errors import (
    ConfigurationError,
    SchemaError,
    TableExistsError,
    TableNotFoundError,
)
from pollhouse.filesystem import FileSystem
from pollhouse.functions.sql import identifier
from pollhouse.operators.joins import lookup
from pollhouse.session import empty_dataframe
from pollhouse.sinks.commit_log import Commit, CommitLog
from pollhouse.sinks.enforcement import find_breaking_changes, enforce_schema
from pollhouse.sources.files import list_objects

logger = logging.getLogger(__name__)


class StorageMode(StrEnum):
    """Write mode for a batch: append, replace existing rows, or write only if the table is empty."""

    APPEND = "append"
    REPLACE = "replace"
    IF_EMPTY = "empty"

    @classmethod
    def _missing_(cls, value: object) -> StorageMode:
        raise ConfigurationError(
            f"Unknown storage mode {value!r}; use one of {', '.join(cls)}"
        )


class Table:
    """A table in ``folder``. The first write creates it with ``initial_schema``, defaulting to the batch's columns."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_schema: StructType | None = None,
        max_rows_per_file: int | None = None,
    ) -> None:
        self.spark = spark
        self._first_schema = initial_schema
        self._write_options = (
            {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
        )
        self._log = CommitLog(spark, folder)
        self.folder = self._log.folder

    def exists(self) -> bool:
        return self._log.latest().schema is not None

    def state(self, version: int | None = None) -> Commit:
        """Return the table's commit metadata at ``version``, defaulting to the latest."""
        commit = self._log.latest() if version is None else self._log.at(version)
        if commit.schema is None:
            raise TableNotFoundError(
                f"There is no table at {self.folder} (version {commit.version})"
            )
        return commit

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version``, defaulting to the latest. Later writes do not affect the result."""
        commit = self.state(version)
        return self._scan(commit.schema, commit.paths)

    def read_around(self, batch: DataFrame, column: str) -> DataFrame:
        """Read rows within the batch's min/max range of ``column``, using Parquet statistics for data skipping."""
        return _filter_to_batch_range(self.read(), batch, column)

    def create(self, existing_paths: Sequence[str] = ()) -> None:
        """Create the table with ``initial_schema``, optionally registering existing Parquet files in place."""
        base = self._log.latest()
        schema = self._first_schema
        if not schema:
            raise SchemaError(
                f"The table at {self.folder} cannot be created without a schema"
            )
        if base.schema is not None:
            raise TableExistsError(f"There is already a table at {self.folder}")
        self._commit(base, schema, self._files(self._scan(schema, existing_paths)))

    def create_if_missing(self, existing_paths: Sequence[str] = ()) -> None:
        if not self.exists():
            self.create(existing_paths)

    def drop(self) -> None:
        """Soft-delete the table. Its files are retained, so ``restore`` can recover it."""
        self._commit(self.state(), None, ())

    def restore(self, version: int) -> None:
        """Restore the table to an earlier version, even after a drop."""
        target = self.state(version)
        self._commit(self._log.latest(), target.schema, target.paths, target.properties)

    def evolve(self, schema: StructType) -> None:
        """Evolve to a compatible schema without rewriting files. New columns are null for existing rows."""
        base = self.state()
        breaking_changes = find_breaking_changes(
            base.schema, schema, has_rows=not self.read().isEmpty()
        )
        if breaking_changes:
            raise SchemaError(
                f"Incompatible schema for {self.folder}: {', '.join(breaking_changes)}"
            )
        self._commit(base, schema, base.paths)

    def retype(self, schema: StructType) -> None:
        """Rewrite the table with its columns cast to the types in ``schema``, which may also add columns."""
        base = self.state()
        self._commit(
            base,
            schema,
            self._write_folder(self._scan(base.schema, base.paths).to(schema), schema),
        )

    def write(self, df: DataFrame, mode: str = StorageMode.APPEND) -> bool:
        """Write a batch using ``mode`` and return whether it had rows. An empty batch leaves existing rows intact."""
        mode = StorageMode(mode)
        base = self._log.latest()
        if mode is StorageMode.IF_EMPTY and base.paths and not self.read().isEmpty():
            raise TableExistsError(f"The table at {self.folder} already has rows")
        written = self._add(
            base, df, kept=base.paths if mode is StorageMode.APPEND else ()
        )
        if not written:
            logger.warning("Skipped an empty batch for %s", self.folder)
        return written

    def not_yet_stored(
        self, df: DataFrame, keys: Sequence[str], since: str | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table.

        ``keys`` are SQL expressions, compared with null-safe equality. ``since`` optionally names a date column
        that must be constant per key, which lets the scan skip data older than the batch using Parquet statistics.
        """
        if not self._log.latest().paths:
            return df
        existing = self.read()
        if since:
            existing = existing.filter(F.col(since) >= df.agg(F.min(since)).scalar())
        key_expr = f"struct({', '.join(keys)}) AS _key"
        existing_keys = existing.selectExpr(key_expr).distinct()
        return lookup(
            df.selectExpr("*", key_expr), existing_keys, ["_key"], "left_anti"
        ).drop("_key")

    def append_new(
        self, df: DataFrame, keys: Sequence[str], since: str | None = None
    ) -> bool:
        """Idempotently append the rows selected by ``not_yet_stored`` and return whether any were written."""
        base = self._log.latest()
        return self._add(base, self.not_yet_stored(df, keys, since), kept=base.paths)

    def overwrite(
        self, df: DataFrame, properties: dict[str, str] | None = None
    ) -> None:
        """Overwrite the table with ``df``, even if ``df`` is empty. Intended for derived tables."""
        base = self._log.latest()
        schema = self._schema_for(base, df)
        self._commit(base, schema, self._write_folder(df, schema), properties)

    def replace_keys(
        self, df: DataFrame, keys: Sequence[str], also_remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching non-null keys.

        Existing rows matching the keys in ``also_remove`` are deleted. Only files containing
        replaced or deleted rows are rewritten. Output is clustered by key so that later
        updates touch few files.
        """
        base, keys = self._log.latest(), list(keys)
        schema = self._schema_for(base, df)
        added_paths = self._write_folder(_cluster_by_keys(df, keys), schema)
        retained_paths = base.paths
        if retained_paths and (added_paths or also_remove is not None):
            delete_keys = self._scan(schema, added_paths).select(*keys)
            if also_remove is not None:
                delete_keys = delete_keys.union(also_remove.select(*keys))
            retained_paths = self._without_keys(base, delete_keys)
        if added_paths or retained_paths != base.paths or base.schema is None:
            self._commit(base, schema, retained_paths + added_paths)

    def compact(self) -> None:
        """Rewrite the table into evenly sized files, typically after many small appends."""
        base = self.state()
        df = self._scan(base.schema, base.paths).hint("rebalance")
        self._commit(
            base, base.schema, self._write_folder(df, base.schema), base.properties
        )

    def unused_files(self, retained_versions: int = 1) -> DataFrame:
        """List data files in the table directory that the last ``retained_versions`` versions do not reference.

        These are left by replaced rows and interrupted writes. Cleanup jobs should skip the
        most recent files, which may belong to a write that is still in progress.
        """
        latest = self._log.latest().version
        commits = [
            self._log.at(version)
            for version in range(latest, max(latest - retained_versions, 0), -1)
        ]
        referenced_names = {
            path.rpartition("/")[2] for commit in commits for path in commit.paths
        }
        files = list_objects(self.spark, self.folder, "*.parquet")
        file_name, folder_name = (
            F.element_at(F.split("object_path", "/"), index) for index in (-1, -2)
        )
        return files.filter(
            ~file_name.isin(referenced_names) & ~folder_name.isin(referenced_names)
        )

    def _without_keys(self, base: Commit, delete_keys: DataFrame) -> tuple[str, ...]:
        keys = delete_keys.columns
        existing = self._scan(base.schema, base.paths)
        candidates = _filter_to_batch_range(
            existing.select(*keys, "_metadata.file_name"), delete_keys, keys[0]
        )
        matched = lookup(candidates, delete_keys.distinct(), keys, "left_semi")
        affected_names = {
            unquote(row.file_name)
            for row in matched.select("file_name").distinct().collect()
        }
        if not affected_names:
            return base.paths
        files = self._files(existing)
        affected_paths = {
            path for path in files if path.rpartition("/")[2] in affected_names
        }
        retained = lookup(
            self._scan(base.schema, sorted(affected_paths)),
            delete_keys.distinct(),
            keys,
            "left_anti",
        )
        rewritten_paths = self._write_folder(
            _cluster_by_keys(retained, keys), base.schema
        )
        return (
            tuple(path for path in files if path not in affected_paths)
            + rewritten_paths
        )

    def _add(self, base: Commit, df: DataFrame, kept: tuple[str, ...]) -> bool:
        schema = self._schema_for(base, df)
        added_paths = self._write_folder(df, schema)
        if added_paths or base.schema is None:
            self._commit(base, schema, kept + added_paths)
        return bool(added_paths)

    def _schema_for(self, base: Commit, df: DataFrame) -> StructType:
        return (
            base.schema
            or self._first_schema
            or StructType([StructField(f.name, f.dataType) for f in df.schema])
        )

    def _write_folder(self, df: DataFrame, schema: StructType) -> tuple[str, ...]:
        """Write ``df`` to a new, uncommitted directory. Return its path in a tuple, or ``()`` if ``df`` is empty."""
        fs = FileSystem(self.spark, self.folder)
        folder = fs.new_folder(self.folder, "data")
        enforce_schema(df, schema).write.mode("append").options(
            **self._write_options
        ).parquet(folder)
        if self._scan(schema, [folder]).isEmpty():
            fs.discard(folder)
            return ()
        return (folder,)

    def _commit(
        self,
        base: Commit,
        schema: StructType | None,
        paths: Iterable[str],
        properties: dict[str, str] | None = None,
    ) -> None:
        self._log.add(Commit(base.version + 1, schema, tuple(paths), properties or {}))

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    @staticmethod
    def _files(df: DataFrame) -> list[str]:
        return sorted(map(unquote, df.inputFiles()))


def _cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort so each file covers a narrow key range. A row hash splits skewed keys across files."""
    atomic_columns = [
        identifier(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return df.repartitionByRange(*keys, F.hash(*atomic_columns)).sortWithinPartitions(
        *keys
    )


def _filter_to_batch_range(df: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    return df.filter(
        F.col(column).between(
            batch.agg(F.min(column)).scalar(), batch.agg(F.max(column)).scalar()
        )
    )
