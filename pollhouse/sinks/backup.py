"""Self-contained full table backups that can be validated and restored."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from itertools import count, takewhile

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.errors import BackupError, ConcurrentWriteError
from pollhouse.filesystem import FileSystem
from pollhouse.functions.sql import identifier
from pollhouse.session import run_concurrently
from pollhouse.sinks.table import StorageMode
from pollhouse.sinks.warehouse import Warehouse

# Limit file size, since a task loads an entire file into memory to compute its digest.
_ROWS_PER_FILE = 1_000_000


class Backup:
    """A backup stored in a dated ``folder``.

    Each attempt writes to a new subdirectory and then publishes a numbered manifest with each
    table's schema, size and digest. The latest manifest is authoritative. Interrupted attempts
    have no manifest, and nothing is ever overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        attempt_id = uuid.uuid4().hex

        def write_table(name: str) -> dict:
            folder = self._location(attempt_id, name)
            tables[name].write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
                folder, compression="zstd"
            )
            return {
                "schema": tables[name].schema.jsonValue(),
                "files": self._fingerprint(folder),
            }

        table_metadata = dict(
            zip(tables, run_concurrently(self._spark, write_table, tables), strict=True)
        )
        path = self._manifest_path(len(self._manifests()))
        if not self._files.publish_text(
            path, json.dumps({"attempt": attempt_id, "tables": table_metadata})
        ):
            raise ConcurrentWriteError(f"{path} was published by another backup")

    def validate(self) -> dict:
        """Return the latest manifest, or raise ``BackupError`` if any file is missing or modified."""
        manifests = self._manifests()
        if not manifests:
            raise BackupError(f"There is no complete backup in {self._folder}")
        manifest = json.loads(self._files.read_text(manifests[-1]))

        def validate_table(name: str) -> None:
            try:
                fingerprint = self._fingerprint(
                    self._location(manifest["attempt"], name)
                )
            except (Py4JJavaError, PySparkException) as error:
                raise BackupError(
                    f"The backup of {name} in {self._folder} cannot be read"
                ) from error
            if fingerprint != manifest["tables"][name]["files"]:
                raise BackupError(
                    f"The backup of {name} in {self._folder} has missing or changed files"
                )

        run_concurrently(self._spark, validate_table, manifest["tables"])
        return manifest

    def restore(self, warehouse: Warehouse) -> dict[str, int]:
        """Validate and restore the tables, returning their sizes in bytes. Target tables must be empty or absent."""
        manifest = self.validate()

        def restore_table(name: str) -> None:
            schema = StructType.fromJson(manifest["tables"][name]["schema"])
            df = self._spark.read.schema(schema).parquet(
                self._location(manifest["attempt"], name)
            )
            warehouse.table(name, schema).write(df, StorageMode.IF_EMPTY)

        run_concurrently(self._spark, restore_table, manifest["tables"])
        return {
            name: metadata["files"]["size_bytes"]
            for name, metadata in manifest["tables"].items()
        }

    def _location(self, attempt_id: str, name: str) -> str:
        return Warehouse(self._spark, f"{self._folder}/{attempt_id}").location(name)

    def _manifest_path(self, version: int) -> str:
        return f"{self._folder}/manifest-{version}.json"

    def _manifests(self) -> list[str]:
        return list(takewhile(self._files.exists, map(self._manifest_path, count())))

    def _fingerprint(self, folder: str) -> dict:
        """Return the file count, total size and XOR of the SHA-256 digests of each file's name and content."""
        files = self._spark.read.load(folder, format="binaryFile").selectExpr(
            "length",
            "sha2(binary(substring_index(path, '/', -1)) || content, 256) AS digest",
        )
        words = ", ".join(
            f"bit_xor(bigint(conv(substring(digest, {pos}, 8), 16, 10)))"
            for pos in range(1, 64, 8)
        )
        totals = files.selectExpr(
            "count(*) AS files",
            "nvl(sum(length), 0) AS size_bytes",
            f"array({words}) AS digest",
        )
        return totals.first().asDict()


def compare_rows(
    restored: DataFrame, original: DataFrame, time: str = "server_timestamp"
) -> DataFrame:
    """Summarize the restored table in one row. ``mismatches`` counts missing and extra rows, including duplicates."""
    columns = [identifier(name) for name in restored.columns]
    combined = restored.withColumn("_restored", F.lit(True)).unionByName(
        original.withColumn("_restored", F.lit(False))
    )
    row_counts = combined.groupBy(*columns).agg(
        F.expr("count_if(_restored) AS _now"),
        F.expr("count_if(NOT _restored) AS _then"),
    )
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in columns)
    return row_counts.selectExpr(
        "nvl(sum(_now), 0) AS row_count",
        "count_if(_now > 0) AS distinct_rows",
        f"nvl(sum(_now * ({null_count_expr})), 0) AS null_cells",
        f"max(if(_now > 0, {identifier(time)}, NULL)) AS latest_at",
        "nvl(sum(abs(_now - _then)), 0) AS mismatches",
    )
