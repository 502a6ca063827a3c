"""Read tables by name, in batch mode or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollhouse.filesystem import path_exists
from pollhouse.schemas import TABLE_SCHEMAS, get_table_schema
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.configured import read_configured_table

# Process large backlogs in micro-batches of this size, so a failure loses only the current batch's progress.
_BYTES_PER_BATCH = 256 * 2**30


def parquet_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def resolve_table_paths(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, ...]:
    """Return the table's current Parquet paths, or an empty tuple if it does not exist in ``data_dir``."""
    table = Warehouse(spark, data_dir).table(name)
    path = parquet_path(data_dir, name)
    if table.exists():
        return table.state().paths
    return (path,) if path_exists(spark, path) else ()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its columns from ``schemas`` if declared there. Raise if the table is missing.

    Look in ``data_dir`` for a warehouse table, then plain Parquet, then a table defined in the
    collector configurations. This lets every job run on both freshly loaded and exported tables.
    """
    warehouse = Warehouse(spark, data_dir)
    path = parquet_path(data_dir, name)
    if (table := warehouse.table(name)).exists():
        return (
            table.read().selectExpr(*get_table_schema(name).names)
            if name in TABLE_SCHEMAS
            else table.read()
        )
    if path_exists(spark, path):
        return (
            spark.read.schema(get_table_schema(name))
            if name in TABLE_SCHEMAS
            else spark.read
        ).parquet(path)
    return read_configured_table(warehouse, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a plain Parquet table, reading existing files first and then new files as they arrive."""
    options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(get_table_schema(name)).options(**options)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(parquet_path(data_dir, f"{{{name}}}"))
