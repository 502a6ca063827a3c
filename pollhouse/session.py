"""Spark session setup, the shared scratch directory and materialization of intermediate results."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollhouse.errors import ConfigurationError
from pollhouse.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing JSON costs far more per byte than Spark assumes when it coalesces small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A load runs dozens of small stages over wide plans. Keep plan descriptions short and cache generated code.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("pollhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory shared by all executors."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to a temporary directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return (root or _get_local_scratch_dir().name).rstrip("/")


@cache
def _get_local_scratch_dir() -> TemporaryDirectory:
    temp_dir = TemporaryDirectory(prefix="pollhouse-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    return temp_dir


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune the joins and tasks that use it."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as a scratch table. Unlike caching, this truncates lineage and survives executor loss."""
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, purpose))


@contextmanager
def materialized(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of the context and delete its scratch table on exit."""
    with scratch_tables(frame.sparkSession, purpose) as materializer:
        yield materializer(frame)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as scratch tables, which are deleted on exit."""
    root = _get_scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root, purpose) as folder:
        yield lambda frame: _write_and_read(frame, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _write_and_read(frame: DataFrame, output_path: str) -> DataFrame:
    frame.write.mode("errorifexists").parquet(output_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(output_path)


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run up to 12 independent Spark jobs concurrently so that they share the executors."""
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
