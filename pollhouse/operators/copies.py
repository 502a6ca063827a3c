"""Deduplication of wide rows with few duplicates, avoiding a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Duplicate keys are hashed into this many buckets, so at most that many integers are broadcast.
DEFAULT_NUM_BUCKETS = 2**22


def deduplicate(
    df: DataFrame, keys: Sequence[str], num_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Return one row per value of ``keys``, treating nulls as equal, like ``dropDuplicates``.

    Duplicate keys are detected from the key columns alone, and only rows that share a hash bucket with
    one are shuffled. The result is exact regardless of hash collisions. An input too small to give
    every core a scan split is shuffled in full, since that improves downstream parallelism.
    """
    if not _has_split_per_core(df):
        return df.dropDuplicates(list(keys))
    bucket = F.pmod(F.hash(*keys), F.lit(num_buckets)).alias("_bucket")
    duplicate_buckets = F.broadcast(
        df.groupBy(*keys).count().filter("count > 1").select(bucket).distinct()
    )
    unique_rows, possible_duplicates = (
        df.select("*", bucket).join(duplicate_buckets, "_bucket", how).drop("_bucket")
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(possible_duplicates.dropDuplicates(list(keys)))


def _has_split_per_core(df: DataFrame) -> bool:
    """Return whether the first table that ``df`` reads is large enough for one minimum-size split per core."""
    spark = df.sparkSession
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    scan = df._jdf.queryExecution().analyzed().collectLeaves().head()
    return (
        scan.stats().sizeInBytes()
        >= min_split_bytes * spark.sparkContext.defaultParallelism
    )
