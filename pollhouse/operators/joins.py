"""Skew-tolerant joins against a lookup table with one or a few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def lookup(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE broadcasts ``per_key`` if it is small at runtime, and otherwise splits skewed partitions.

    By default Spark skips skew join optimization in two common cases. One is a side still partitioned
    by its own aggregation, which the rebalance hint prevents. The other is a downstream step that could
    reuse the join's partitioning; the config overrides that, unless the session already sets it.
    """
    conf = rows.sparkSession.conf
    if conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        conf.set(_FORCE_SKEW_JOIN_CONF, "true")
    return rows.join(per_key.hint("rebalance"), list(keys), how)
