"""Skew-resistant window operations for keys that may be far too large for one task.

A plain window sends all rows of a key to one task. These operators split each key into range
buckets, defined by a ``section`` expression that is non-decreasing in the sort order (e.g. an hour
number) or derived from the data by ``with_range_buckets``. Buckets are processed in parallel, and
only a few rows from each boundary are merged in a single task. Bucket size affects only
parallelism; results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pollhouse.operators.joins import lookup
from pollhouse.session import Materializer, materialize, scratch_tables


def with_sort_index(
    frame: DataFrame,
    order: Sequence[Column | str],
    name: str,
    materializer: Materializer,
) -> DataFrame:
    """Sort globally, add a monotonically increasing index column ``name`` and materialize the result.

    Indexes are consecutive within a partition, with gaps between partitions. Materializing keeps
    them stable, since recomputing the sort could assign different values.
    """
    return materializer(
        frame.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )


def with_range_buckets(
    frame: DataFrame,
    order: Sequence[Column | str],
    name: str,
    materializer: Materializer,
    border_rows: int = 1,
) -> DataFrame:
    """Add a range bucket column ``name`` for an ``order`` (keys first) whose distribution is unknown.

    Assuming ``border_rows`` rows per bucket are merged afterwards, buckets are sized so that neither
    a bucket nor the merge step holds more than about ``sqrt(border_rows * total row count)`` rows.
    """
    indexed_df = with_sort_index(frame, order, name, materializer)
    bucket_size = max(isqrt(indexed_df.count() * border_rows), 2 * border_rows)
    return indexed_df.withColumn(name, F.expr(f"{name} DIV {bucket_size}"))


def max_row_per_key(
    frame: DataFrame, keys: Sequence[str], *order_exprs: str
) -> DataFrame:
    """Return the row with the greatest ``order_exprs`` per key, using map-side partial aggregation."""
    value_struct = F.struct(*(column for column in frame.columns if column not in keys))
    max_df = frame.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*map(F.expr, order_exprs))).alias("_best")
    )
    return max_df.select(*keys, "_best.*")


def top_n_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows of each key.

    For counts up to 1000 Spark also applies the limit before the shuffle, so a skewed key sends at
    most ``count`` rows from each task. Spark skips this optimization directly after a join on a
    subset of the keys; use ``max_row_per_key`` in that case.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        frame.withColumn("_place", row_number)
        .filter(f"_place <= {count}")
        .drop("_place")
    )


def with_neighbours(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    section: str,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    reach: int = 1,
) -> DataFrame:
    """Add window ``columns`` that look at most ``reach`` rows back or ahead. ``order`` must have no ties.

    Interior rows are computed within their bucket. Boundary rows, along with the neighbours they
    need, then go through a second window that spans all of the key's buckets.
    """
    bucket_window = Window.partitionBy(*keys, "_section").orderBy(*order)

    def is_near_boundary(offset: int) -> Column:
        return (
            F.lag("_section", offset).over(bucket_window).isNull()
            | F.lead("_section", offset).over(bucket_window).isNull()
        )

    bucketed_df = frame.withColumn("_section", F.expr(section)).withColumns(
        {
            **columns(bucket_window),
            "_unsettled": is_near_boundary(reach),
            "_meeting": F.when(~is_near_boundary(2 * reach), F.col("_section")),
        }
    )
    boundary_columns = columns(Window.partitionBy(*keys, "_meeting").orderBy(*order))
    final_columns = {
        name: F.when(F.col("_unsettled"), value).otherwise(F.col(name))
        for name, value in boundary_columns.items()
    }
    return bucketed_df.withColumns(final_columns).drop(
        "_section", "_unsettled", "_meeting"
    )


def with_preceding_aggregate(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    section: str,
    name: str,
    value: Column,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add column ``name`` with the ``aggregate`` of ``value`` over all preceding rows of the (non-null) key.

    ``combine`` merges two partial aggregates: one over the preceding rows in the current bucket and
    one over all preceding buckets. Each is null if it covers no rows.
    """
    bucket_keys = [*keys, "_section"]
    preceding_bounds = (Window.unboundedPreceding, -1)
    bucketed_df = frame.withColumns({"_section": F.expr(section), "_value": value})
    preceding_buckets = (
        Window.partitionBy(*keys).orderBy("_section").rowsBetween(*preceding_bounds)
    )
    prefix_agg_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(aggregate("_value").alias("_value"))
        .select(
            *bucket_keys, aggregate("_value").over(preceding_buckets).alias("_carried")
        )
    )
    local_agg = aggregate("_value").over(
        Window.partitionBy(*bucket_keys).orderBy(*order).rowsBetween(*preceding_bounds)
    )
    return (
        bucketed_df.join(prefix_agg_df, bucket_keys)
        .withColumn(name, combine(local_agg, F.col("_carried")))
        .drop("_section", "_value", "_carried")
    )


def with_position(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    section: str,
    name: str,
    weight: str = "1",
) -> DataFrame:
    """Add a 1-based position within each key, where each row occupies ``weight`` positions."""

    def compute_position(local_offset: Column, bucket_offset: Column) -> Column:
        return F.zeroifnull(local_offset) + F.zeroifnull(bucket_offset) + 1

    return with_preceding_aggregate(
        frame, keys, order, section, name, F.expr(weight), F.sum, compute_position
    )


def with_rank(
    frame: DataFrame, keys: Sequence[str], score_column: str, name: str
) -> DataFrame:
    """Add column ``name`` with the SQL ``RANK`` by descending score within each key, or null for a null score.

    Rows are counted per score first, so that a large number of ties does not skew one bucket.
    """
    with scratch_tables(frame.sparkSession, "scores") as materializer:
        input_df = materializer(frame)
        order = [F.desc(score_column)]
        score_counts = (
            input_df.filter(F.col(score_column).isNotNull())
            .groupBy(*keys, score_column)
            .count()
        )
        score_counts = with_range_buckets(
            score_counts, [*keys, *order], "_part", materializer
        )
        ranks = with_position(
            score_counts, keys, order, "_part", name, weight="count"
        ).drop("count", "_part")
        return materialize(
            lookup(input_df, ranks, [*keys, score_column], "left"), "ranks"
        )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_column: str,
    section: str,
    name: str,
) -> DataFrame:
    """Add to each left row a struct ``name`` holding its key's latest right row at or before ``time_column``.

    Ties between right rows are broken by taking the greatest by the remaining columns. The two
    sides are unioned into one ordered sequence, which avoids a many-to-many range join.
    """
    right_struct = F.struct(
        time_column,
        *(column for column in right.columns if column not in (*keys, time_column)),
    )
    union_df = left.unionByName(
        right.select(*keys, time_column, right_struct.alias("_found")),
        allowMissingColumns=True,
    )
    is_left = F.col("_found").isNull()
    merged_df = with_preceding_aggregate(
        union_df,
        keys,
        [time_column, is_left],
        section,
        name,
        F.col("_found"),
        F.max,
        F.coalesce,
    )
    return merged_df.filter(is_left).drop("_found")


def collapse_consecutive_states(
    frame: DataFrame, keys: Sequence[str], at: str, section: str, state: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with the same ``state`` (null-safe), ordered by ``at``, into one row per segment.

    Returns ``first_at``, ``last_at``, ``length`` and ``next_at`` (the start of the next segment).
    Each bucket is collapsed independently; only its first and last segments can span other buckets.
    """
    row_segments = frame.selectExpr(
        *keys,
        f"{section} AS _part",
        f"struct({', '.join(state)}) AS _state",
        f"{at} AS first_at",
        f"{at} AS last_at",
        f"if(false, {at}, NULL) AS next_at",
        "1L AS length",
    )
    segments = _merge_adjacent_segments(row_segments, keys).withColumn(
        "_part", F.expr("if(_series = 1 OR next_at IS NULL, NULL, _part)")
    )
    return _merge_adjacent_segments(segments, keys).select(
        *keys, "_state.*", "first_at", "last_at", "length", "next_at"
    )


def _merge_adjacent_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each open-ended segment with the next segment in its bucket if their states are equal."""
    window = Window.partitionBy(*keys, "_part").orderBy("first_at")
    is_continuation = (
        F.lag("_state").over(window).eqNullSafe(F.col("_state"))
        & F.lag("next_at").over(window).isNull()
    )
    flagged_df = segments.withColumns(
        {
            "_starts": (~is_continuation).cast("int"),
            "next_at": F.coalesce("next_at", F.lead("first_at").over(window)),
        }
    )
    return (
        flagged_df.withColumn("_series", F.sum("_starts").over(window))
        .groupBy(*keys, "_part", "_series", "_state")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("length").alias("length"),
            F.max_by("next_at", "first_at").alias("next_at"),
        )
    )
