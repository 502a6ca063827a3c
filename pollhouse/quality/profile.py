"""Schema-driven data quality metrics for any table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from pollhouse.functions.sketches import distinct_sketch
from pollhouse.functions.sql import identifier, literal, struct

# Alert thresholds for the percentage of null cells and duplicate rows.
MAX_NULL_PERCENT = 10
MAX_DUPLICATE_PERCENT = 5


def _nan_to_null(field: StructField) -> str:
    """Return a SQL expression for the column that replaces NaN with null."""
    name = identifier(field.name)
    return (
        f"nanvl({name}, NULL)"
        if isinstance(field.dataType, DoubleType | FloatType)
        else name
    )


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[StructField], dict[str, str]]
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass."""
    metric_structs = [
        struct({"column_name": literal(field.name), **build_metrics(field)})
        for field in df.schema
    ]
    return df.selectExpr(f"array({', '.join(metric_structs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null count, min, max and mean for numbers, and empty and distinct counts for strings."""

    def build_metrics(field: StructField) -> dict[str, str]:
        value = _nan_to_null(field)
        is_numeric = isinstance(field.dataType, NumericType)
        is_string = isinstance(field.dataType, StringType)
        return {
            "total_rows": "count(*)",
            "null_count": f"count(*) - count({value})",
            "min_value": f"double(min({value}))" if is_numeric else "double(NULL)",
            "max_value": f"double(max({value}))" if is_numeric else "double(NULL)",
            "mean_value": f"avg(double({value}))" if is_numeric else "double(NULL)",
            "empty_count": (
                f"sum(bigint({value} = ''))" if is_string else "bigint(NULL)"
            ),
        }

    profile = _aggregate_per_column(df, build_metrics)
    string_columns = [
        identifier(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    if not string_columns:
        return profile.selectExpr("*", "bigint(NULL) AS unique_count")
    distinct_counts = (
        df.unpivot([], string_columns, "column_name", "text")
        .filter("text IS NOT NULL")
        .groupBy("column_name")
        .agg(F.count_distinct("text").alias("unique_count"))
    )
    return profile.join(distinct_counts, "column_name", "left")


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Only HLL sketches are shuffled."""
    return _aggregate_per_column(
        df,
        lambda field: {
            "non_null_count": f"count({identifier(field.name)})",
            "distinct_estimate": f"hll_sketch_estimate({distinct_sketch(identifier(field.name))})",
        },
    )


def check_group_quality(
    df: DataFrame,
    keys: Sequence[str],
    uncounted: Sequence[str] = (),
    max_null_percent: float = MAX_NULL_PERCENT,
    max_duplicate_percent: float = MAX_DUPLICATE_PERCENT,
) -> DataFrame:
    """Return each group's null percentage (excluding ``uncounted`` columns), duplicate count and alert flags."""
    checked_columns = [identifier(name) for name in df.columns if name not in uncounted]
    nulls_in_row = " + ".join(f"int({name} IS NULL)" for name in checked_columns)
    distinct_rows = df.groupBy(
        *(F.expr(_nan_to_null(field)).alias(field.name) for field in df.schema)
    ).agg(F.expr("count(*) AS _copies"))
    group_stats = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias("total_rows"),
        F.expr(f"sum(_copies * ({nulls_in_row})) AS null_cells"),
        F.expr("sum(_copies - 1) AS duplicate_rows"),
    )
    total_cells = f"(total_rows * {len(checked_columns)})"
    return group_stats.selectExpr(
        *keys,
        "total_rows",
        f"100D * null_cells / {total_cells} AS null_percentage",
        "duplicate_rows",
        f"100 * null_cells > {max_null_percent} * {total_cells} AS null_alert",
        f"100 * duplicate_rows > {max_duplicate_percent} * total_rows AS duplicate_alert",
    )
