"""Distributed suffix array construction and repeated substring detection over integer sequences.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). A suffix's ``rank`` is a short
array used as its sort key: its first symbol, then lexicographic names (order-preserving ids) for
its next 1, 2, 4, ... symbols. Each pass appends one name, and fully ranked sequences are excluded
from later passes. A very long sequence therefore needs extra passes, but only over its own rows.
Only distinct ranks are sorted and named, and Spark splits joins that are skewed by a frequent rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pollhouse.operators.sequences import with_neighbours, with_sort_index
from pollhouse.session import Materializer

_SECTION = "shiftright(slot, 16)"
# A region spans 1024 sort partitions.
_REGION = "shiftright(slot, 43)"
_SCAN_SCHEMA = "slot bigint, symbol bigint, position bigint, lcp bigint, length bigint"


def build_suffix_array(symbols: DataFrame, store: Materializer) -> DataFrame:
    """Build a suffix array over all input sequences.

    ``symbols`` has one row per ``position``, with its ``symbol`` and the ``start`` and ``stop`` of
    its sequence. Returns one row per suffix: its ``position``, its first ``symbol``, a ``slot`` that
    increases in sort order, and ``lcp``, the length of its longest common prefix (LCP) with the
    previous suffix.
    """
    max_length = symbols.agg(F.max(F.expr("stop - start"))).first()[0] or 1
    suffixes = symbols.selectExpr("position", "start", "stop", "array(symbol) AS rank")
    finished, name_tables = [], []
    for level in range(1, max(max_length - 1, 1).bit_length() + 1):
        prefix_length = 2 ** (level - 1)
        finished.append(suffixes.filter(f"stop - start <= {prefix_length}"))
        unfinished = suffixes.filter(f"stop - start > {prefix_length}")
        rank_names = with_sort_index(
            unfinished.select("rank").distinct(), ["rank"], "name", store
        )
        name_tables.append(rank_names.withColumn("level", F.lit(level)))
        suffixes = store(
            _double_prefixes(unfinished.join(rank_names, "rank"), prefix_length)
        )

    ranked = reduce(DataFrame.unionByName, finished, suffixes).selectExpr(
        "position", "rank[0] AS symbol", "stop - position AS length", "rank"
    )
    sorted_suffixes = with_sort_index(
        ranked, ["symbol", "rank", "position"], "slot", store
    )
    return _with_lcp(sorted_suffixes, reduce(DataFrame.unionByName, name_tables), store)


def _double_prefixes(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Append to each rank the name of the suffix that starts ``prefix_length`` positions later."""
    next_name = F.lead("name", prefix_length).over(
        Window.partitionBy("start").orderBy("position")
    )
    return suffixes.withColumn("tail", next_name).selectExpr(
        "position",
        "start",
        "stop",
        "if(tail IS NULL, rank, concat(rank, array(tail))) AS rank",
    )


def _with_lcp(
    sorted_suffixes: DataFrame, rank_names: DataFrame, store: Materializer
) -> DataFrame:
    """Compute the LCP of adjacent suffixes by comparing ranks, iteratively expanding mismatched names into ranks."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "other": F.lag("rank").over(window),
            "other_length": F.lag("length").over(window),
        }

    id_cols = ["slot", "symbol", "position"]
    pairs = with_neighbours(
        sorted_suffixes, ["symbol"], ["slot"], _SECTION, build_lag_columns
    ).selectExpr(
        *id_cols,
        "least(length, other_length) AS shorter",
        "0L AS lcp",
        "rank AS a",
        "coalesce(other, array()) AS b",
    )
    first_mismatch = "array_position(zip_with(a, b, (x, y) -> x <=> y), false)"
    resolved = []
    while True:
        compared = store(
            pairs.withColumn(
                "level",
                F.expr(f"int(coalesce(nullif({first_mismatch}, 0) - 1, size(a)))"),
            ).selectExpr(
                *id_cols,
                "shorter",
                "least(shorter, lcp + shiftright(shiftleft(1L, level), 1)) AS lcp",
                "level",
                "get(a, level) AS a",
                "get(b, level) AS b",
            )
        )
        resolved.append(
            compared.filter("a IS NULL OR b IS NULL OR level = 0").select(
                *id_cols, "lcp"
            )
        )
        pairs = compared.filter("a IS NOT NULL AND b IS NOT NULL AND level > 0")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, resolved)
        for side in ("a", "b"):
            expanded = pairs.withColumnRenamed(side, "name").join(
                rank_names, ["level", "name"]
            )
            pairs = expanded.drop("name").withColumnRenamed("rank", side)


def find_repeated_substrings(suffixes: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``position`` that starts a previously seen substring, with the longest match ``length``.

    Suffixes with a common prefix form an LCP interval of the suffix array, in which all but the
    earliest are duplicates. Intervals are scanned per section. For an interval that reaches a section
    boundary, only its earliest suffix is passed to the next merge round, so no task has to process
    the entire interval.
    """
    matches = []
    for keys in ([_SECTION], ["symbol", _REGION], ["symbol"]):
        groups = {f"group_{i}": F.expr(key) for i, key in enumerate(keys)}
        scanned = store(
            suffixes.withColumns(groups)
            .groupBy(*groups)
            .applyInArrow(_scan_lcp_intervals, _SCAN_SCHEMA)
        )
        matches.append(scanned.filter("length > 0"))
        suffixes = scanned.filter("lcp IS NOT NULL")
    return (
        reduce(DataFrame.unionByName, matches)
        .groupBy("position")
        .agg(F.max("length").alias("length"))
    )


def _scan_lcp_intervals(section: pa.Table) -> pa.Table:
    """Add ``length``, each suffix's maximum LCP with a suffix at an earlier position in the section.

    ``lcp`` is non-null only for rows that are passed to the next merge round.
    """
    section = section.sort_by("slot")
    positions = section["position"].to_numpy()
    lcp = section["lcp"].to_numpy()
    lcp_with_next = np.append(lcp[1:], np.iinfo(np.int64).max)
    lengths = np.maximum(
        _lcp_with_earlier_suffixes(positions.tolist(), lcp.tolist()),
        _lcp_with_earlier_suffixes(
            positions[::-1].tolist(), lcp_with_next[::-1].tolist()
        )[::-1],
    )
    boundary_lcp = np.maximum(
        np.minimum.accumulate(lcp), np.minimum.accumulate(lcp_with_next[::-1])[::-1]
    )
    needs_merge = boundary_lcp > lengths
    new_lcp = np.zeros_like(lcp)
    new_lcp[needs_merge] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(needs_merge)[:-1] + 1)
    )
    scanned = section.select(["slot", "symbol", "position"])
    return scanned.append_column(
        "lcp", pa.array(new_lcp, mask=~needs_merge)
    ).append_column("length", pa.array(lengths))


def _lcp_with_earlier_suffixes(
    positions: Sequence[int], lcp: Sequence[int]
) -> list[int]:
    """Return each suffix's LCP with the nearest preceding suffix in the list that has a lower position."""
    lengths, stack = [], []
    for position, min_lcp in zip(positions, lcp, strict=True):
        while stack and stack[-1][0] > position:
            min_lcp = min(min_lcp, stack.pop()[1])
        lengths.append(min_lcp if stack else 0)
        stack.append((position, lengths[-1]))
    return lengths
