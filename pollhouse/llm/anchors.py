"""Find near-duplicate 64-bit fingerprints by Hamming distance, using anchor-point covering.

Based on Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce"
(ICDT 2014). The anchors are the codewords of the length-31 Hamming code, which has covering radius
1: every 31-bit pattern is within one bit of exactly one anchor, its *home anchor*. Each fingerprint
is replicated to every anchor within that radius plus the threshold, so it reaches the home anchor
of every fingerprint within the threshold. Each anchor then compares its *residents* (fingerprints
for which it is the home anchor) against all the replicas it receives.

Covering all 64 bits would need about 100,000 replicas for a distance of 4. Instead, the code is
applied to each half and the threshold is split: fingerprints that differ in 4 bits differ in at most
2 in the first half or at most 1 in the second. This needs 172 replicas and has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.batches import split_ranges_by_size, expand_group_indices
from pollhouse.operators.joins import lookup
from pollhouse.session import Materializer

TILE_SIZE = 4096

_CODE_LENGTH = 31
_COVERING_RADIUS = 1
# Patterns with at most this many fingerprints cannot cause skew, as the number of patterns per anchor is bounded.
_RARE_THRESHOLD = 4
_PAIRS_PER_BATCH = 2**20


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    materialize: Materializer,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect near-duplicates among the distinct ``fingerprint`` values.

    Each task emits a spanning forest instead of all matching pairs, which yields the same connected components.
    Skewed anchors are split into a grid of tiles, each with about ``tile_size`` residents and replicas.
    """
    half_thresholds = [
        (half, limit)
        for half, limit in enumerate((max_distance // 2, (max_distance - 1) // 2))
        if limit >= 0
    ]
    patterns = [
        (fingerprints_df.withColumn("pattern", F.expr(_pattern(half))), limit)
        for half, limit in half_thresholds
    ]
    frequent_patterns = [
        (df.groupBy("pattern").count().filter(f"count > {_RARE_THRESHOLD}"), limit)
        for df, limit in patterns
    ]
    grid_sizes_df = materialize(
        _replicate_to_anchors(frequent_patterns)
        .groupBy("anchor")
        .agg(
            F.expr(
                f"greatest(1, ceil(sum(if(at_home, count, 0)) / {tile_size})) AS rows"
            ),
            F.expr(f"ceil(sum(count) / {tile_size}) AS columns"),
        )
        .filter("columns > 1")
    )
    tiled_df = _assign_tiles(
        lookup(_replicate_to_anchors(patterns), grid_sizes_df, ["anchor"], "left")
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _link_within_tiles(batch, max_distance)
            for batch in _rebatch_by_tile(batches)
        )

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_partition_edges, "a bigint, b bigint")
    )


def _pattern(half: int) -> str:
    """Extract the 31 bits of one fingerprint half that the code covers, prefixed with a bit identifying the half."""
    return f"shiftrightunsigned(fingerprint, {32 * half}) & {2**_CODE_LENGTH - 1} | {half << _CODE_LENGTH}L"


def _replicate_to_anchors(patterns: Iterable[tuple[DataFrame, int]]) -> DataFrame:
    """Replicate each row to every ``anchor`` within the covering radius plus its half's threshold."""
    # The syndrome is the XOR of the 1-based positions of all set bits. It is zero for an anchor.
    parity_masks = (
        sum(1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> i & 1)
        for i in range(5)
    )
    syndrome = " + ".join(
        f"{2**i} * (bit_count(pattern & {mask}) & 1)"
        for i, mask in enumerate(parity_masks)
    )
    replica_dfs = (
        df.withColumn(
            "flip",
            F.expr(
                f"explode({_build_flip_mask_table(_COVERING_RADIUS + threshold)}[{syndrome}])"
            ),
        )
        for df, threshold in patterns
    )
    return reduce(DataFrame.unionByName, replica_dfs).selectExpr(
        "* EXCEPT (pattern, flip)",
        "pattern ^ flip AS anchor",
        f"bit_count(flip) <= {_COVERING_RADIUS} AS at_home",
    )


def _build_flip_mask_table(max_bits: int) -> str:
    """Build a SQL lookup table, indexed by syndrome, of all XOR masks of up to ``max_bits`` bits that yield an anchor."""
    masks: list[list[str]] = [[] for _ in range(_CODE_LENGTH + 1)]
    for num_bits in range(max_bits + 1):
        for bits in combinations(range(1, _CODE_LENGTH + 1), num_bits):
            masks[reduce(xor, bits, 0)].append(str(sum(1 << bit - 1 for bit in bits)))
    return f"array({', '.join(f'array({", ".join(row)})' for row in masks)})"


def _assign_tiles(replicas_df: DataFrame) -> DataFrame:
    """Assign each replica to all tiles in one column of its anchor's grid, and each resident to one row as well."""
    row = "pmod(xxhash64(fingerprint), rows)"
    column = "pmod(hash(fingerprint), columns)"
    column_cells = f"sequence({column}, rows * columns - 1, columns)"
    row_cells = f"sequence({row} * columns, {row} * columns + columns - 1)"
    cells = f"CASE WHEN rows IS NULL THEN array(0L) WHEN at_home THEN array_union({column_cells}, {row_cells}) ELSE {column_cells} END"
    return replicas_df.withColumn("cell", F.expr(f"explode({cells})")).selectExpr(
        "shiftleft(cell, 32) | anchor AS tile",
        "fingerprint",
        f"at_home AND (rows IS NULL OR cell DIV columns = {row}) AS resident",
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to tile boundaries so that no tile spans multiple batches."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield combined[:last_tile_start]
        remainder = combined[last_tile_start:]
    if remainder is not None:
        yield remainder


def _link_within_tiles(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each resident with all rows in its tile, and link each fingerprint to its connected component's root."""
    tiles = batch["tile"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    resident_indices = np.flatnonzero(batch["resident"].to_numpy(zero_copy_only=False))
    tile_starts = np.searchsorted(tiles, tiles[resident_indices])
    tile_sizes = (
        np.searchsorted(tiles, tiles[resident_indices], side="right") - tile_starts
    )
    roots = np.arange(len(batch))
    for chunk in split_ranges_by_size(tile_sizes, _PAIRS_PER_BATCH):
        group_indices, offsets = expand_group_indices(tile_sizes[chunk])
        left = resident_indices[chunk][group_indices]
        right = tile_starts[chunk][group_indices] + offsets
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_components(roots, left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(batch))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: attach higher roots to lower ones and compress paths until convergence."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
