"""Sketches for approximate distinct counts."""

from __future__ import annotations

# 2^14 registers take 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: str) -> str:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch.

    Values are hashed first because ``hll_sketch_agg`` supports only a few types and ignores empty strings.
    """
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_REGISTER_BITS})"
