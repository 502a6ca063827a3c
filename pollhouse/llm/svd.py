"""Randomized singular value decomposition (SVD) of a row-partitioned sparse matrix.

Based on Halko, Martinsson and Tropp, "Finding structure with randomness" (2011). The input rows are
never shuffled. Only width-by-rank matrices are broadcast and collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pollhouse.llm.batches import sizes_to_offsets

_OVERSAMPLING = 10
_STRIPE_ROWS = 256
_ROWS_PER_BLOCK = 16

# Entry counts per row, followed by the column indices and values of all entries in row-major order.
SparseRows = tuple[np.ndarray, np.ndarray, np.ndarray]
UnpackFn = Callable[[pa.RecordBatch], SparseRows]


def right_singular_vectors(
    rows: DataFrame,
    width: int,
    rank: int,
    iterations: int = 1,
    seed: int = 0,
    unpack: UnpackFn | None = None,
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors as columns, or fewer if the matrix has lower rank.

    Each row holds distinct indices below ``width`` in ``columns``, and their ``values``. For other
    schemas, pass ``unpack`` to extract the entries of each batch on the executor. More power
    ``iterations`` improve accuracy, at the cost of one pass over the rows each.
    """
    if unpack is None:
        rows = rows.select("columns", "values")
        unpack = _unpack_list_columns
    basis = np.random.default_rng(seed).standard_normal(
        (width, min(width, rank + _OVERSAMPLING))
    )
    for _ in range(iterations):
        basis = np.linalg.qr(_multiply_by_gram(rows, unpack, basis)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _multiply_by_gram(rows, unpack, basis)
    )
    return (
        basis
        @ eigenvectors[:, eigenvalues > 1e-9 * eigenvalues.max()][:, ::-1][:, :rank]
    )


def _unpack_list_columns(rows: pa.RecordBatch) -> SparseRows:
    columns, values = rows.columns
    return (
        columns.value_lengths().to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def _iter_dense_blocks(
    sizes: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block of rows, yield its active column indices and a dense matrix restricted to those columns."""
    offsets = sizes_to_offsets(sizes)
    local_rows = np.repeat(np.arange(len(sizes)) % _ROWS_PER_BLOCK, sizes)
    columns = columns.astype(np.intp)
    local_cols = np.empty(columns.max(initial=0) + 1, np.intp)
    for start in range(0, len(sizes), _ROWS_PER_BLOCK):
        stop = min(start + _ROWS_PER_BLOCK, len(sizes))
        entries = slice(offsets[start], offsets[stop])
        is_active = np.zeros(len(local_cols), bool)
        is_active[columns[entries]] = True
        active_cols = np.flatnonzero(is_active)
        local_cols[active_cols] = np.arange(len(active_cols))
        block = np.zeros((stop - start, len(active_cols)))
        block[local_rows[entries], local_cols[columns[entries]]] = values[entries]
        yield active_cols, block


def _multiply_by_gram(
    rows: DataFrame, unpack: UnpackFn, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ matrix``. Each task computes a partial product, and these are summed by row stripe."""
    broadcast_matrix = rows.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(matrix)
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_matrix.value)
        for batch in batches:
            for active_cols, block in _iter_dense_blocks(*unpack(batch)):
                product[active_cols] += block.T @ (
                    block @ broadcast_matrix.value.take(active_cols, axis=0)
                )
        starts = [
            start
            for start in range(0, len(product), _STRIPE_ROWS)
            if product[start:][:_STRIPE_ROWS].any()
        ]
        stripes = pa.array(
            [product[start:][:_STRIPE_ROWS].tobytes() for start in starts], pa.binary()
        )
        yield pa.record_batch(
            {"start": pa.array(starts, pa.int64()), "stripe": stripes}
        )

    def sum_stripes(partials: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(stripe.as_buffer()) for stripe in partials["stripe"])
        return pa.table({"start": partials["start"][:1], "stripe": [total.tobytes()]})

    schema = "start bigint, stripe binary"
    stripes = (
        rows.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_stripes, schema)
    )
    product = np.zeros(matrix.shape)
    for start, stripe in stripes.collect():
        product[start:][:_STRIPE_ROWS] = np.frombuffer(stripe).reshape(
            -1, matrix.shape[1]
        )
    broadcast_matrix.destroy()
    return product
