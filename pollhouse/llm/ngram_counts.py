"""Count how often each n-gram of a corpus occurs in its training split, without a centralized count table.

The corpus is stored as *blocks* of tokens. Each block pre-aggregates its n-gram counts, which are
then hash-partitioned into *shards*. Each shard sums the partial counts and returns the totals to
every block in request order. Even a frequent n-gram is thus shuffled only once per block, and no
text is shuffled. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.batches import (
    Words,
    get_byte_buffer,
    split_byte_buffer,
    expand_group_indices,
    hash_pieces,
    sizes_to_offsets,
    mix64,
    slice_text_batches,
    normalize_text,
)
from pollhouse.session import Materializer

BLOCK_BYTES = 6 * 2**20

_TEXT_BYTES_PER_SHARD_TOKEN = 8
_END_TOKEN = 0
_BLOCK_SCHEMA = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, words binary, tokens binary"


@dataclass
class TokenBlock:
    """A batch of tokenized documents, each a sequence of lowercase words followed by an end token."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    word_hashes: np.ndarray
    tokens: np.ndarray

    def __post_init__(self) -> None:
        self.owners, self.places = expand_group_indices(self.lengths)

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, row_index: int) -> TokenBlock:
        return cls(
            rows["doc_ids"][row_index].values,
            rows["training"][row_index].values.to_numpy(zero_copy_only=False),
            rows["lengths"][row_index].values.to_numpy(),
            np.frombuffer(rows["words"][row_index].as_py(), np.uint64),
            _decode_varints(
                np.frombuffer(rows["tokens"][row_index].as_buffer(), np.uint8)
            ),
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and, for each token, the index of the n-gram ending there.

        Each document is implicitly left-padded with end tokens.
        """
        if length == 1:
            unique_hashes, inverse_indices = np.unique(
                self.word_hashes, return_inverse=True
            )
            return unique_hashes, inverse_indices[self.tokens]
        hashes = self.word_hashes[self.tokens]
        for lag in range(1, length):
            hashes = (
                mix64(hashes)
                + self.word_hashes[
                    np.where(self.places < lag, _END_TOKEN, np.roll(self.tokens, lag))
                ]
            )
        return np.unique(hashes, return_inverse=True)


@dataclass(frozen=True)
class CountedCorpus:
    """Token blocks with their global n-gram counts (``answers``), plus total and distinct training token counts."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    n_tokens: int
    n_types: int

    def map_blocks(
        self, func: Callable[[TokenBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its global counts for lengths 1 to ``order``, aligned with ``TokenBlock.ngrams``."""
        lengths = range(1, self.order + 1)

        def apply_with_totals(block: pa.Table, shard_totals: pa.Table) -> pa.Table:
            shard_totals = shard_totals.sort_by("shard")
            encoded_totals = (
                shard_totals.filter(pc.field("length") == length)[
                    "totals"
                ].combine_chunks()
                for length in lengths
            )
            return func(
                TokenBlock.read(block, 0),
                [_decode_varints(get_byte_buffer(totals)) for totals in encoded_totals],
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(apply_with_totals, schema)
        )


def count_ngrams(
    documents: DataFrame,
    is_training: Column,
    order: int,
    materializer: Materializer,
    block_bytes: int = BLOCK_BYTES,
) -> CountedCorpus:
    """Count n-grams of up to ``order`` tokens in rows where ``is_training`` is true, for lookup from all rows."""
    normalized_df = documents.select(
        F.col("doc_id").cast("bigint"),
        is_training.alias("training"),
        normalize_text().alias("text"),
    )
    blocks_df = materializer(
        normalized_df.mapInArrow(
            lambda batches: map(_to_block, slice_text_batches(batches, block_bytes)),
            _BLOCK_SCHEMA,
        ).withColumn("block", F.monotonically_increasing_id())
    )
    doc_lengths_df = blocks_df.selectExpr("inline(arrays_zip(lengths, training))")
    total_tokens, n_training_tokens = doc_lengths_df.selectExpr(
        "nvl(sum(lengths), 0)", "nvl(sum(if(training, lengths, 0)), 0)"
    ).first()
    n_shards = 1 + total_tokens * _TEXT_BYTES_PER_SHARD_TOKEN // block_bytes
    count_dfs = [
        materializer(_count_ngrams_by_shard(blocks_df, length, n_shards))
        for length in range(1, order + 1)
    ]
    n_types = count_dfs[0].agg(F.zeroifnull(F.sum("types"))).first()[0]
    return CountedCorpus(
        blocks_df,
        reduce(DataFrame.unionByName, count_dfs).drop("types"),
        order,
        n_training_tokens,
        n_types,
    )


def _to_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(pc.ascii_lower(rows["text"]))
    vocabulary, word_ids = words.numbered()
    # Words are never empty, so the empty string can represent the end token.
    word_hashes = hash_pieces(
        [b"", *vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)]
    )
    doc_columns = {
        "doc_ids": rows["doc_id"],
        "training": rows["training"],
        "lengths": words.counts + np.int64(1),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(rows)], values)
            for name, values in doc_columns.items()
        }
        | {
            "words": [word_hashes.tobytes()],
            "tokens": [
                _encode_varints(np.insert(word_ids + 1, words.offsets[1:], _END_TOKEN))[
                    0
                ].tobytes()
            ],
        }
    )


def _count_ngrams_by_shard(
    blocks_df: DataFrame, length: int, n_shards: int
) -> DataFrame:
    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                block = TokenBlock.read(batch, row_index)
                hashes, ngram_indices = block.ngrams(length)
                encoded_counts, byte_offsets = _encode_varints(
                    np.bincount(
                        ngram_indices[block.training[block.owners]],
                        minlength=len(hashes),
                    )
                )
                shard_ids = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(
                    np.int64
                )
                shard_offsets = np.flatnonzero(
                    np.diff(shard_ids, prepend=-1, append=-1)
                )
                yield pa.record_batch(
                    {
                        "block": pa.repeat(
                            batch["block"][row_index], len(shard_offsets) - 1
                        ),
                        "shard": shard_ids[shard_offsets[:-1]],
                        "hashes": split_byte_buffer(
                            hashes, shard_offsets * hashes.itemsize
                        ),
                        "counts": split_byte_buffer(
                            encoded_counts, byte_offsets[shard_offsets]
                        ),
                    }
                )

    return (
        blocks_df.mapInArrow(
            emit_partial_counts,
            "block bigint, shard bigint, hashes binary, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(
            _aggregate_shard_counts,
            "block bigint, shard bigint, totals binary, types bigint",
        )
        .withColumn("length", F.lit(length))
    )


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    """Return one shard's totals for each block. The first row also holds its number of distinct training n-grams."""
    hashes = get_byte_buffer(asked["hashes"].combine_chunks()).view(np.uint64)
    unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
    totals = np.zeros(len(unique_hashes), np.int64)
    np.add.at(
        totals,
        inverse_indices,
        _decode_varints(get_byte_buffer(asked["counts"].combine_chunks())),
    )
    encoded_totals, byte_offsets = _encode_varints(totals[inverse_indices])
    block_offsets = (
        sizes_to_offsets(pc.binary_length(asked["hashes"]).to_numpy())
        // hashes.itemsize
    )
    distinct_counts = np.where(np.arange(len(asked)) == 0, np.count_nonzero(totals), 0)
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "totals": split_byte_buffer(encoded_totals, byte_offsets[block_offsets]),
            "types": distinct_counts,
        }
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints, returning the buffer and each value's byte offset."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    encoded = np.empty(offsets[-1], np.uint8)
    write_offsets = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[write_offsets] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        write_offsets = write_offsets[has_more] + 1
    return encoded, offsets


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    offsets = np.flatnonzero(np.append(True, encoded < 128))[:-1]
    values = encoded[offsets].astype(np.int64)
    pending = np.flatnonzero(values > 127)
    byte_index = 1
    values &= 127
    while len(pending):
        next_bytes = encoded[offsets[pending] + byte_index].astype(np.int64)
        values[pending] |= (next_bytes & 127) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    return values
