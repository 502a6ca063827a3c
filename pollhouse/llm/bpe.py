"""Rank-based byte-level BPE tokenizer that produces the same token ids as tiktoken.

A regex splits each text into pre-tokens, which are encoded in two stages. Pre-tokens that match a
vocabulary entry are resolved by a minimal perfect hash. The rest fall back to byte pair merging.

Letter classification follows the Unicode version of the ``regex`` package. If tiktoken uses another
version, characters assigned only in the newer one may be split differently, but still decode correctly.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.errors import ConfigurationError
from pollhouse.llm.batches import SliceWorker, normalize_text, with_computed_columns
from pollhouse.llm.perfect_hash import PerfectHash
from pollhouse.llm.token_ids import PieceCache, unpack_ids

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A mapping of tokens to ranks. A rank is both the token id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ConfigurationError(
                "A byte-level vocabulary needs all 256 single bytes, and no rank twice"
            )
        self._ranks, self._pattern = dict(ranks), pattern
        self._whole_tokens = PerfectHash(list(ranks))
        slot_order = np.argsort(self._whole_tokens.find(list(ranks)))
        self._packed_by_slot = [
            struct.pack("<I", rank)
            for rank in np.array(list(ranks.values()))[slot_order]
        ]
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64 token and rank per line. Only the driver needs the file."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def new_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as packed token ids, with its own pre-token cache."""
        pre_tokenize = regex.compile(self._pattern).findall
        cache = PieceCache(self._encode_pre_tokens)

        def encode_texts(texts: pa.Array) -> pa.Array:
            pre_tokens = [
                pre_tokenize(text, concurrent=False) for text in texts.to_pylist()
            ]
            return cache.encode(pa.array(pre_tokens, pa.list_(pa.binary())))

        return encode_texts

    def _encode_pre_tokens(self, pieces: list[bytes]) -> list[bytes]:
        return [
            (
                self._packed_by_slot[slot]
                if slot >= 0
                else _merge_bytes(piece, self._ranks.get)
            )
            for piece, slot in zip(
                pieces, self._whole_tokens.find(pieces).tolist(), strict=True
            )
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        end_offsets = pc.cumulative_sum(pc.list_value_length(ids).fill_null(0))
        tokens = pa.ListArray.from_arrays(
            pa.concat_arrays([pa.array([0], end_offsets.type), end_offsets]),
            self._tokens.take(pc.if_else(in_range, flat_ids, None)),
            mask=ids.is_null(),
        )
        return pc.binary_join(tokens, b"")


def _merge_bytes(piece: bytes, get_rank: Callable[[bytes], int | None]) -> bytes:
    """Apply BPE merges, lowest rank and leftmost first, and return packed ids. Runs in O(n log n).

    Segments form a linked list over byte offsets. Candidate merges are kept in a heap with lazy
    deletion: an entry whose segments have since changed is skipped when popped.
    """
    size = len(piece)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != stop:
            continue
        # Point the removed segment at the end of the list to invalidate its pending merges.
        next_pos[start], next_pos[middle], prev_pos[stop] = stop, size, start
        if start and (rank := get_rank(piece[prev_pos[start] : stop])) is not None:
            heappush(heap, (rank, prev_pos[start], stop))
        if (
            stop < size
            and (rank := get_rank(piece[start : next_pos[stop]])) is not None
        ):
            heappush(heap, (rank, start, next_pos[stop]))
    ids, start = [], 0
    while start < size:
        ids.append(get_rank(piece[start : next_pos[start]]))
        start = next_pos[start]
    return struct.pack(f"<{len(ids)}I", *ids)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of each full ``text``. Special token strings are encoded as ordinary text.

    If ``verify`` is set, also add ``round_trips``: whether the ids decode back to the text. Rows are
    encoded independently, so duplicate rows and null ids pass through and empty input stays empty. A
    null or empty text has no tokens. Output columns replace input columns of the same name.
    Only the vocabulary is shipped to the executors.
    """

    def create_worker() -> SliceWorker:
        encoder = vocabulary.new_encoder()

        def encode_slice(texts: pa.Array) -> dict[str, pa.Array]:
            ids = unpack_ids(encoder(texts))
            if not verify:
                return {"ids": ids}
            return {
                "ids": ids,
                "round_trips": pc.equal(
                    vocabulary.decode(ids), texts.cast(pa.binary())
                ),
            }

        return encode_slice

    schema = "ids array<int>, round_trips boolean" if verify else "ids array<int>"
    return with_computed_columns(documents, schema, create_worker, normalize_text())


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a new or replaced ``decoded`` column. It is binary, as truncated ids may end mid-character.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """

    def create_worker() -> SliceWorker:
        return lambda ids: {"decoded": vocabulary.decode(ids)}

    return with_computed_columns(encoded, "decoded binary", create_worker, F.col("ids"))


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding ``packed_ids`` (four little-endian bytes per id) and ``decoded``."""

    def create_worker() -> SliceWorker:
        encoder = vocabulary.new_encoder()

        def round_trip_slice(texts: pa.Array) -> dict[str, pa.Array]:
            packed_ids = encoder(texts)
            return {
                "packed_ids": packed_ids,
                "decoded": vocabulary.decode(unpack_ids(packed_ids)),
            }

        return round_trip_slice

    return with_computed_columns(
        documents, "packed_ids binary, decoded binary", create_worker, normalize_text()
    )
