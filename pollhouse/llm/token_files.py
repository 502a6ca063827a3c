"""Parquet storage for a tokenized corpus, with selective reads of documents, token ranges or metadata.

A store has two directories. ``tokens`` holds ``doc_id``, ``n_tokens``, any metadata and the array
column ``ids``, sorted by ``doc_id`` within and across files. ``index`` holds each document's global
token offset, ``start``. The sort order lets readers skip data using row group statistics and page
indexes. The index is written last, so a store without one is incomplete.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pollhouse.errors import ConfigurationError
from pollhouse.functions.sql import identifier
from pollhouse.llm.batches import (
    SliceWorker,
    Words,
    get_byte_buffer,
    split_byte_buffer,
    sizes_to_offsets,
    normalize_text,
    with_computed_columns,
)
from pollhouse.llm.token_ids import PACKED_ID_DTYPE, PieceCache, unpack_ids
from pollhouse.operators.sequences import with_position, with_range_buckets
from pollhouse.session import scratch_tables

_RESERVED_COLUMNS = {"doc_id", "row_id", "n_tokens", "ids", "start"}
_END_OF_CYRILLIC = 0x530
_COMBINING_ACCENT = r"(?-i:[\x{300}-\x{36f}])"
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet size and encoding settings for token files. A page is the smallest unit a selective read fetches."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    docs_per_file: int = 100_000
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ConfigurationError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            # The v2 writer delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.enable.dictionary#doc_id": "false",
            "parquet.dictionary.page.size": str(4 * 2**20),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            # Each row is a whole document, so check the page size far more often than the default.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


def tokenize(
    documents: DataFrame, tokenizer_path: str, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Add or replace ``ids``: the full ``text`` encoded with a ``tokenizers`` file, followed by ``eos_id``.

    No other special tokens are added, and null or empty text produces only ``eos_id``. With
    ``by_word``, each distinct word is encoded once per task and cached, which is several times
    faster. This produces the same ids for CLIP-style tokenizers, which lowercase, discard whitespace
    and split letters from punctuation. It must not be used with other tokenizers.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = _packed([eos_id])

    def create_worker() -> SliceWorker:
        encoder = _Encoder(tokenizer_json.value)
        encode = encoder.by_word if by_word else encoder.whole
        return lambda texts: {
            "ids": unpack_ids(
                pc.binary_join_element_wise(encode(texts), eos_bytes, b"")
            )
        }

    return with_computed_columns(
        documents, "ids array<int>", create_worker, normalize_text()
    )


class _Encoder:
    """Encodes texts as packed token ids, either in full or word by word with a cache."""

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, so the library's thread pool would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = (
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._indivisible = "(?i)" + "|".join([_COMBINING_ACCENT, *added_tokens])

    @cached_property
    def _memo(self) -> PieceCache:
        return PieceCache(
            partial(_encode_pieces, self._tokenizer, _build_char_map(self._tokenizer))
        )

    def whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([_packed(encoding.ids) for encoding in encodings], pa.binary())

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Encode word by word, falling back to full-text encoding for texts with added tokens or combining accents.

        Added tokens can span punctuation, and accent composition depends on letter case.
        """
        needs_fallback = pc.match_substring_regex(texts, self._indivisible)
        packed = self._memo.encode(
            _pre_tokenize(pc.ascii_lower(pc.if_else(needs_fallback, "", texts)))
        )
        return pc.replace_with_mask(
            packed, needs_fallback, self.whole(texts.filter(needs_fallback))
        )


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each European letter to its normalized, pre-tokenized form, omitting letters that split a word."""
    letters = filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC)))
    normalized = {
        letter: tokenizer.normalizer.normalize_str(f"a{letter}a") for letter in letters
    }
    pre_tokenized = {
        letter: tokenizer.pre_tokenizer.pre_tokenize_str(word)
        for letter, word in normalized.items()
    }
    return {
        ord(letter): parts[0][0][1:-1]
        for letter, parts in pre_tokenized.items()
        if len(parts) == 1
    }


def _encode_pieces(
    tokenizer: Tokenizer, spellings: dict[int, str], pieces: list[bytes]
) -> list[bytes]:
    """Return each piece's packed ids. Words covered by ``spellings`` go directly to the model, which is 4x faster."""
    model_tokenize = tokenizer.model.tokenize
    is_fully_mapped = set(map(chr, spellings)).issuperset

    def encode_word(word: str) -> list[int]:
        if is_fully_mapped(word):
            return [token.id for token in model_tokenize(word.translate(spellings))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return [_packed(encode_word(piece.decode())) for piece in pieces]


def _pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, then split again wherever punctuation follows a lowercase ASCII letter."""
    words = Words.of(texts)
    data = get_byte_buffer(words.strings)
    word_starts = sizes_to_offsets(pc.binary_length(words.strings).to_numpy())
    is_start = np.zeros(len(data) + 1, bool)
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    is_start[1:-1] = (
        (data[:-1] >= ord("a")) & (data[:-1] <= ord("z")) & is_punctuation[1:]
    )
    is_start[word_starts] = True
    piece_starts = np.flatnonzero(is_start)
    list_offsets = np.searchsorted(piece_starts, word_starts[words.offsets])
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), split_byte_buffer(data, piece_starts)
    )


def with_packed_ids(tokens: DataFrame) -> DataFrame:
    """Add or replace ``packed_ids``: ``ids`` packed as little-endian uint32 values, or empty for a null array."""

    def pack(ids: pa.ListArray) -> dict[str, pa.Array]:
        offsets = (
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            * PACKED_ID_DTYPE.itemsize
        )
        return {
            "packed_ids": split_byte_buffer(
                ids.flatten().to_numpy().astype(PACKED_ID_DTYPE), offsets
            )
        }

    return with_computed_columns(
        tokens, "packed_ids binary", lambda: pack, F.col("ids")
    )


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in ``folder``, which must be accessible from every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        by_word: bool = False,
        metadata: Sequence[str] = (),
        layout: TokenFileLayout | None = None,
    ) -> None:
        """Tokenize the documents and write them to a new store. Raises if the store already exists.

        Each row becomes one document. Null ids sort first, and rows with the same id are ordered
        by text. Empty input produces an empty store. Additional columns are kept only if listed in
        ``metadata``, and they must not use the store's reserved column names.
        """
        if conflicts := _RESERVED_COLUMNS.intersection(map(str.lower, metadata)):
            raise ConfigurationError(
                f"These names are not free for metadata: {sorted(conflicts)}"
            )
        layout = layout or TokenFileLayout()
        metadata_cols = [identifier(name) for name in metadata]
        num_files = max(
            self.spark.sparkContext.defaultParallelism,
            ceil(documents.count() / layout.docs_per_file),
        )
        # Sort before tokenizing, because sampling for range partition bounds evaluates the input twice.
        sorted_docs = documents.repartitionByRange(
            num_files, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        tokenized = tokenize(sorted_docs, tokenizer_path, eos_id, by_word).selectExpr(
            "doc_id",
            "monotonically_increasing_id() AS row_id",
            "bigint(size(ids)) AS n_tokens",
            *metadata_cols,
            "ids",
        )
        tokenized.write.mode("errorifexists").options(**layout.options()).parquet(
            f"{self.folder}/tokens"
        )
        self._write_index()

    def _write_index(self) -> None:
        with scratch_tables(self.spark, "token-index") as store:
            lengths = with_range_buckets(
                self.tokens().select("row_id", "doc_id", "n_tokens"),
                ["row_id"],
                "part",
                store,
            )
            positions = with_position(lengths, [], ["row_id"], "part", "at", "n_tokens")
            index = positions.selectExpr(
                "row_id", "doc_id", "at - 1 AS start", "at - 1 + n_tokens AS stop"
            )
            index.orderBy("start").write.mode("errorifexists").parquet(
                f"{self.folder}/index"
            )

    def tokens(self) -> DataFrame:
        """Read the token files. Column pruning skips ``ids`` when only metadata is selected."""
        return self.spark.read.parquet(f"{self.folder}/tokens")

    def index(self) -> DataFrame:
        """Read each document's global ``start`` and ``stop`` offsets, with ``row_id`` as the join key to its tokens."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def documents(self, first_id: int, last_id: int) -> DataFrame:
        """Read the documents with ids in this inclusive range. The filter is pushed down to the page indexes."""
        return self.tokens().filter(F.col("doc_id").between(first_id, last_id))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in ``[start, stop)``, returning ``doc_id``, ``start`` and ``ids`` per document slice."""
        overlapping = self.index().filter(
            f"stop > {start:d} AND start < {stop:d} AND {start:d} < {stop:d}"
        )
        min_id, max_id = overlapping.agg(F.min("row_id"), F.max("row_id")).first()
        tokens = (
            self.tokens()
            .filter(F.col("row_id").between(F.lit(min_id), F.lit(max_id)))
            .select("row_id", "ids")
        )
        begin = f"greatest(start, {start:d})"
        end = f"least(stop, {stop:d})"
        return tokens.join(overlapping, "row_id").selectExpr(
            "doc_id",
            f"{begin} AS start",
            f"slice(ids, int({begin} - start) + 1, int({end} - {begin})) AS ids",
        )
