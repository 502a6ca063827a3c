"""Working on texts inside tasks: slices of bounded size, their words as numbers, and small array helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.functions.sql import identifier

# Small enough for the arrays of one slice to stay in the processor's cache.
SLICE_BYTES = 2**20

SliceWorker = Callable[..., dict[str, "pa.Array | np.ndarray"]]


def normalize_text(column: str = "text") -> Column:
    """The column as the operators read it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_computed_columns(
    frame: DataFrame,
    schema: str,
    new_worker: Callable[[], SliceWorker],
    *inputs: Column,
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name. Nothing is shuffled.

    Each task calls ``new_worker`` once. The worker then gets slices of the ``inputs``, bounded by
    the size of the first, and returns one array per column. Other columns stay in the JVM.
    """
    result = StructType.fromDDL(schema)
    names = result.names

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = new_worker()
        for batch in batches:
            columns = batch.flatten()
            for rows in split_ranges_by_size(_get_sizes(columns[0]), SLICE_BYTES):
                computed = worker(*(column[rows] for column in columns))
                yield pa.StructArray.from_arrays(
                    [computed[name] for name in names], names
                )

    # Out of a generator, the columns are not computed again for each later filter on them.
    added = F.inline(F.array(F.arrow_udf(compute, result)(F.struct(*inputs))))
    return frame.select(
        *(identifier(name) for name in frame.columns if name.lower() not in names),
        added,
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their column ``text``. A longer text makes a slice of its own."""
    for batch in batches:
        for rows in split_ranges_by_size(_get_sizes(batch["text"]), max_bytes):
            yield batch[rows]


def _get_sizes(values: pa.Array) -> np.ndarray:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return sizes.fill_null(0).to_numpy()


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cover all items with ranges whose sizes add up to at most ``limit``, or that hold a single item."""
    ends, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each item starts if all are laid end to end, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each element's group, and its place in that group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_offsets(sizes)[group]


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one onto random-looking ones. The constants are those of SplitMix64."""
    mixed = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def hash_pieces(pieces: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))


def get_byte_buffer(values: pa.Array) -> np.ndarray:
    """The bytes of all strings or binaries, end to end and without a copy."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]


def split_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """The reverse of ``bytes_of``: one binary from each byte offset to the next."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass
class Words:
    """The words of some texts, end to end. A word is a run of anything but ASCII white space."""

    strings: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        pieces = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        strings = pieces.flatten()
        counts = _get_sizes(pieces)
        # Only a text without words has an empty piece.
        is_word = _get_sizes(strings) > 0
        return cls(
            strings if is_word.all() else strings.filter(is_word),
            counts * is_word[sizes_to_offsets(counts)[:-1]],
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the number of all words."""
        return sizes_to_offsets(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and for each word its index among them."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
