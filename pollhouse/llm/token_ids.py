"""Utilities shared by both tokenization operators: vocabulary paths, packed ids and a cache of encoded pieces."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pollhouse.errors import ConfigurationError
from pollhouse.llm.batches import get_byte_buffer, sizes_to_offsets

# Packed ids are little-endian unsigned 32-bit integers.
PACKED_ID_DTYPE = np.dtype("<u4")

_MEMO_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 130


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return str(Path(folder, name))


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Convert a binary column of packed ids to ``array<int>``."""
    offsets = (
        sizes_to_offsets(pc.binary_length(packed).to_numpy())
        // PACKED_ID_DTYPE.itemsize
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), get_byte_buffer(packed).view("<i4")
    )


class PieceCache:
    """Encodes pre-tokenized texts, calling ``encode_fn`` only for distinct pieces that are not yet cached.

    When the cache exceeds its size limit, the newest half is evicted, since common words tend to appear early.
    """

    def __init__(self, encode_fn: Callable[[list[bytes]], Sequence[bytes]]) -> None:
        self._encode_new = encode_fn
        self._packed: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Return the packed ids of each text, where a text is a list of binary pieces."""
        while self._size > _MEMO_BYTES:
            self._packed = dict(islice(self._packed.items(), len(self._packed) // 2))
            self._size = _estimate_cache_bytes(
                self._packed.keys(), self._packed.values()
            )
        dict_array = texts.values.dictionary_encode()
        pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(list(map(self._packed.get, pieces)), pa.binary())
        cache_misses = pieces[packed.is_null().to_numpy(zero_copy_only=False)].tolist()
        encoded = self._encode_new(cache_misses)
        self._packed.update(zip(cache_misses, encoded, strict=True))
        self._size += _estimate_cache_bytes(cache_misses, encoded)
        packed = pc.replace_with_mask(
            packed, packed.is_null(), pa.array(encoded, pa.binary())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, packed.take(dict_array.indices)),
            b"",
        )


def _estimate_cache_bytes(pieces: Collection[bytes], packed: Collection[bytes]) -> int:
    return (
        len(pieces) * _BYTES_PER_ENTRY + sum(map(len, pieces)) + sum(map(len, packed))
    )
