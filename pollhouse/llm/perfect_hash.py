"""Minimal perfect hashing of byte strings, based on Limasset et al., "Fast and scalable minimal perfect hashing" (2017)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pollhouse.llm.batches import hash_pieces, mix64


class PerfectHash:
    """Map n distinct keys to unique slots from 0 to n - 1, with vectorized lookup.

    Keys are hashed into one bit array per level. Keys that do not collide set their bit, and
    colliding keys are rehashed at the next, smaller level. A key's slot is the rank of its bit,
    i.e. the number of set bits before it.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = pending_hashes = hash_pieces(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "A perfect hash needs one or more keys with distinct hashes"
            )
        levels = []
        while len(pending_hashes):
            width = 2 * len(pending_hashes)
            bit_positions = _compute_bit_positions(pending_hashes, len(levels), width)
            levels.append(np.bincount(bit_positions, minlength=width) == 1)
            pending_hashes = pending_hashes[~levels[-1][bit_positions]]
        self._widths = [len(level) for level in levels]
        self._bits = np.concatenate(levels)
        self._set_before = (np.cumsum(self._bits) - self._bits).astype(np.int32)
        self._keys = pa.array(keys, pa.binary()).take(np.argsort(self._slots(hashes)))

    def find(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's slot, or -1 if it is not one of the keys."""
        slots = self._slots(hash_pieces(strings))
        is_key = pc.equal(self._keys.take(slots), pa.array(strings, pa.binary()))
        return np.where(is_key.to_numpy(zero_copy_only=False), slots, -1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each hash. Hashes of unknown keys map to an arbitrary slot."""
        slots = np.zeros(len(hashes), np.int32)
        pending = np.arange(len(hashes))
        level_offset = 0
        for level, width in enumerate(self._widths):
            bit_positions = level_offset + _compute_bit_positions(
                hashes[pending], level, width
            )
            is_set = self._bits[bit_positions]
            slots[pending[is_set]] = self._set_before[bit_positions[is_set]]
            pending = pending[~is_set]
            level_offset = level_offset + width
        return slots


def _compute_bit_positions(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    return (mix64(hashes + np.uint64(level)) % np.uint64(width)).astype(np.int64)
