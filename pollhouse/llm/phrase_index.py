"""Exact multi-pattern matching of short phrases over sequences of term IDs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from pollhouse.llm.batches import Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PhraseIndex:
    """An index of (phrase, query index, word offset in the query) entries. Its size depends only on the queries."""

    def __init__(self, phrases: Iterable[tuple[Sequence[int], int, int]]) -> None:
        self._sources: dict[tuple[int, ...], dict[int, int]] = {}
        for phrase, query_index, query_offset in phrases:
            self._sources.setdefault(tuple(phrase), {}).setdefault(
                query_index, query_offset
            )
        # A sparse bitmap of hash prefixes filters out most positions before the exact lookup.
        prefix_bits = len(self._sources).bit_length() + 5
        self._shift = np.uint64(64 - prefix_bits)
        self._taken = np.zeros(2**prefix_bits, bool)
        self._hashes: dict[int, np.ndarray] = {}
        for length in set(map(len, self._sources)):
            hashes = np.uint64(0)
            for column in np.array(
                [phrase for phrase in self._sources if len(phrase) == length], np.uint64
            ).T:
                hashes = (hashes + column) * _HASH_MULTIPLIER
            self._hashes[length] = np.sort(hashes)
            self._taken[hashes >> self._shift] = True

    def search(
        self, words: Words, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, query index, implied query word offset in the text) for every match."""
        ids_uint64 = term_ids.astype(np.uint64)
        hashes = np.zeros(len(term_ids) + 1, np.uint64)
        for length in range(1, max(self._hashes, default=0) + 1):
            hashes = (hashes[:-1] + ids_uint64[length - 1 :]) * _HASH_MULTIPLIER
            if (phrase_hashes := self._hashes.get(length)) is None:
                continue
            positions = np.flatnonzero(self._taken[hashes >> self._shift])
            positions = positions[
                phrase_hashes.take(
                    phrase_hashes.searchsorted(hashes[positions]), mode="clip"
                )
                == hashes[positions]
            ]
            text_indices = words.offsets.searchsorted(positions, side="right") - 1
            for position, text_index, text_offset in zip(
                positions.tolist(),
                text_indices.tolist(),
                (positions - words.offsets[text_indices]).tolist(),
            ):
                if text_offset + length <= words.counts[text_index]:
                    for query_index, query_offset in self._sources.get(
                        tuple(term_ids[position : position + length].tolist()), {}
                    ).items():
                        yield text_index, query_index, text_offset - query_offset
