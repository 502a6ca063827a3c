"""Repetition quality filters, based on the fraction of a text covered by duplicate word n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pollhouse.llm.batches import (
    Words,
    get_byte_buffer,
    expand_group_indices,
    sizes_to_offsets,
    mix64,
    normalize_text,
    with_computed_columns,
)

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 5

# Maximum fraction of a text's word characters in duplicate n-grams (excluding first occurrences), by length.
# The limits for n >= 5 and for lines come from Rae et al. (2021), table A1.
NGRAM_LIMITS = {3: 0.40, 4: 0.25, 5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

_ROLLING_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, failed_rule string, line_coverage double, ngram_coverage map<int, double>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the two base word count rules and for duplicate line and n-gram coverage."""

    min_words: int = 10
    max_repeat_percent: int = 20
    line_limit: float = LINE_LIMIT
    ngram_limits: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def assess_repetition(
    documents: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Add repetition metrics for each row's ``text``, and a ``kept`` flag that is true if it passes all rules.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by repeated 5-grams, including first occurrences;
    - ``base_failed``: too few words, or too many repeated words;
    - ``line_coverage``, ``ngram_coverage``: the fraction of characters in duplicates, excluding first
      occurrences and counting each character once;
    - ``failed_rule``: the first rule that rejects the text, or null if it passes.

    Each text is evaluated independently and in full, so duplicate rows and null IDs pass through and
    empty input gives empty output. Null or blank text has all-zero metrics and fails the minimum word
    count. Input columns with the same name as an output column are replaced.
    """
    rules = rules or RepetitionRules()
    return with_computed_columns(
        documents,
        _METRICS_SCHEMA,
        lambda: lambda texts: _compute_metrics(texts, rules),
        normalize_text(),
    )


def _compute_metrics(
    texts: pa.Array, rules: RepetitionRules
) -> dict[str, pa.Array | np.ndarray]:
    words = Words.of(texts)
    vocabulary, word_ids = words.numbered()
    char_offsets = sizes_to_offsets(pc.utf8_length(vocabulary).to_numpy()[word_ids])
    word_chars = np.diff(char_offsets[words.offsets])

    def measure_coverage(
        starts: np.ndarray, length: int, prefix_sums: np.ndarray
    ) -> np.ndarray:
        stops = np.minimum(starts + length, np.append(starts, len(word_ids))[1:])
        span_sizes = prefix_sums[stops] - prefix_sums[starts]
        return np.bincount(words.owners[starts], span_sizes, len(texts)).astype(
            np.int64
        )

    ngram_coverage = {}
    for length, starts, is_duplicate in _find_repeated_ngrams(
        words, word_ids, max([BASE_WINDOW, *rules.ngram_limits])
    ):
        if length == BASE_WINDOW:
            n_repeat_words = measure_coverage(
                starts, length, np.arange(len(word_ids) + 1)
            )
        if length in rules.ngram_limits:
            ngram_coverage[length] = measure_coverage(
                starts[is_duplicate], length, char_offsets
            ) / np.maximum(word_chars, 1)
    n_dup_lines, line_coverage = _measure_duplicate_lines(texts)

    failures_by_rule = {
        "too_few_words": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts.astype(np.int64),
        "repeated_lines": line_coverage > rules.line_limit,
    } | {
        f"repeated_{length}_grams": fraction > rules.ngram_limits[length]
        for length, fraction in ngram_coverage.items()
    }
    failure_matrix = np.array(list(failures_by_rule.values()))
    passes_rules = ~failure_matrix.any(axis=0)
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": failures_by_rule["too_few_words"]
        | failures_by_rule["repeated_words"],
        "kept": passes_rules,
        "failed_rule": pa.array(list(failures_by_rule)).take(
            pa.array(failure_matrix.argmax(axis=0), mask=passes_rules)
        ),
        "line_coverage": line_coverage,
        "ngram_coverage": pa.MapArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(ngram_coverage),
            np.tile(np.array(list(ngram_coverage), np.int32), len(texts)),
            np.array(list(ngram_coverage.values())).T.ravel(),
        ),
    }


def _find_repeated_ngrams(
    words: Words, word_ids: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, start positions, mask of non-first occurrences) for n-grams repeated within a text.

    Each iteration extends a rolling hash by one word. An n-gram can only repeat if its prefix
    does, so the candidate positions are pruned at each length.
    """
    word_hashes = mix64(words.owners << 32 | word_ids)
    text_ends = words.offsets[1:][words.owners]
    starts = np.arange(len(word_ids))
    hashes = np.zeros(len(word_ids), np.uint64)
    for length in range(1, max_length + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * _ROLLING_HASH_BASE + word_hashes[starts + length - 1]
        )
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        first_starts = np.full(len(counts), len(word_ids))
        np.minimum.at(first_starts, ngram_ids, starts)
        yield length, starts, starts > first_starts[ngram_ids]


def _measure_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the count and character fraction of non-blank lines that duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_indices, _ = expand_group_indices(
        pc.list_value_length(lines_per_text).to_numpy()
    )
    line_lengths = pc.utf8_length(pc.ascii_trim_whitespace(lines)).to_numpy()
    is_duplicate = line_lengths > 0
    is_duplicate[
        np.unique(
            text_indices << 32 | lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = False
    coverage = np.bincount(text_indices, line_lengths * is_duplicate) / np.maximum(
        np.bincount(text_indices, line_lengths), 1
    )
    return np.bincount(text_indices[is_duplicate], minlength=len(texts)), coverage


def _count_symbols(texts: pa.Array) -> np.ndarray:
    translation_table = bytes(byte in SYMBOLS for byte in range(256))
    symbol_offsets = np.flatnonzero(
        np.frombuffer(
            get_byte_buffer(texts).tobytes().translate(translation_table), bool
        )
    )
    return np.diff(
        np.searchsorted(
            symbol_offsets, sizes_to_offsets(pc.binary_length(texts).to_numpy())
        )
    )
