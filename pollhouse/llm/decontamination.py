"""Detect verbatim and paraphrased benchmark items in a training corpus.

Latent semantic retrieval generates candidate locations, which two exact checks then verify: the longest
common subsequence (LCS) of the item or its retrieved passage with the nearby words, and the presence of the
item's answer. Short copied spans barely affect cosine similarity, so an exact phrase search also runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.batches import Words, slice_text_batches, normalize_text
from pollhouse.llm.latent_index import (
    PASSAGE_WORDS,
    LatentIndex,
    RetrievalConfig,
    fit_index,
    tokenize_normalized,
    lookup_term_ids,
)
from pollhouse.llm.phrase_index import PhraseIndex
from pollhouse.operators.sequences import with_position, with_range_buckets
from pollhouse.session import Materializer, empty_dataframe, materialize, scratch_tables

BLOCK_BYTES = 2**20

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, cosine double, lcs_share double, answer_found boolean"
_FINDING_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("cosine", pa.float64()),
        ("lcs_share", pa.float64()),
        ("answer_found", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a benchmark item as leaked.

    An item is flagged if ``min_share`` of its words appear in order, or ``min_share_with_answer`` if its
    answer also appears. An item without an answer is treated as a completion task, using its last
    ``ending_words`` words as the answer.

    Partial matches also count: ``run_words`` consecutive words, ``min_share`` of one retrieved passage, or the
    first line directly followed by the last, which is what remains of a later copy after line deduplication.
    A match shorter than ``min_words`` counts only if it is a verbatim copy of the entire item.
    """

    min_share: float = 0.7
    min_share_with_answer: float = 0.45
    min_words: int = 8
    ending_words: int = 4
    retrieval: RetrievalConfig = field(default_factory=RetrievalConfig)
    run_words: int = 13


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document row and benchmark item it contains, with the scores of the best match.

    ``benchmark`` has an ``item_id``, a ``text`` and an optional ``answer``. Matching ignores case and
    punctuation. The result has ``doc_id``, ``item_id``, ``cosine``, ``lcs_share`` and ``answer_found``.
    ``lcs_share`` is always relative to the full item, and ``cosine`` is null for matches not found by retrieval.
    The benchmark is processed in blocks of at most ``block_bytes`` plus one item, which bounds the data
    collected and broadcast. The full corpus is scanned for each block.

    Null or blank texts and empty tables on either side produce no matches. Null ids are
    passed through. Items are deduplicated, and other columns are ignored.
    """
    spark = documents.sparkSession
    criteria = criteria or LeakCriteria()
    corpus = documents.select(F.col("doc_id").cast("bigint"), "text")
    leaks = empty_dataframe(spark, _LEAK_SCHEMA)
    with scratch_tables(spark, "benchmark") as store:
        for items in _iter_benchmark_blocks(benchmark, block_bytes, store):
            detector = _fit_leak_detector(items, corpus, criteria)
            block_leaks = corpus.withColumn("text", normalize_text()).mapInArrow(
                detector.scan, _LEAK_SCHEMA
            )
            leaks = leaks.unionByName(materialize(block_leaks, "leaks"))
    return leaks


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, criteria: LeakCriteria | None = None
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``. Rows sharing an id, including null, are dropped together."""
    leaked_ids = find_leaks(documents, benchmark, criteria).select("doc_id")
    return documents.join(
        leaked_ids, documents["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "anti"
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int, store: Materializer
) -> Iterator[pa.Table]:
    answer = normalize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = (
        benchmark.select(
            F.col("item_id").cast("bigint"),
            normalize_text().alias("text"),
            answer.alias("answer"),
        )
        .filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
        .distinct()
    )
    sort_keys = ["item_id", "text", "answer"]
    size = "octet_length(text) + octet_length(answer)"
    with_offsets = with_position(
        with_range_buckets(items, sort_keys, "part", store),
        [],
        sort_keys,
        "part",
        "at",
        size,
    )
    blocks = store(
        with_offsets.selectExpr(*sort_keys, f"at DIV {block_bytes} AS block")
    )
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        yield blocks.filter(f"block = {block_id}").toArrow().sort_by(
            [(name, "ascending") for name in sort_keys]
        )


def _fit_leak_detector(
    items: pa.Table, corpus: DataFrame, criteria: LeakCriteria
) -> _LeakDetector:
    texts = items["text"].combine_chunks()
    answers = items["answer"].combine_chunks()
    terms = pc.unique(tokenize_normalized(pa.concat_arrays([texts, answers])).strings)
    return _LeakDetector(
        items, terms, fit_index(texts, terms, corpus, criteria.retrieval), criteria
    )


class _LeakDetector:
    """Searches documents for the items in one benchmark block."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Array,
        index: LatentIndex,
        criteria: LeakCriteria,
    ) -> None:
        texts = items["text"].combine_chunks()
        answers = items["answer"].combine_chunks()
        self._terms = terms
        self._index = index
        self._evidence = criteria
        self._item_ids = items["item_id"].to_pylist()
        self._items = self._sequences(tokenize_normalized(texts))
        answer_item_pairs = zip(
            self._sequences(tokenize_normalized(answers)), self._items, strict=True
        )
        self._answers = [
            answer or item[-criteria.ending_words :]
            for answer, item in answer_item_pairs
        ]
        self._verbatim = PhraseIndex(self._phrases(texts))

    def _phrases(self, texts: pa.Array) -> Iterator[tuple[list[int], int, int]]:
        """Yield ``(phrase, item index, start offset)`` for each n-gram whose exact match counts as a leak."""
        split_texts = pc.split_pattern(texts, "\n")
        all_lines = self._sequences(tokenize_normalized(split_texts.flatten()))
        offsets = split_texts.offsets.to_pylist()
        for item, item_terms in enumerate(self._items):
            variants = [item_terms]
            lines = list(filter(None, all_lines[offsets[item] : offsets[item + 1]]))
            if (
                len(lines) > 2
                and len(first_and_last := lines[0] + lines[-1])
                >= self._evidence.min_words
            ):
                variants.append(first_and_last)
            for variant in filter(None, variants):
                length = min(len(variant), self._evidence.run_words)
                yield from (
                    (variant[i : i + length], item, i)
                    for i in range(len(variant) - length + 1)
                )

    def _sequences(self, words: Words) -> list[list[int]]:
        return pa.LargeListArray.from_arrays(
            words.offsets, lookup_term_ids(words, self._terms)
        ).to_pylist()

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(self._leaks_in, slice_text_batches(batches))

    def _leaks_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_normalized(batch["text"])
        term_ids = lookup_term_ids(words, self._terms)
        # Deduplicate candidates, since overlapping passages return nearly the same location many times.
        candidates: dict[tuple[int, int, int], float] = {}
        passages: dict[tuple[int, int, int], list[tuple[int, int, int]]] = {}
        for row, item, start, cosine, item_offset, size in self._index.search(
            words, term_ids
        ):
            location = self._place(row, item, start)
            candidates[location] = max(cosine, candidates.get(location, 0))
            passages.setdefault(location, []).append(
                (start + item_offset, item_offset, size)
            )
        exact_matches = {
            self._place(*hit): 0.0 for hit in self._verbatim.search(words, term_ids)
        }

        best: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for (row, item, start), cosine in (exact_matches | candidates).items():
            item_terms, answer, margin = (
                self._items[item],
                self._answers[item],
                self._slack(item),
            )
            doc_terms = term_ids[words.offsets[row] : words.offsets[row + 1]]
            window = doc_terms[
                max(0, start - margin) : start
                + len(item_terms)
                + len(answer)
                + 2 * margin
            ].tolist()
            lcs_length, answer_found = compute_lcs_length(
                item_terms, window
            ), _contains_phrase(window, answer)
            min_share = (
                self._evidence.min_share_with_answer
                if answer_found
                else self._evidence.min_share
            )
            if (
                (row, item, start) in exact_matches
                or self._suffices(lcs_length, len(item_terms), min_share)
                or any(
                    self._holds_passage(
                        doc_terms,
                        doc_offset,
                        item_terms[item_offset : item_offset + size],
                    )
                    for doc_offset, item_offset, size in passages[row, item, start]
                    # The full item's LCS length is an upper bound for each of its passages.
                    if self._suffices(lcs_length, size, self._evidence.min_share)
                )
            ):
                best[row, item] = max(
                    (lcs_length / len(item_terms), answer_found, cosine),
                    best.get((row, item), ()),
                )

        findings = [
            (self._item_ids[item], cosine or None, share, found)
            for (_, item), (share, found, cosine) in best.items()
        ]
        doc_ids = batch["doc_id"].take(pa.array([row for row, _ in best], pa.int64()))
        return pa.RecordBatch.from_struct_array(
            pa.array(findings, _FINDING_TYPE)
        ).add_column(0, "doc_id", doc_ids)

    def _suffices(self, lcs_length: int, n_words: int, min_share: float) -> bool:
        return (
            lcs_length >= self._evidence.min_words and lcs_length / n_words >= min_share
        )

    def _holds_passage(
        self, doc_terms: np.ndarray, doc_offset: int, passage: list[int]
    ) -> bool:
        """Return whether an item's passage meets the LCS thresholds in the window around ``doc_offset``."""
        window = doc_terms[
            max(0, doc_offset - len(passage)) : doc_offset
            + PASSAGE_WORDS
            + len(passage)
        ].tolist()
        return self._suffices(
            compute_lcs_length(passage, window), len(passage), self._evidence.min_share
        )

    def _place(self, row: int, item: int, start: int) -> tuple[int, int, int]:
        return row, item, start - start % self._slack(item)

    def _slack(self, item: int) -> int:
        """Return the margin, in words, around an item's estimated position, allowing for shifts from paraphrasing."""
        return PASSAGE_WORDS + len(self._items[item]) // 8


def compute_lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Hyyrö (2004)."""
    position_masks: dict[int, int] = {}
    for position, symbol in enumerate(first):
        position_masks[symbol] = position_masks.get(symbol, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[i : i + len(phrase)] == phrase
        for i, word in enumerate(words)
        if word == phrase[0]
    )
