"""Latent semantic indexing (LSI) to retrieve corpus passages that are similar to query passages.

Each passage is an L2-normalized TF-IDF vector with binary term frequencies. The vocabulary is limited to query
words: out-of-vocabulary (OOV) words add nothing to a dot product with a query and only increase a passage's norm.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.batches import (
    Words,
    get_byte_buffer,
    split_byte_buffer,
    expand_group_indices,
    sizes_to_offsets,
    slice_text_batches,
    normalize_text,
)
from pollhouse.llm.svd import SparseRows, right_singular_vectors
from pollhouse.session import materialized

PASSAGE_WORDS = 32

# Reserved IDs for padding and OOV words. Vocabulary IDs start at 2.
_NOTHING, _OTHER = 0, 1
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Typographic quotes, dashes and spaces, which separate words just as their ASCII forms do.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{a0}¡«»¿\x{2000}-\x{206f}\x{3000}-\x{3002}]"
_PASSAGES_PER_BATCH = 256


@dataclass(frozen=True)
class RetrievalConfig:
    """The latent space dimension (``rank``) and the cosine similarity threshold for candidates (``min_cosine``).

    The space is fitted on all distinct query and corpus passages. The total weight of the corpus passages
    is capped at half that of the queries, so that a large corpus does not dominate the fit. IDF
    computation and candidate search both cover every passage of the corpus.
    """

    rank: int = 128
    min_cosine: float = 0.3


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating punctuation as whitespace."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    )
    normalized = get_byte_buffer(lowercased).tobytes().translate(_PUNCTUATION_TO_SPACES)
    return Words.of(
        split_byte_buffer(
            normalized, sizes_to_offsets(pc.binary_length(lowercased).to_numpy())
        ).view(pa.string())
    )


def lookup_term_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words.strings, vocabulary).fill_null(_OTHER - 2).to_numpy() + 2


@dataclass(frozen=True)
class Passages:
    """Parallel arrays holding each passage's source text index, word offset, word count and set of term IDs."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray

    @classmethod
    def overlapping(cls, words: Words, term_ids: np.ndarray) -> Passages:
        """Split texts into passages with 50% overlap, so any span of half a passage is fully contained in one."""
        stride = PASSAGE_WORDS // 2
        text_indices, passage_indices = expand_group_indices(
            np.maximum((words.counts - 1) // stride, words.counts > 0)
        )
        lengths = np.minimum(words.counts[text_indices], PASSAGE_WORDS)
        return cls._cut(
            words,
            term_ids,
            text_indices,
            np.minimum(passage_indices * stride, words.counts[text_indices] - lengths),
            lengths,
        )

    @classmethod
    def even(cls, words: Words, term_ids: np.ndarray) -> Passages:
        """Split each text evenly into the fewest passages of at most ``PASSAGE_WORDS`` words."""
        passage_counts = -(-words.counts // PASSAGE_WORDS)
        text_indices, passage_indices = expand_group_indices(passage_counts)
        starts, stops = (
            (passage_indices + step)
            * words.counts[text_indices]
            // passage_counts[text_indices]
            for step in (0, 1)
        )
        return cls._cut(words, term_ids, text_indices, starts, stops - starts)

    @classmethod
    def _cut(
        cls,
        words: Words,
        term_ids: np.ndarray,
        text_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> Passages:
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(term_ids, (0, PASSAGE_WORDS)), PASSAGE_WORDS
        )
        terms = windows[words.offsets[text_indices] + starts] * (
            np.arange(PASSAGE_WORDS) < sizes[:, None]
        )
        terms.sort(axis=1)
        terms[:, 1:] *= (terms[:, 1:] != terms[:, :-1]) | (terms[:, 1:] == _OTHER)
        return cls(text_indices, starts, sizes, terms)


def fit_index(
    queries: pa.Array, vocabulary: pa.Array, corpus: DataFrame, config: RetrievalConfig
) -> LatentIndex:
    """Compute IDF weights from the corpus, fit the latent space, and project the queries into it."""
    idf = _compute_idf(corpus, vocabulary)
    words = tokenize_normalized(queries)
    with materialized(
        _build_training_rows(queries, vocabulary, corpus), "passages"
    ) as training_df:
        corpus_scale = np.sqrt(
            min(1, len(queries) / max(1, training_df.filter("NOT is_query").count()))
            / 2
        )
        components = right_singular_vectors(
            training_df,
            len(idf),
            config.rank,
            unpack=partial(_build_tfidf_vectors, idf, corpus_scale),
        )
    return LatentIndex(
        Passages.even(words, lookup_term_ids(words, vocabulary)),
        idf,
        components,
        config.min_cosine,
    )


class LatentIndex:
    """An index of query passage embeddings. Its size depends only on the queries, not on the corpus."""

    def __init__(
        self,
        queries: Passages,
        idf: np.ndarray,
        components: np.ndarray,
        min_cosine: float,
    ) -> None:
        self._queries = queries
        self._min_cosine = min_cosine
        self._squared_idf = (idf**2).astype(np.float32)
        self._term_vectors = np.ascontiguousarray(idf[:, None] * components, np.float32)
        # Projection into the latent space shrinks each query's norm. Rescale so that similarities
        # are back on the plain TF-IDF scale, where a single threshold works for all queries.
        vectors = np.concatenate([vectors for _, vectors in self._embed(self._queries)])
        self._probes = np.ascontiguousarray(
            vectors.T / np.maximum((vectors**2).sum(axis=1), 1e-6)
        )

    def _embed(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        for batch_start in range(0, len(passages.terms), _PASSAGES_PER_BATCH):
            term_ids = np.ascontiguousarray(
                passages.terms[batch_start : batch_start + _PASSAGES_PER_BATCH].T,
                np.intp,
            )
            vectors = self._term_vectors.take(term_ids[0], axis=0)
            for ids_at_position in term_ids[1:]:
                vectors += self._term_vectors.take(ids_at_position, axis=0)
            yield batch_start, vectors / np.sqrt(
                self._squared_idf.take(term_ids).sum(axis=0)
            )[:, None]

    def search(
        self, words: Words, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int, float, int, int]]:
        """Yield candidates as (text index, query index, implied query word offset in the text, cosine, start, size).

        The start and size refer to the matching query passage.
        """
        passages = Passages.overlapping(words, term_ids)
        for batch_start, vectors in self._embed(passages):
            similarities = vectors @ self._probes
            batch_rows, query_rows = np.divmod(
                np.flatnonzero(similarities >= self._min_cosine), similarities.shape[1]
            )
            yield from zip(
                passages.owners[batch_start + batch_rows].tolist(),
                self._queries.owners[query_rows].tolist(),
                (
                    passages.starts[batch_start + batch_rows]
                    - self._queries.starts[query_rows]
                ).tolist(),
                np.minimum(similarities[batch_rows, query_rows], 1).tolist(),
                self._queries.starts[query_rows].tolist(),
                self._queries.sizes[query_rows].tolist(),
                strict=True,
            )


def _compute_idf(corpus: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF over all corpus passages. OOV words get the median IDF."""
    vocabulary_broadcast = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def count_passages_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        passage_counts = np.zeros(len(vocabulary_broadcast.value) + 2, np.int64)
        total_passages = 0
        for batch in slice_text_batches(batches):
            words = tokenize_normalized(batch["text"])
            passages = Passages.overlapping(
                words, lookup_term_ids(words, vocabulary_broadcast.value)
            )
            passage_counts += np.bincount(
                passages.terms.ravel(), minlength=len(passage_counts)
            )
            total_passages += len(passages.terms)
        passage_counts[_NOTHING] = total_passages
        yield pa.record_batch(
            {
                "term": np.flatnonzero(passage_counts),
                "passages": passage_counts[passage_counts > 0],
            }
        )

    partial_counts_df = corpus.select(normalize_text().alias("text")).mapInArrow(
        count_passages_per_term, "term bigint, passages bigint"
    )
    totals = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    passage_counts = np.zeros(len(vocabulary) + 2)
    passage_counts[totals["term"].to_numpy()] = totals["passages"].to_numpy()
    idf = 1 + np.log((1 + passage_counts[_NOTHING]) / (1 + passage_counts))
    idf[_NOTHING], idf[_OTHER] = 0, np.median(idf[2:])
    return idf


def _build_training_rows(
    queries: pa.Array, vocabulary: pa.Array, corpus: DataFrame
) -> DataFrame:
    """Return the distinct query and corpus passages as packed term IDs, which are far more compact than vectors."""
    spark = corpus.sparkSession
    id_dtype = _get_id_dtype(len(vocabulary) + 2)
    vocabulary_broadcast = spark.sparkContext.broadcast(vocabulary)

    def pack_term_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = tokenize_normalized(batch["text"])
            term_ids = np.sort(
                Passages.even(
                    words, lookup_term_ids(words, vocabulary_broadcast.value)
                ).terms
            ).astype(id_dtype)
            offsets = np.arange(len(term_ids) + 1) * PASSAGE_WORDS * id_dtype.itemsize
            yield pa.record_batch(
                {"terms": split_byte_buffer(term_ids.tobytes(), offsets)}
            )

    def extract_passages(texts_df: DataFrame, is_query: bool) -> DataFrame:
        packed_df = texts_df.select(normalize_text().alias("text")).mapInArrow(
            pack_term_ids, "terms binary"
        )
        return packed_df.withColumn("is_query", F.lit(is_query))

    queries_df = spark.createDataFrame(pa.table({"text": queries}), "text string")
    # Deduplicate so that repeated passages do not dominate the singular vectors.
    return (
        extract_passages(queries_df, True)
        .unionByName(extract_passages(corpus, False))
        .distinct()
    )


def _build_tfidf_vectors(
    idf: np.ndarray, corpus_scale: float, rows: pa.RecordBatch
) -> SparseRows:
    """Convert packed passages to TF-IDF vectors with L2 norm 1 for queries and ``corpus_scale`` for documents."""
    term_ids = (
        get_byte_buffer(rows["terms"])
        .view(_get_id_dtype(len(idf)))
        .reshape(-1, PASSAGE_WORDS)
    )
    target_norms = np.where(
        rows["is_query"].to_numpy(zero_copy_only=False), 1, corpus_scale
    )
    weights = idf[term_ids]
    in_vocabulary = term_ids > _OTHER
    weights *= (target_norms / np.linalg.norm(weights, axis=1))[:, None]
    return in_vocabulary.sum(axis=1), term_ids[in_vocabulary], weights[in_vocabulary]


def _get_id_dtype(n_ids: int) -> np.dtype:
    return np.min_scalar_type(n_ids - 1)
