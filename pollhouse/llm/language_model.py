"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform estimate with the maximum-likelihood estimates of each order.
The weights depend on the context's *bucket*, defined by its longest suffix seen in training and the
binary exponent of that suffix's count. They are fitted by expectation-maximization on leave-one-out
counts: each training document is subtracted from the totals in turn and predicted from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.errors import ConfigurationError
from pollhouse.llm.ngram_counts import (
    BLOCK_BYTES,
    TokenBlock,
    CountedCorpus,
    count_ngrams,
)
from pollhouse.session import materialize, scratch_tables, session_settings

MAX_ORDER = 4

_MAGNITUDES = 64
# Held-out estimates are quantized to powers of sqrt(2), which fits in seven bits. Step 0 represents zero.
_STEP_BITS = 7
_TOLERANCE = 1e-4

_SPARK_CONF = {
    # Delete each order's shuffle files as soon as its result is materialized to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use small batches because each row holds a block of several megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class ScoringResult:
    """Per-document scores and the fitted interpolation ``weights`` (one row per bucket, uniform weight first)."""

    documents: DataFrame
    weights: np.ndarray


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> ScoringResult:
    """Fit counts and weights on the rows where ``held_out`` is false, then score the full ``text`` of every row.

    Tokens are ASCII-lowercased words plus one end token. The result has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under an add-one unigram model), ``score`` (log10 probability under the fitted model) and ``perplexity``.

    A null or empty text has only the end token. Duplicate rows are counted separately, and a null
    ``held_out`` is treated as true. With no training rows, every token maps to the unknown token and
    all scores are zero. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ConfigurationError(f"The order must be from 1 to {MAX_ORDER}")
    spark = documents.sparkSession
    with session_settings(spark, _SPARK_CONF), scratch_tables(
        spark, "ngram-counts"
    ) as store:
        corpus = count_ngrams(
            documents, held_out.eqNullSafe(False), order, store, block_bytes
        )
        weights = _fit_interpolation_weights(
            *_count_held_out_tokens(corpus), 1 / (corpus.n_types + 1), order
        )
        return ScoringResult(
            materialize(_compute_scores(corpus, weights), "lm-scores"), weights
        )


def _estimate_probabilities(
    block: TokenBlock, totals: list[np.ndarray], n_tokens: int, deleted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and per-order estimates. If ``deleted``, exclude its own document's counts."""
    is_doc_start = block.places == 0
    context_counts = (
        n_tokens - block.lengths[block.owners]
        if deleted
        else np.full(len(block.tokens), n_tokens)
    )
    buckets = np.zeros(len(block.tokens), np.int16)
    estimates = np.empty((len(totals), len(block.tokens)))
    for length, ngram_totals in enumerate(totals, 1):
        _, index = block.ngrams(length)
        counts = ngram_totals[index]
        if deleted:
            _, inverse, doc_counts = np.unique(
                block.owners << 32 | index, return_inverse=True, return_counts=True
            )
            counts -= doc_counts[inverse]
        if length == 1:
            n_documents = counts[np.roll(is_doc_start, -1)]
        magnitudes = np.frexp(context_counts)[1] if length > 1 else 0
        np.copyto(buckets, length * _MAGNITUDES + magnitudes, where=context_counts > 0)
        estimates[length - 1] = counts / np.maximum(context_counts, 1)
        # The n-gram ending at one token is the next token's context. All documents share the same start context.
        context_counts = np.roll(counts, 1)
        context_counts[is_doc_start] = n_documents
    return buckets, estimates


def _count_held_out_tokens(corpus: CountedCorpus) -> tuple[np.ndarray, np.ndarray]:
    """Build a histogram of training tokens, with one cell per combination of bucket and quantized estimates.

    Quantization bounds the number of cells regardless of corpus size, so they are safe to collect to the driver.
    """
    n_tokens = corpus.n_tokens

    def build_histogram(block: TokenBlock, totals: list[np.ndarray]) -> pa.Table:
        buckets, estimates = _estimate_probabilities(
            block, totals, n_tokens, deleted=True
        )
        is_training = block.training[block.owners]
        cells = buckets[is_training].astype(np.int64)
        for estimate in estimates:
            probs = estimate[is_training]
            steps = np.rint(
                1 - 2 * np.log2(probs, out=np.full(len(probs), 0.5), where=probs > 0)
            )
            cells = cells << _STEP_BITS | steps.astype(np.int64)
        return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "tokens"])

    cells = (
        corpus.map_blocks(build_histogram, "cell bigint, tokens bigint")
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
    )
    histogram = cells.toArrow().sort_by("cell")
    return histogram["cell"].to_numpy(), histogram["tokens"].to_numpy()


def _fit_interpolation_weights(
    cells: np.ndarray, token_counts: np.ndarray, uniform_prob: float, order: int
) -> np.ndarray:
    """Fit the weights by expectation-maximization, with a pseudocount of one for each estimate a bucket can use."""
    steps = cells[:, None] >> _STEP_BITS * np.arange(order)[::-1] & 2**_STEP_BITS - 1
    estimates = np.column_stack(
        [
            np.full(len(cells), uniform_prob),
            np.where(steps > 0, 2 ** ((1 - steps) / 2), 0),
        ]
    )
    buckets = cells >> _STEP_BITS * order
    order_mask = (
        np.arange(order + 1)
        <= np.arange((order + 1) * _MAGNITUDES)[:, None] // _MAGNITUDES
    )
    weights, max_delta = order_mask / order_mask.sum(axis=1, keepdims=True), 1
    while max_delta > _TOLERANCE:
        soft_counts = weights[buckets] * estimates
        soft_counts *= (token_counts / soft_counts.sum(axis=1))[:, None]
        expected = order_mask + np.column_stack(
            [np.bincount(buckets, col, len(weights)) for col in soft_counts.T]
        )
        new_weights = expected / expected.sum(axis=1, keepdims=True)
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
    return weights


def _compute_scores(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    n_tokens = corpus.n_tokens
    n_types = corpus.n_types

    def score_block(block: TokenBlock, totals: list[np.ndarray]) -> pa.Table:
        buckets, estimates = _estimate_probabilities(
            block, totals, n_tokens, deleted=False
        )
        probs = weights[:, 0][buckets] / (n_types + 1)
        for length, estimate in enumerate(estimates, 1):
            probs += weights[:, length][buckets] * estimate
        unigram_counts = np.rint(estimates[0] * n_tokens)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.training,
                "n_tokens": block.lengths,
                "n_known": np.bincount(
                    block.owners[unigram_counts > 0], minlength=len(block.lengths)
                ),
                "train_tokens": np.full(len(block.lengths), n_tokens),
                "base_score": np.bincount(
                    block.owners,
                    np.log10((unigram_counts + 1) / (n_tokens + n_types + 1)),
                ),
                "score": np.bincount(block.owners, np.log10(probs)),
            }
        )

    schema = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
        base_score double, score double"""
    return corpus.map_blocks(score_block, schema).withColumn(
        "perplexity", F.expr("power(10, -score / n_tokens)")
    )
