import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollhouse.llm import jobs
from pollhouse.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, split_words
from tests.support import assert_same_rows, collect_sorted_tuples

END_TOKEN = ""


def tokens(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def extract_trigrams(text):
    padded = [END_TOKEN, END_TOKEN, *tokens(text)]
    return list(zip(padded, padded[1:], padded[2:], strict=False))


def count_ngrams(texts):
    """Count n-grams and their contexts. A context is keyed as an n-gram ending in None."""
    ngrams = [
        ngram[offset:]
        for text in texts
        for ngram in extract_trigrams(text)
        for offset in range(3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def compute_bucket_and_estimates(ngram, get_count, vocab_size):
    context_counts = [get_count((*ngram[offset:-1], None)) for offset in (2, 1, 0)]
    estimates = [
        get_count(ngram[offset:]) / max(count, 1)
        for offset, count in zip((2, 1, 0), context_counts, strict=True)
    ]
    max_order = sum(count > 0 for count in context_counts)
    return 64 * max_order + (
        context_counts[max_order - 1].bit_length() if max_order > 1 else 0
    ), [1 / (vocab_size + 1), *estimates]


def test_job_computes_baseline_and_outperforms_it_on_held_out_texts(spark, corpus):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        token
        for doc_id, text in corpus.rows
        if not is_held_out(doc_id)
        for token in tokens(text)
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens(text)),
            "n_known": sum(token in counts for token in tokens(text)),
            "train_tokens": total,
            "base_score": sum(
                log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens(text)
            ),
        }
        for doc_id, text in corpus.rows
    ]
    scores_df = jobs.language_model_scores(spark, corpus.folder)
    assert_same_rows(scores_df.drop("score", "perplexity"), expected)
    assert (
        not corpus.rows
        or scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_scores_and_weights_match_brute_force_across_blocks(spark):
    rng = random.Random(5)
    phrases = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 4)))
        for _ in range(400)
    ]
    texts = [
        " ".join(rng.choices(phrases, k=rng.randint(1, 20))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    scored = score_documents(
        documents(spark, enumerate(texts)), F.expr("doc_id % 5 = 0"), block_bytes=2000
    )

    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 5]
    counts = count_ngrams(train_texts)
    vocab_size = len({token for text in train_texts for token in tokens(text)})

    def compute_probability(ngram):
        bucket, estimates = compute_bucket_and_estimates(
            ngram, counts.__getitem__, vocab_size
        )
        return scored.weights[bucket] @ estimates

    expected = [
        sum(log10(compute_probability(ngram)) for ngram in extract_trigrams(text))
        for text in texts
    ]
    assert [
        score for _, score in collect_sorted_tuples(scored.documents, "doc_id", "score")
    ] == pytest.approx(expected)
    vocabulary = {token for text in train_texts for token in tokens(text)} | {"unknown"}
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "w1"),
        ("w1", "w1"),
        ("unknown", "w1"),
        ("w1", "unknown"),
    ]:
        assert sum(
            compute_probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)

    events = []
    for text in train_texts:
        leave_one_out_counts = counts - count_ngrams([text])
        events += [
            compute_bucket_and_estimates(
                ngram, leave_one_out_counts.__getitem__, vocab_size
            )
            for ngram in extract_trigrams(text)
        ]
    buckets, estimates = map(np.array, zip(*events, strict=True))
    em_weights = np.full(scored.weights.shape, 0.25)
    for _ in range(300):
        weighted_estimates = em_weights[buckets] * estimates
        em_weights = np.full(em_weights.shape, 1e-12)
        np.add.at(
            em_weights,
            buckets,
            weighted_estimates / weighted_estimates.sum(axis=1, keepdims=True),
        )
        em_weights /= em_weights.sum(axis=1, keepdims=True)
    learned_loglik, optimal_loglik, uniform_loglik = (
        np.log((weights[buckets] * estimates).sum(axis=1)).mean()
        for weights in (scored.weights, em_weights, em_weights * 0 + 0.25)
    )
    assert optimal_loglik - learned_loglik < 0.1 * (optimal_loglik - uniform_loglik)


def test_scores_are_zero_without_training_rows(spark):
    scored = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(None).cast("boolean"), order=2
    )
    assert collect_sorted_tuples(scored.documents) == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, True, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
