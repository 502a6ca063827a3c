import random
from collections import Counter

import pytest

from pollhouse.llm import jobs
from pollhouse.llm.repetition import NGRAM_LIMITS, assess_repetition
from tests.llm.corpus import documents, generate_text, split_words
from tests.support import assert_same_rows, collect_sorted_tuples


def extract_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def compute_ngram_coverage(words, n):
    seen, covered = set(), set()
    for start, ngram in enumerate(extract_ngrams(words, n)):
        if ngram in seen:
            covered.update(range(start, start + n))
        seen.add(ngram)
    return sum(len(words[i]) for i in covered) / max(1, len("".join(words)))


def compute_repetition_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(extract_ngrams(words, 5))
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(extract_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    } | {f"coverage_{n}": compute_ngram_coverage(words, n) for n in (3, 5, 10)}


def test_job_matches_brute_force(spark, corpus):
    result_df = jobs.repetition_quality(spark, corpus.folder)
    assert_same_rows(
        result_df.drop("kept", "failed_rule", "line_coverage"),
        [compute_repetition_metrics(*row) for row in corpus.rows],
    )
    assert result_df.filter(
        "base_failed AND kept OR kept != isnull(failed_rule)"
    ).isEmpty()


def test_overlapping_repeats_are_counted_once_for_each_ngram_size(spark):
    rng = random.Random(6)
    texts = [
        " ".join(rng.choices(["a", "bb", "ééé"], [6, 2, 1], k=rng.randint(0, 60)))
        for _ in range(200)
    ]
    for text, coverage in collect_sorted_tuples(
        assess_repetition(documents(spark, enumerate(set(texts)))),
        "text",
        "ngram_coverage",
    ):
        assert coverage == pytest.approx(
            {n: compute_ngram_coverage(split_words(text), n) for n in NGRAM_LIMITS}
        )


def test_reports_failed_rule_for_rejected_documents(spark):
    rng = random.Random(7)
    expected = {
        generate_text(rng, 300): None,
        generate_text(rng, 9): "too_few_words",
        f"{generate_text(rng, 20)} " * 2: "repeated_words",
        "\n".join(
            f"Subscribe-to-our-newsletter\nitem{i}" for i in range(10)
        ): "repeated_lines",
        " ".join(f"buy cheap watches {i}" for i in range(10)): "repeated_3_grams",
    }
    df = documents(spark, enumerate(expected)).selectExpr(
        "*", "'x' AS kept", "1 AS `other.column`"
    )
    result_df = assess_repetition(df)
    assert dict(collect_sorted_tuples(result_df, "text", "failed_rule")) == expected
    assert result_df.columns.count("kept") == 1 and "other.column" in result_df.columns
