import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pollhouse.llm import jobs
from pollhouse.llm.decontamination import (
    compute_lcs_length,
    drop_contaminated,
    find_leaks,
)
from pollhouse.llm.latent_index import (
    PASSAGE_WORDS,
    RetrievalConfig,
    fit_index,
    tokenize_normalized,
    lookup_term_ids,
)
from pollhouse.llm.line_dedup import delete_repeated_runs
from pollhouse.llm.svd import right_singular_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"


def plain(text):
    return f" {' '.join(re.findall(r'\w+', text.lower()))} "


def test_job_flags_only_documents_containing_a_benchmark_item(spark):
    items = [plain(text) for (text,) in read_sample_rows("benchmark", "text")]
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in plain(text) for item in items)) for doc_id, text in rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_tuples(
            jobs.benchmark_leaks(spark, get_sample_dir()), "doc_id", "contaminated"
        )
        == expected
    )


def test_edge_case_documents_are_not_flagged(spark, corpus):
    assert collect_sorted_tuples(
        jobs.benchmark_leaks(spark, corpus.folder), "contaminated"
    ) == [(False,)] * len(corpus.rows)


def test_detects_paraphrases_when_benchmark_size_far_exceeds_svd_rank(spark):
    rng = random.Random(11)
    items = [generate_text(rng, rng.randint(12, 90)) for _ in range(600)]

    def paraphrase(item):
        words = item.split()
        for i in rng.sample(range(len(words)), len(words) // 5):
            words[i] = generate_text(rng, rng.randint(0, 2))
        return ", ".join(words).upper()

    injected_items = (
        items[:200] + [paraphrase(item) for item in items[200:400]] + [""] * 200
    )
    texts = [
        f"{generate_text(rng, rng.randint(0, 200))} “{item}” {generate_text(rng, rng.randint(0, 200))}"
        for item in injected_items
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    matches = set(collect_sorted_tuples(leaks_df, "doc_id", "item_id"))
    assert {(i, i) for i in range(200)} <= matches <= {(i, i) for i in range(400)}
    assert len(matches) >= 200 + 0.95 * 200


def test_loose_paraphrase_requires_matching_answer_across_blocks(spark):
    question = [f"q{i}" for i in range(30)]
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question)
    )
    second_item = generate_text(random.Random(12), 40)
    items = [
        (1, " ".join(question), "Forty-two"),
        (None, second_item, None),
        (None, second_item, None),
        (2, None, "x"),
    ]
    texts = [
        f"{paraphrase} forty two",
        f"{paraphrase} forty three",
        " ".join(reversed(question)),
        second_item,
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = create_df(spark, f"{BENCHMARK_SCHEMA}, answer string", items)
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark_df, block_bytes=100
    )
    assert collect_sorted_tuples(
        leaks_df, "doc_id", "item_id", "lcs_share", "answer_found"
    ) == [(0, 1, 0.6, True), (3, None, 1.0, True)]


def test_detects_long_excerpts_of_benchmark_items(spark):
    rng = random.Random(16)
    items = [
        generate_text(rng, n_words).split() for n_words in (59, 200, 300, 192, 300)
    ]
    # Synthetic paraphrase: the first third of an item, with every sixth word replaced.
    paraphrase = [word if i % 6 else "other" for i, word in enumerate(items[3][:64])]
    excerpts = [
        items[0][:35],
        items[1][:120],
        items[2][143:156],
        paraphrase,
        items[4][143:155],
    ]
    texts = [
        f"{generate_text(rng, 70)} before {' '.join(excerpt)} after {generate_text(rng, 70)}"
        for excerpt in excerpts
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_short_items_require_exact_word_match(spark):
    rng = random.Random(17)
    # These questions are synthetic test data.
    items = ["Who founded Velmora?", "Name the three rivers of southern Quell."]
    snippets = [
        "WHO founded, Velmora",
        items[1],
        "who first founded Velmora",
        "name the three rivers of southern",
    ]
    texts = [
        *(
            f"{generate_text(rng, 90)} {snippet} {generate_text(rng, 90)}"
            for snippet in snippets
        ),
        "who founded",
        "Velmora",
    ]
    df = create_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(1)
    assert collect_sorted_tuples(
        find_leaks(df, create_df(spark, BENCHMARK_SCHEMA, enumerate(items))),
        "doc_id",
        "item_id",
    ) == [(0, 0), (1, 1)]


def test_drops_contaminated_documents_after_line_dedup(spark):
    rng = random.Random(18)
    items = [
        "\n".join(generate_text(rng, n_words) for n_words in line_lengths)
        for line_lengths in [(15, 30, 30, 3), (5, 20, 20, 5)]
    ]
    texts = [
        f"{generate_text(rng, 50)} {item} {generate_text(rng, 50)}"
        for item in [*items, *items, ""]
    ]
    deduplicated_df = delete_repeated_runs(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        deduplicated_df.filter("n_deleted_lines = 2"), "doc_id"
    ) == [(2,), (3,)]
    assert collect_sorted_tuples(
        drop_contaminated(
            deduplicated_df, create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
        ),
        "doc_id",
    ) == [(4,)]


def test_benchmark_without_words_drops_nothing(spark):
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, None), (2, " ... ")])
    assert collect_sorted_tuples(
        drop_contaminated(documents(spark, [(1, "a"), (None, "b")]), benchmark_df)
    ) == [(None, "b"), (1, "a")]


def compute_query_similarities(spark, terms, texts):
    """Return each term's cosine similarity to a query of the first term, using a rank-1 index fitted on ``texts``."""
    terms, config = pa.array(terms), RetrievalConfig(rank=1, min_cosine=-1)
    index = fit_index(terms[:1], terms, documents(spark, enumerate(texts)), config)
    words = tokenize_normalized(terms)
    return [
        cosine
        for _, _, _, cosine, _, _ in index.search(words, lookup_term_ids(words, terms))
    ]


def test_index_is_fitted_on_every_passage_of_a_document(spark):
    terms = ["asked", "first", "middle", "last", "absent"]
    prefixes = ["the start", "asked first", "asked middle", "asked last", "the end"]
    text = " ".join(prefix + " filler" * (PASSAGE_WORDS - 2) for prefix in prefixes)
    _, first, middle, last, absent = compute_query_similarities(spark, terms, [text])
    assert middle > 1e-3
    assert [first, last, absent] == pytest.approx([middle, middle, 0], abs=1e-7)


def test_index_is_fitted_on_every_document_of_a_large_corpus(spark):
    terms = ["asked", *(f"rare{i}" for i in range(10))]
    texts = ["filler"] * 20_000 + [f"asked {term}" for term in terms[1:]]
    _, *rare_similarities = compute_query_similarities(spark, terms, texts)
    assert min(rare_similarities) > 1e-3
    assert rare_similarities == pytest.approx([rare_similarities[0]] * 10)


def test_randomized_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(13)
    matrix = (rng.standard_normal((80, 4)) * [8, 6, 4, 2]) @ rng.standard_normal(
        (4, 300)
    )
    matrix += 0.01 * rng.standard_normal(matrix.shape)
    matrix_df = create_df(
        spark,
        "columns array<int>, `values` array<double>",
        [(range(300), row) for row in matrix.tolist()],
    )
    vectors = right_singular_vectors(matrix_df.repartition(3), width=300, rank=4)
    assert np.abs(np.linalg.svd(matrix).Vh[:4] @ vectors) == pytest.approx(
        np.eye(4), abs=1e-3
    )


def test_lcs_length_matches_dynamic_programming():
    rng = random.Random(14)
    for _ in range(200):
        first, second = (rng.choices(range(4), k=rng.randint(0, 80)) for _ in range(2))
        row = [0] * (len(second) + 1)
        for a in first:
            prev_row, row = row, [0]
            for i, b in enumerate(second):
                row.append(prev_row[i] + 1 if a == b else max(row[-1], prev_row[i + 1]))
        assert compute_lcs_length(first, second) == row[-1]
