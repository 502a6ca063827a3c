import random

import corpus_pipeline
from pollhouse.llm import bpe, jobs
from pollhouse.llm.token_ids import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import create_df, collect_sorted_tuples


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    clean_text, long_text, unique_text, footer, benchmark_item = (
        generate_text(rng, n_words) for n_words in (60, 4000, 40, 12, 25)
    )
    texts = [
        f"{clean_text}\n{footer}",
        long_text,
        f"{unique_text}\n{footer}",
        f"{clean_text}\n{footer}",
        f"{long_text} more",
        f"{generate_text(rng, 10)} " * 5,
        f"{generate_text(rng, 50)} {benchmark_item} {generate_text(rng, 50)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, text and len(text), None, "x")
        for doc_id, text in enumerate(texts)
        if text != ""
    ]
    schema = "doc_id bigint, text string, n_chars bigint, kept string, n_lines string"
    create_df(spark, schema, [*rows, rows[0], (99, "", 0, None, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(
        spark, "item_id bigint, text string", [(1, benchmark_item)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_chars",
        "kept",
        "n_lines",
        "ids",
        "round_trips",
        "n_tokens",
    ]
    decoded_df = bpe.decode(
        result_df, bpe.Vocabulary.from_file(get_tokenizer_path(jobs.BYTE_VOCABULARY))
    )
    retained_docs = enumerate([texts[0], long_text, unique_text])
    expected = [
        (doc_id, text.encode(), len(text), None, "x", True)
        for doc_id, text in retained_docs
    ]
    assert (
        collect_sorted_tuples(
            decoded_df, "doc_id", "decoded", "n_chars", "kept", "n_lines", "round_trips"
        )
        == expected
    )


def test_empty_input_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus.folder).isEmpty()
