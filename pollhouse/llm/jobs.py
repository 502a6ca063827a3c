"""Named jobs that run each operator with production settings on the full tables in a data directory.

Jobs return compact per-row metrics and digests. Call the operators directly for texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.sql import literals
from pollhouse.llm import bpe
from pollhouse.llm.decontamination import find_leaks
from pollhouse.llm.language_model import score_documents
from pollhouse.llm.line_dedup import delete_repeated_runs
from pollhouse.llm.repetition import assess_repetition
from pollhouse.llm.secret_scan import NOVEL, find_common_identifiers, find_secrets
from pollhouse.llm.simhash import group_near_duplicates
from pollhouse.llm.token_files import TokenStore, with_packed_ids
from pollhouse.llm.token_ids import get_tokenizer_path
from pollhouse.llm.url_filter import (
    classify_urls,
    match_listed_rules,
    mine_rules,
    with_host_and_path,
)
from pollhouse.operators.joins import lookup
from pollhouse.session import new_scratch_path
from pollhouse.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return bpe.encode_and_decode(
        _read_document_texts(spark, data_dir), vocabulary
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, length and checksum."""
    store = TokenStore(spark, output_dir or new_scratch_path(spark, "token-files"))
    documents = read_table(spark, data_dir, "documents")
    metadata = [name for name in ("lang", "source") if name in documents.columns]
    store.write(
        documents,
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
        by_word=True,
        metadata=metadata,
    )
    checksums = with_packed_ids(store.tokens()).selectExpr(
        "row_id", "n_tokens", "crc32(packed_ids) AS ids_crc32"
    )
    return (
        store.index()
        .join(checksums, "row_id")
        .select("doc_id", "start", "n_tokens", "ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages matching ``URL_RULES`` provide training labels for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.sql(
        f"VALUES {', '.join(f'({literals(rule)})' for rule in URL_RULES)} AS rules(host, path, verdict)"
    )
    parsed_pages = with_host_and_path(pages)
    labeled = lookup(
        parsed_pages, match_listed_rules(parsed_pages, rules), ["host", "path"]
    )
    return classify_urls(
        pages,
        rules,
        mine_rules(labeled.selectExpr("url", "verdict = 'block' AS blocked")),
    ).drop("url")


def line_run_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later copies of duplicate line runs, and report the number of lines removed per document."""
    return delete_repeated_runs(_read_document_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    return score_documents(
        _read_document_texts(spark, data_dir),
        held_out=F.expr("crc32(string(doc_id)) % 7 = 2"),
    ).documents


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return assess_repetition(_read_document_texts(spark, data_dir)).selectExpr(
        "* EXCEPT (text, ngram_coverage)",
        *(f"ngram_coverage[{length}] AS coverage_{length}" for length in (3, 5, 10)),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return group_near_duplicates(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans(kind: str) -> str:
        return (
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    documents = _read_document_texts(spark, data_dir)
    pattern_spans = f"filter(secrets, span -> span.kind != '{NOVEL}')"
    return find_secrets(documents, find_common_identifiers(documents)).selectExpr(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        count_spans(NOVEL),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and best match."""
    documents = _read_document_texts(spark, data_dir)
    leaks_per_document = (
        find_leaks(documents, read_table(spark, data_dir, "benchmark"))
        .distinct()
        .groupBy(F.col("doc_id").alias("leaked_id"))
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("max(struct(lcs_share, answer_found, item_id, cosine)) AS best"),
        )
    )
    return documents.join(
        leaks_per_document, F.expr("doc_id <=> leaked_id"), "left"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "best.*",
    )
