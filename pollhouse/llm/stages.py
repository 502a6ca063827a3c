"""Pipeline stages that turn raw documents into tokenized training data.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve their input columns, regardless of name, and empty input produces empty output. Nulls
affect the result only in ``doc_id`` and ``text``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.sql import identifier
from pollhouse.llm import bpe
from pollhouse.llm.decontamination import drop_contaminated
from pollhouse.llm.jobs import BYTE_VOCABULARY
from pollhouse.llm.line_dedup import delete_repeated_runs
from pollhouse.llm.repetition import assess_repetition
from pollhouse.llm.simhash import drop_near_duplicates
from pollhouse.llm.token_ids import get_tokenizer_path
from pollhouse.session import materialize, scratch_tables
from pollhouse.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text.

    Rows are evaluated independently, so duplicate rows and null ids have no effect on the filter.
    """
    return (
        assess_repetition(docs.select(F.struct("*").alias("row"), "text"))
        .filter("kept")
        .select("row.*")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines, keeping the first occurrence, and update ``n_chars``.

    Documents that become blank are dropped; texts that were already null or blank are unchanged.
    Duplicate rows count as one document, and null ids sort first.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    deduped = delete_repeated_runs(
        docs.select(
            "doc_id", "text", F.struct(*map(identifier, other_cols)).alias("row")
        )
    )
    is_modified = F.col("n_deleted_lines") > 0
    columns = {
        name: F.col("text") if name == "text" else F.col("row")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    filtered = deduped.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of SimHash near-duplicates.

    Null and blank texts form one group. Identical rows are deduplicated, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``.

    Null and blank texts are kept. Rows with the same id, including null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with its byte-level BPE ``ids``, ``n_tokens`` and a ``round_trips`` flag.

    ``round_trips`` is true if the ids decode to the original text. All rows are preserved, and null
    text produces no tokens. Existing columns with these three names are overwritten.
    """
    encoded = bpe.encode(
        docs, bpe.Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY)), verify=True
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint")).drop("text")


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``data_dir``, materializing each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    *upstream_stages, (final_name, final_stage) = stages
    with scratch_tables(spark, "corpus") as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir), final_name)
