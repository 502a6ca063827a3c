"""The training-data pipeline: filter, deduplicate, decontaminate and tokenize a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollhouse.llm import stages

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("line_dedup", stages.deduplicate_lines),
    ("simhash_near_dedup", stages.keep_one_of_each_group),
    ("decontamination", stages.decontaminate),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token ids of the documents in ``sf_dir`` that pass all stages."""
    return stages.run_stages(spark, sf_dir, STAGES)
