"""Deduplicate runs of consecutive lines, both across and within documents."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.llm.batches import with_computed_columns
from pollhouse.llm.suffix_array import find_repeated_substrings, build_suffix_array
from pollhouse.operators.joins import lookup
from pollhouse.session import materialize, scratch_tables


def delete_repeated_runs(documents: DataFrame) -> DataFrame:
    """Remove duplicate runs of whole lines from ``text``, keeping the first occurrence.

    Lines are split on ``\\n`` and compared exactly. Occurrences are ordered by ``doc_id``, then by line
    number. Blank lines are removed only as part of a run that contains a non-blank line.
    Adds or replaces ``n_lines`` and ``n_deleted_lines``; other columns pass through.

    Every row is returned, with empty text if all its lines were removed. Null text stays null and has
    zero lines. Null IDs sort first, and different texts sharing an ID are ordered deterministically.
    Rows with the same ID and text are treated as one document and all get the same result.
    """
    runs_df = find_repeated_runs(documents)
    keyed_df = documents.select(F.struct("*").alias("row"), "doc_id", _text_hash())
    join_condition = keyed_df["doc_id"].eqNullSafe(runs_df["doc_id"]) & (
        keyed_df["text_hash"] == runs_df["text_hash"]
    )
    joined_df = keyed_df.join(
        runs_df.hint("shuffle_hash"), join_condition, "left"
    ).select("row", "runs")

    def deduplicate_batch(texts: pa.Array, runs: pa.Array) -> dict[str, pa.Array]:
        results = [
            _delete_line_runs(*row)
            for row in zip(texts.to_pylist(), runs.to_pylist(), strict=True)
        ]
        cleaned_texts, line_counts, deleted_counts = zip(*results, strict=True)
        return {
            "text": pa.array(cleaned_texts, pa.binary()),
            "n_lines": pa.array(line_counts),
            "n_deleted_lines": pa.array(deleted_counts),
        }

    schema = "text binary, n_lines bigint, n_deleted_lines bigint"
    cleaned_df = with_computed_columns(
        joined_df,
        schema,
        lambda: deduplicate_batch,
        F.col("row.text").cast("binary"),
        F.col("runs"),
    )
    count_columns = ["n_lines", "n_deleted_lines"]
    columns = [
        (
            F.col("text").cast("string")
            if name.lower() == "text"
            else F.col("row")[name]
        ).alias(name)
        for name in documents.columns
        if name.lower() not in count_columns
    ]
    return cleaned_df.select(*columns, *count_columns)


def find_repeated_runs(documents: DataFrame) -> DataFrame:
    """Return the maximal ``runs`` of lines that also occur earlier, for each affected ``doc_id`` and ``text_hash``.

    Each run is a zero-based line range from ``start`` to ``stop`` (exclusive).
    """
    with scratch_tables(documents.sparkSession, "line-runs") as materializer:
        lines_df = materializer(_hash_lines(documents))
        duplicates_df = find_repeated_substrings(
            build_suffix_array(
                materializer(_build_repeated_line_sequences(lines_df)), materializer
            ),
            materializer,
        )
        # Among runs that end at the same line, keep the longest, since it contains the others.
        maximal_runs_df = (
            duplicates_df.join(lines_df, "position")
            .groupBy("doc_id", "text_hash", F.expr("int(line + length) AS stop"))
            .agg(F.min("line").alias("start"))
        )
        runs_df = maximal_runs_df.groupBy("doc_id", "text_hash").agg(
            F.expr("collect_list(struct(start, stop)) AS runs")
        )
        return materialize(runs_df, "line-runs")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each line's 128-bit ``digest`` and a globally ordered ``position``, consecutive within a document."""
    digests = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(F.xxhash64(line), F.xxhash64(F.lit(1), line)),
    )
    return (
        documents.filter("text IS NOT NULL")
        .select("doc_id", _text_hash(), digests.alias("digests"))
        .distinct()
        .orderBy("doc_id", "text_hash")
        # With plain posexplode, Spark would infer a non-empty filter and compute every digest two more times.
        .selectExpr(
            "doc_id", "text_hash", "posexplode_outer(digests) AS (line, digest)"
        )
        .withColumn("position", F.monotonically_increasing_id())
    )


def _build_repeated_line_sequences(lines_df: DataFrame) -> DataFrame:
    """Encode the corpus as sequences of line IDs. Unique lines cannot be part of a repeat, so they act as boundaries."""
    line_ids_df = lines_df.groupBy("digest").agg(
        F.min("position").alias("symbol"), F.count("*").alias("copies")
    )
    repeated_df = lookup(
        lines_df, line_ids_df.filter("copies > 1"), ["digest"]
    ).withColumn("document", F.expr("position - line"))
    sequence_key = F.col("position") - F.row_number().over(
        Window.partitionBy("document").orderBy("position")
    )
    sequence_window = Window.partitionBy("document", "skipped")
    return repeated_df.withColumn("skipped", sequence_key).select(
        "position",
        "symbol",
        F.min("position").over(sequence_window).alias("start"),
        (F.max("position").over(sequence_window) + 1).alias("stop"),
    )


def _delete_line_runs(
    text: bytes | None, runs: list[dict] | None
) -> tuple[bytes | None, int, int]:
    """Remove runs that are not entirely blank and return (cleaned text, original line count, deleted line count)."""
    if text is None or not runs:
        return text, 0 if text is None else text.count(b"\n") + 1, 0
    lines = text.split(b"\n")
    nonblank_prefix_sums = [0, *accumulate(bool(line.strip()) for line in lines)]
    retained_lines, cursor = [], 0
    for start, stop in sorted((run["start"], run["stop"]) for run in runs):
        if nonblank_prefix_sums[stop] > nonblank_prefix_sums[start]:
            retained_lines += lines[cursor:start]
            cursor = stop
    retained_lines += lines[cursor:]
    return b"\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)
