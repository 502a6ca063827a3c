"""Tests for deduplication on inputs large enough that it avoids a full shuffle."""

import pytest
from pyspark.sql import functions as F

from pollhouse.feeds.loading import read_feed
from pollhouse.feeds.members import MEMBERS
from pollhouse.operators.copies import DEFAULT_NUM_BUCKETS, deduplicate
from pollhouse.plans.registry import JOBS
from pollhouse.session import run_concurrently
from pollhouse.sources.tables import read_table
from tests.models import responses
from tests.support import assert_same_rows, create_df

READER_JOBS = (
    "load_crimes",
    "load_members",
    "merge_pages",
    "payload_shape_drift",
    "stream_append_currency",
)


@pytest.fixture
def fine_splits(spark):
    """Return a session that splits even small table scans across all cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


@pytest.mark.parametrize("buckets", [1, 7, DEFAULT_NUM_BUCKETS])
def test_keeps_one_row_per_key_for_any_bucket_count(fine_splits, buckets):
    rows = [(f"text {i}", i, None if i % 2 else "a") for i in range(40)] + [
        ("none", None, None)
    ]
    input_df = create_df(
        fine_splits, "text string, id int, part string", rows + rows[::5] * 2
    )
    deduplicated_df = deduplicate(input_df, ["id", "part"], buckets)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(map(tuple, deduplicated_df.collect())) == sorted(rows)


def test_unique_rows_stay_in_their_partitions(fine_splits):
    input_df = fine_splits.range(0, 1010, numPartitions=4).selectExpr(
        "id % 1000 AS key", "id"
    )
    input_partitions = dict(input_df.select("id", F.spark_partition_id()).collect())
    output_rows = (
        deduplicate(input_df, ["key"])
        .select("key", "id", F.spark_partition_id())
        .collect()
    )
    assert sorted(
        key
        for key, row_id, partition_id in output_rows
        if partition_id != input_partitions[row_id]
    ) == list(range(10))


def test_feed_pushes_filter_to_every_scan_and_parses_json_once(
    fine_splits, sample_tables, capsys
):
    responses_df = read_table(
        fine_splits, sample_tables.folder, "api_responses"
    ).filter(MEMBERS.condition)
    read_feed(MEMBERS, responses_df).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("StringEndsWith(endpoint,_members)") == plan.count(
        "PushedFilters"
    )
    assert plan.count("payload:string") == 2
    assert plan.count("parseJson(concat([,") == 1


def test_jobs_match_reference_models(fine_splits, odd_tables):
    results = run_concurrently(
        fine_splits,
        lambda name: JOBS[name](fine_splits, odd_tables.folder).toArrow(),
        READER_JOBS,
    )
    for name, result in zip(READER_JOBS, results, strict=True):
        assert_same_rows(result, responses.MODELS[name](odd_tables.tables))
