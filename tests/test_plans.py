"""Tests for physical plan properties that results on small datasets do not reveal."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pollhouse.errors import ConfigurationError
from pollhouse.feeds.loading import read_feed
from pollhouse.feeds.members import MEMBERS
from pollhouse.operators import matching
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import (
    collapse_consecutive_states,
    top_n_per_key,
    with_neighbours,
    with_position,
)
from pollhouse.plans import operations, reporting
from pollhouse.reports import crews, factions
from pollhouse.session import CHECKPOINT_SETTING, new_scratch_path
from pollhouse.sources.tables import read_table
from tests.support import collect_dicts

REPORT_SORT_COLUMNS = {
    reporting.report_crime_earnings: "payout_date crime_id crime_name",
    reporting.report_crimes_with_names: "crime_id position",
    reporting.report_required_items: "difficulty name position",
    reporting.report_crime_overview: "difficulty name",
    reporting.report_member_activity: (
        "-recommended_difficulty is_in_oc crimes_7d crimes_30d -level -days_in_faction position -days_inactive name"
    ),
}


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def large_cluster(spark):
    """Simulate large inputs by disabling auto-broadcast and partition coalescing and lowering skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    return session


@pytest.mark.parametrize(
    "report", REPORT_SORT_COLUMNS, ids=lambda report: report.__name__
)
def test_reports_are_sorted_within_each_faction(spark, odd_tables, report):
    rows = expected = collect_dicts(report(spark, odd_tables.folder))
    for sort_key in reversed(["faction_id", *REPORT_SORT_COLUMNS[report].split()]):
        column = sort_key.lstrip("-")
        expected = sorted(
            expected,
            key=lambda row, name=column: (row[name] is not None, row[name]),
            reverse=sort_key != column,
        )
    assert rows == expected


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_tables, plan_of):
    earnings_plan = plan_of(
        reporting.report_crime_earnings(spark, sample_tables.folder)
    )
    assert (
        "EqualTo(status,Successful)" in earnings_plan and "slots_" not in earnings_plan
    )
    assert "payload" not in plan_of(
        operations.api_key_usage(spark, sample_tables.folder)
    )


def test_feed_pushes_down_filters_and_parses_json_once(spark, sample_tables, plan_of):
    responses_df = read_table(spark, sample_tables.folder, "api_responses").filter(
        MEMBERS.condition
    )
    plan = plan_of(
        read_feed(MEMBERS, responses_df).filter("reason IS NULL AND failure IS NULL")
    )
    assert "StringEndsWith(endpoint,_members)" in plan
    assert plan.count("parseJson(concat([,") == 1
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Python" not in plan


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_spark, "anything")


def test_crime_overview_plan_has_no_join(spark, sample_tables, plan_of):
    assert "Join" not in plan_of(
        reporting.report_crime_overview(spark, sample_tables.folder)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(top_n_per_key(df, ["key"], ["id"], 5))
    )


def test_lookup_uses_skew_join_between_two_aggregations(large_cluster, plan_of):
    df = large_cluster.range(200_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 1) AS key", "id"
    )
    max_ids_df = df.groupBy("key").agg(F.max("id").alias("last"))
    spread_df = (
        lookup(df, max_ids_df, ["key"])
        .groupBy("key")
        .agg(F.expr("sum(last - id) AS spread"))
        .filter("spread > 0")
    )
    assert len(spread_df.collect()) == 1
    assert "skew=true" in plan_of(spread_df)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_neighbours(
            df,
            ["key"],
            ["id"],
            "id DIV 500",
            lambda window: {"x": F.lag("id").over(window)},
        ),
        lambda df: with_position(df, ["key"], ["id"], "id DIV 500", "x"),
        lambda df: collapse_consecutive_states(
            df, ["key"], "id", "id DIV 500", ["state"]
        ).withColumnRenamed("length", "x"),
    ],
    ids=["neighbours", "position", "series"],
)
def test_hot_key_is_distributed_across_all_partitions(large_cluster, operator):
    result_df = operator(
        large_cluster.range(100_000).selectExpr(
            "id DIV 1000000 AS key", "id", "id DIV 2 AS state"
        )
    )
    sizes = [
        size
        for _, size in result_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("x") > 0))
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 4


@pytest.fixture
def largest_shares(monkeypatch):
    """Record the fraction of output rows in the largest partition for each window operator call."""
    fractions = []

    def track_skew(operator):
        def wrapper(df, *args, **kwargs):
            result_df = operator(df, *args, **kwargs)
            stats = (
                result_df.groupBy(F.spark_partition_id())
                .agg(F.count("*"), F.max(result_df.columns[-1]))
                .collect()
            )
            fractions.append(
                max(size for _, size, _ in stats) / sum(size for _, size, _ in stats)
            )
            return result_df

        return wrapper

    monkeypatch.setattr(factions, "with_neighbours", track_skew(with_neighbours))
    for module in (crews, matching):
        monkeypatch.setattr(module, "with_position", track_skew(with_position))
    return fractions


def test_balance_anomaly_detection_avoids_skew_for_frequently_polled_faction(
    large_cluster, largest_shares
):
    polls_df = large_cluster.range(20_000).selectExpr(
        "id DIV 99999 AS faction_id",
        "TIMESTAMP_NTZ'2025-01-01' + id * INTERVAL '10' MINUTE AS server_timestamp",
        "if(id % 1000 = 999, 500, 100) AS money",
    )
    assert factions.detect_balance_anomalies(polls_df).count() == 20
    assert len(largest_shares) == 1 and max(largest_shares) < 1 / 3


def test_slot_assignment_avoids_skew_for_faction_with_dense_ids(
    large_cluster, largest_shares
):
    ids_df = large_cluster.range(10**9, 10**9 + 8000).selectExpr(
        "id DIV 99999999999 AS faction_id", "id"
    )
    crimes_df = ids_df.selectExpr(
        "*",
        "if(id % 2 = 0, 'Recruiting', 'Successful') AS status",
        "if(id % 2 = 0, NULL, id) AS slots_user_id",
        "'Lookout' AS slots_position",
        "5L AS difficulty",
        "90L AS slots_crime_pass_rate",
    )
    assignments_df = crews.assign_open_slots(
        crimes_df, ids_df.withColumn("is_in_oc", F.lit(False))
    )
    assert assignments_df.filter("member_id = crime_id + 1").count() == 4000
    assert len(largest_shares) == 2 and max(largest_shares) < 1 / 3
