"""Tests that compare sketch estimates with exact results and evaluate ML models on held-out data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollhouse.plans import reporting
from pollhouse.reports import models
from pollhouse.sources.tables import read_table
from tests.models import collectors, values
from tests.result_columns import run_job
from tests.support import (
    assert_same_rows,
    timestamp_at_hour,
    collect_dicts,
    create_table_df,
    collect_sorted_tuples,
)

CRIMES_SQL = """
    SELECT faction_id, id AS crime_id,
           CASE WHEN bool_and(status = 'Successful') THEN 1 WHEN bool_and(status = 'Failure') THEN 0 END AS outcome,
           ifnull(avg(DISTINCT slots_crime_pass_rate), 0) AS pass_rate
    FROM crime_rows WHERE id != 0 GROUP BY ALL HAVING min(created_at) >= '2025-05-15' ORDER BY ALL
"""

MEMBERS_SQL = """
    SELECT m.faction_id, m.id AS member_id, max(level) AS level, max(days_in_faction) AS days_in_faction,
           count(DISTINCT c.id) AS successes
    FROM faction_members m
    LEFT JOIN crime_rows c ON c.faction_id = m.faction_id AND slots_user_id = m.id AND status = 'Successful'
    GROUP BY ALL
"""


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def compute_roc_auc(scores, labels):
    return (
        np.mean(np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1) / 2
    )


def test_column_cardinality_estimates_are_within_tolerance(spark, dataset):
    estimates = collect_dicts(
        run_job("approx_column_cardinality", spark, dataset.folder)
    )
    [non_null_counts] = dataset.sql("SELECT count(COLUMNS(*)) FROM crime_rows")
    [distinct_counts] = dataset.sql("SELECT count(DISTINCT COLUMNS(*)) FROM crime_rows")
    assert {
        row["column_name"]: row["non_null_count"] for row in estimates
    } == non_null_counts
    assert {
        row["column_name"]: row["distinct_estimate"] for row in estimates
    } == approx_count(distinct_counts)


def test_duration_quantiles_are_within_rank_tolerance(spark, dataset):
    events = [
        event | {"hour": event["logged_at"].replace(minute=0, second=0, microsecond=0)}
        for event in collectors.get_completion_logs(dataset.tables)
    ]
    durations_by_hour = {
        hour: sorted(collectors.get_finite_durations(group))
        for (hour,), group in values.group_by_key(events, "hour").items()
    }
    estimates = collect_sorted_tuples(
        run_job("approx_duration_quantiles", spark, dataset.folder)
    )
    assert [row[:2] for row in estimates] == sorted(
        (hour, len(durations))
        for hour, durations in durations_by_hour.items()
        if durations
    )
    for hour, run_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(durations_by_hour[hour], estimate) + 1,
                bisect_right(durations_by_hour[hour], estimate) + 1,
            )
            assert any(
                abs(rank - probability * run_count) <= 0.005 * run_count + 1
                for rank in ranks
            )


def test_active_member_estimates_are_within_tolerance(spark, dataset):
    rows = dataset.sql(
        """SELECT executed_at::DATE AS day, slots_user_id AS player FROM crime_rows
        WHERE status = 'Successful' AND day IS NOT NULL AND player IS NOT NULL"""
    )
    estimates = collect_sorted_tuples(
        run_job("approx_active_members", spark, dataset.folder)
    )
    assert [row[:2] for row in estimates] == sorted(
        (day, len(group)) for (day,), group in values.group_by_key(rows, "day").items()
    )
    for day, _, *estimated_counts in estimates:
        exact_counts = [
            len(
                {
                    row["player"]
                    for row in rows
                    if 0 <= (day - row["day"]).days < window_days
                }
            )
            for window_days in (1, 7, 30)
        ]
        assert estimated_counts == approx_count(exact_counts)


def test_success_model_scores_every_held_out_crime(spark, dataset):
    predictions_df = run_job("crime_success_model", spark, dataset.folder)
    assert_same_rows(
        predictions_df.drop("success_probability"),
        dataset.sql(f"SELECT * EXCLUDE (pass_rate) FROM ({CRIMES_SQL})"),
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_tuples(
            predictions_df, "success_probability"
        )
    )


def test_success_model_handles_invalid_rates_and_single_class_training_data(spark):
    pass_rates = [None, -(10**18), 0, 40, 90, 10**18]
    scoring_rows = [
        {"id": 1 + index, "slots_crime_pass_rate": rate}
        for index, rate in enumerate(pass_rates)
    ]
    training_rows = [
        {
            "id": 100 + rate,
            "created_at": timestamp_at_hour(-1000),
            "slots_crime_pass_rate": rate,
            "status": status,
        }
        for rate, status in [
            (10, "Failure"),
            (30, "Failure"),
            (70, "Successful"),
            (95, "Successful"),
        ]
    ]
    for training_set in (training_rows, training_rows[:2]):
        predictions_df = models.predict_success_probabilities(
            create_table_df(spark, "crime_rows", training_set + scoring_rows)
        )
        probabilities = [
            probability
            for _, probability in collect_sorted_tuples(
                predictions_df, "crime_id", "success_probability"
            )
        ]
        assert probabilities == sorted(probabilities)
        assert 0 <= probabilities[0] < 0.5 < probabilities[-1] <= 1


def test_success_model_auc_and_calibration_on_held_out_crimes(spark, sample_tables):
    predictions = np.array(
        collect_sorted_tuples(
            reporting.crime_success_model(spark, sample_tables.folder)
        ),
        dtype=float,
    )
    pass_rates = np.array(
        [crime["pass_rate"] for crime in sample_tables.sql(CRIMES_SQL)]
    )
    labels = predictions[:, 2]
    probabilities = predictions[:, 3]
    has_label = ~np.isnan(labels)
    assert has_label.sum() >= 200
    assert (
        compute_roc_auc(probabilities, labels)
        >= compute_roc_auc(pass_rates, labels) - 0.02
    )
    assert probabilities[has_label].mean() == pytest.approx(
        labels[has_label].mean(), abs=0.08
    )


def test_success_model_does_not_leak_held_out_outcomes(spark, sample_tables):
    crimes_df = read_table(spark, sample_tables.folder, "crime_rows")
    is_held_out = F.expr("date(created_at)") >= models.SCORE_FROM
    relabeled_df = crimes_df.filter(is_held_out).withColumns(
        {"status": F.lit("Failure"), "rewards_money": F.lit(0)}
    )
    modified_df = (
        crimes_df.filter(~is_held_out)
        .union(relabeled_df)
        .union(relabeled_df.filter("slots_crime_pass_rate > 70"))
    )
    assert_same_rows(
        models.predict_success_probabilities(modified_df).drop("outcome"),
        collect_dicts(models.predict_success_probabilities(crimes_df).drop("outcome")),
    )


def test_segments_are_compact_and_converged(spark, dataset):
    segments_df = run_job("member_segments", spark, dataset.folder)
    assert_same_rows(segments_df.drop("segment"), dataset.sql(MEMBERS_SQL))
    rows = np.array(
        collect_sorted_tuples(
            segments_df, "level", "days_in_faction", "successes", "segment"
        )
    )
    if len(rows):
        points = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
        segments = rows[:, 3]
        assert set(segments) == set(range(5))
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(rows)), segments].sum()
            <= 0.55 * (points**2).sum()
        )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_segmentation_handles_few_distinct_points(spark, distinct_points):
    members_df = create_table_df(
        spark,
        "faction_members",
        [
            {"id": member_id, "level": min(member_id, distinct_points - 1) ** 4}
            for member_id in range(200)
        ],
    )
    segments_df = models.segment_members(
        members_df, create_table_df(spark, "crime_rows", [])
    )
    assignments = set(collect_sorted_tuples(segments_df, "level", "segment"))
    assert len(assignments) == distinct_points
    assert len({segment for _, segment in assignments}) == min(distinct_points, 5)
