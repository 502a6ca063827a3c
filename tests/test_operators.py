"""Tests that compare skew-safe operators with their naive equivalents."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pollhouse.operators import sequences, walks
from pollhouse.operators.components import connected_components
from tests.support import (
    assert_same_rows,
    create_df,
    timestamp_at_hour,
    collect_dicts,
    collect_sorted_tuples,
)

BUCKET_EXPRESSIONS = ["at", "at DIV 7", "at DIV 100", "0"]


def _build_key_window():
    return Window.partitionBy("key").orderBy("at")


def _generate_events(seed):
    rng = Random(seed)
    return [
        (rng.choice([1, 1, 1, 2, 3]), ts, rng.choice([None, 1, 1, 1, 2]))
        for ts in rng.sample(range(500), 300)
    ]


@pytest.fixture
def events(spark):
    return create_df(spark, "key int, at int, value int", _generate_events(0))


@pytest.mark.parametrize("section", BUCKET_EXPRESSIONS)
def test_with_neighbours_is_independent_of_bucketing(events, section):
    def build_window_columns(window):
        return {
            "before": F.lag("value", 3).over(window),
            "after": F.lead("at", 3).over(window),
            "around": F.collect_list("at").over(window.rowsBetween(-3, 3)),
        }

    result_df = sequences.with_neighbours(
        events, ["key"], ["at"], section, build_window_columns, reach=3
    )
    assert_same_rows(
        result_df,
        collect_dicts(events.withColumns(build_window_columns(_build_key_window()))),
    )


@pytest.mark.parametrize("section", BUCKET_EXPRESSIONS)
def test_with_position_is_independent_of_bucketing(events, section):
    expected_df = events.withColumn("place", F.row_number().over(_build_key_window()))
    assert_same_rows(
        sequences.with_position(events, ["key"], ["at"], section, "place"),
        collect_dicts(expected_df),
    )


@pytest.mark.parametrize("section", BUCKET_EXPRESSIONS)
def test_collapse_consecutive_states_is_independent_of_bucketing(events, section):
    runs = [
        list(rows)
        for _, rows in groupby(
            sorted(_generate_events(0)), key=lambda event: (event[0], event[2])
        )
    ]
    expected = [
        {
            "key": run[0][0],
            "value": run[0][2],
            "first_at": run[0][1],
            "last_at": run[-1][1],
            "length": len(run),
            "next_at": (
                next_run[0][1] if next_run and next_run[0][0] == run[0][0] else None
            ),
        }
        for run, next_run in zip(runs, [*runs[1:], None], strict=True)
    ]
    assert_same_rows(
        sequences.collapse_consecutive_states(
            events, ["key"], "at", section, ["value"]
        ),
        expected,
    )


@pytest.mark.parametrize("section", BUCKET_EXPRESSIONS)
def test_as_of_join_matches_latest_row_at_or_before_event(spark, events, section):
    right_rows = [
        (key, ts, mark) for key, ts, _ in _generate_events(1)[:40] for mark in (1, 2)
    ]
    result_df = sequences.as_of_join(
        events,
        create_df(spark, "key int, at int, mark int", right_rows),
        ["key"],
        "at",
        section,
        "found",
    )
    expected = [
        (
            key,
            ts,
            max(
                (row[1:] for row in right_rows if row[0] == key and row[1] <= ts),
                default=None,
            ),
        )
        for key, ts, _ in sorted(_generate_events(0))
    ]
    assert collect_sorted_tuples(result_df, "key", "at", "found") == expected


def test_max_row_and_top_n_select_earliest_row_per_key(events):
    earliest = sorted(
        min(event for event in _generate_events(0) if event[0] == key)
        for key in (1, 2, 3)
    )
    assert (
        collect_sorted_tuples(sequences.max_row_per_key(events, ["key"], "-at"))
        == earliest
    )
    assert (
        collect_sorted_tuples(sequences.top_n_per_key(events, ["key"], ["at"]))
        == earliest
    )


def test_with_rank_handles_full_int64_range(spark):
    scores = [
        None,
        None,
        0,
        0,
        1,
        -1,
        5,
        5,
        5,
        10**12,
        10**12 + 1,
        2**63 - 1,
        2**63 - 2,
        -(2**63),
    ]
    ranked_df = sequences.with_rank(
        create_df(spark, "key int, score bigint", [(1, score) for score in scores]),
        ["key"],
        "score",
        "rank",
    )
    non_null_scores = [score for score in scores if score is not None]
    assert collect_sorted_tuples(ranked_df, "score", "rank") == [(None, None)] * 2 + [
        (score, 1 + sum(other > score for other in non_null_scores))
        for score in sorted(non_null_scores)
    ]


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = Random(0).sample(range(2000), 2000)
    star = range(5000, 6000)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in star),
        (-1, -2),
        (-2, -1),
        (9999, 9999),
    ]
    labelled_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_tuples(components_df, "nodes") == [
        ([-2, -1],),
        (sorted(chain),),
        (list(star),),
    ]


def test_pagination_fails_on_missing_or_failed_page(spark):
    pages = {
        "complete": [
            (1, None, True),
            (2, None, False),
            (3, "malformed", False),
            (2**31 - 1, None, True),
        ],
        "gap": [(1, None, True), (3, None, False)],
        "headless": [(2, None, False)],
        "unusable": [(1, None, True), (2, "http_error 503", False)],
    }
    rows = [
        (endpoint, timestamp_at_hour(0), *page)
        for endpoint in pages
        for page in pages[endpoint]
    ]
    responses_df = create_df(
        spark,
        "endpoint string, run_at timestamp_ntz, seq int, failure string, has_next boolean",
        rows,
    )
    assert collect_sorted_tuples(
        walks.follow_pages(responses_df), "endpoint", "last_seq", "failure"
    ) == [
        ("complete", 2, None),
        ("gap", 0, "page 2: absent"),
        ("headless", 0, "page 1: absent"),
        ("unusable", 0, "page 2: http_error 503"),
    ]
