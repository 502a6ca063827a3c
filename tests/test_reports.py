"""Report tests with hand-calculated results, covering rounding, boundary conditions and int64 overflow."""

from pollhouse.monitoring import polling, runs
from pollhouse.reports import earnings, factions, standard
from tests.support import timestamp_at_hour, create_table_df, collect_sorted_tuples

MAX_INT64 = 2**63 - 1
PAID_CRIME_FIELDS = {
    "status": "Successful",
    "rewards_payout_paid_at": timestamp_at_hour(0),
}


def crimes(spark, *rows):
    return create_table_df(spark, "crime_rows", rows)


def test_payout_shares_round_half_away_from_zero_and_sum_without_overflow(spark):
    split_payout = PAID_CRIME_FIELDS | {
        "rewards_payout_type": "balance",
        "rewards_money": 5,
    }
    max_payout = PAID_CRIME_FIELDS | {"id": 3, "rewards_money": MAX_INT64}
    crimes_df = crimes(
        spark,
        split_payout | {"id": 1, "rewards_payout_percentage": 50},
        split_payout | {"id": 2},
        max_payout,
        max_payout,
    )
    assert collect_sorted_tuples(
        standard.crime_earnings(crimes_df),
        "crime_id",
        "total_money",
        "faction_money",
        "participant_money",
    ) == [
        (1, "5", "3", "3"),
        (2, "5", None, None),
        (3, str(2 * MAX_INT64), "0", str(2 * MAX_INT64)),
    ]


def test_overview_weights_instances_by_row_count_times_rewarded_row_count(spark):
    two_row_crime = {
        "id": 1,
        "rewards_money": 100,
        "planning_at": timestamp_at_hour(0),
        "ready_at": timestamp_at_hour(72.9),
    }
    one_row_crime = {
        "id": 2,
        "rewards_money": 605,
        "planning_at": timestamp_at_hour(0),
        "ready_at": timestamp_at_hour(36),
    }
    overview_df = standard.crime_overview(
        crimes(spark, two_row_crime, two_row_crime, one_row_crime)
    )
    assert collect_sorted_tuples(
        overview_df.drop("faction_id", "name", "difficulty")
    ) == [(None, 3, 2, 201, 101, 34)]


def test_recommends_lowest_difficulty_for_member_without_successes(spark):
    members_df = create_table_df(
        spark, "faction_members", [{"id": member_id} for member_id in (1, 2, 3)]
    )
    successful_crime = {
        "status": "Successful",
        "difficulty": 5,
        "executed_at": timestamp_at_hour(-8 * 24 + 0.1),
    }
    crimes_df = crimes(
        spark,
        successful_crime | {"slots_user_id": 1, "slots_crime_pass_rate": 80},
        successful_crime
        | {
            "slots_user_id": 2,
            "slots_crime_pass_rate": 79,
            "executed_at": timestamp_at_hour(-8 * 24),
        },
    )
    activity_df = standard.member_activity(crimes_df, members_df)
    assert collect_sorted_tuples(
        activity_df,
        "member_id",
        "crimes_7d",
        "crimes_30d",
        "recommended_difficulty",
        "rate_5",
    ) == [
        (1, 1, 1, 5, 80),
        (2, 0, 1, 4, 79),
        (3, 0, 0, 1, None),
    ]


def test_member_earnings_preserve_precision_for_large_payouts(spark):
    crime = PAID_CRIME_FIELDS | {
        "rewards_money": MAX_INT64,
        "rewards_payout_type": "balance",
        "rewards_payout_percentage": 70,
    }
    crimes_df = crimes(
        spark, *(crime | {"slots_user_id": member_id} for member_id in (1, 2, 2, None))
    )
    earnings_df = earnings.compute_member_earnings(
        crimes_df, create_table_df(spark, "faction_members", [])
    )
    assert (
        collect_sorted_tuples(earnings_df, "earned", "earnings_rank")
        == [(MAX_INT64 * 70 // 100 // 2, 1)] * 2
    )


def test_net_value_is_null_on_int64_overflow(spark):
    crimes_df = crimes(
        spark,
        PAID_CRIME_FIELDS
        | {"rewards_items_id": 1, "rewards_items_quantity": MAX_INT64},
    )
    items_df = create_table_df(
        spark, "item_catalog", [{"id": 1, "value_market_price": 2}]
    )
    assert collect_sorted_tuples(
        earnings.compute_crime_net_values(crimes_df, items_df)
    ) == [(0, 0, 0, None, 0, None)]


def test_net_value_is_exact_when_intermediate_values_exceed_int64(spark):
    quantities = enumerate([MAX_INT64] * 3 + [-MAX_INT64] * 3)
    reward_rows = [
        PAID_CRIME_FIELDS
        | {"rewards_items_id": item_id, "rewards_items_quantity": quantity}
        for item_id, quantity in quantities
    ]
    negative_payout = PAID_CRIME_FIELDS | {
        "id": 1,
        "rewards_money": -MAX_INT64,
        "rewards_items_id": 1,
        "rewards_items_quantity": 2,
    }
    items_df = create_table_df(
        spark,
        "item_catalog",
        [{"id": item_id, "value_market_price": MAX_INT64} for item_id in range(6)],
    )
    assert collect_sorted_tuples(
        earnings.compute_crime_net_values(
            crimes(spark, *reward_rows, negative_payout), items_df
        )
    ) == [
        (0, 0, 0, 0, 0, 0),
        (0, 1, -MAX_INT64, None, 0, MAX_INT64),
    ]


def test_arrays_and_objects_with_non_ascii_keys_are_extracted_as_labels(spark):
    log_df = create_table_df(
        spark,
        "run_log",
        [{"metrics": '{"n":1,"régions":["a"],"tags":["b"],"\\u9f8d":{"é":1}}'}],
    )
    assert collect_sorted_tuples(runs.extract_metric_points(log_df), "labels") == [
        (['régions=["a"]', 'tags=["b"]', '龍={"é":1}'],)
    ]


def test_constant_respect_has_a_slope_of_exactly_zero(spark):
    snapshots = [
        {"server_timestamp": timestamp_at_hour(i / 7), "respect": 10**15 + 1}
        for i in range(49)
    ]
    trend_df = factions.fit_respect_trends(
        create_table_df(spark, "faction_basic", snapshots)
    )
    assert collect_sorted_tuples(trend_df, "respect_per_day", "forecast_respect") == [
        (0.0, 10**15 + 1)
    ]


def test_polling_gap_threshold_is_one_and_a_half_intervals(spark):
    snapshots_df = create_table_df(
        spark,
        "faction_currency",
        [{"server_timestamp": timestamp_at_hour(hour)} for hour in (0.1, 18, 36, 66)],
    )
    assert collect_sorted_tuples(
        polling.find_polling_gaps(snapshots_df, "faction_id"),
        "gap_from",
        "missed_polls",
    ) == [
        (timestamp_at_hour(18), 1),
        (timestamp_at_hour(36), 2),
    ]


def test_crime_on_boundary_is_counted_in_both_backfill_windows(spark):
    crimes_df = crimes(
        spark,
        {"id": 1, "created_at": timestamp_at_hour(-168)},
        {"id": 2, "created_at": timestamp_at_hour(-3 * 168 - 1)},
    )
    assert collect_sorted_tuples(
        polling.plan_backfill_windows(crimes_df), "window_no", "crimes", "is_reached"
    ) == [
        (1, 1, True),
        (2, 1, True),
        (3, 0, False),
        (4, 1, False),
    ]
