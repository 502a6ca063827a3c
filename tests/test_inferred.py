"""Tests for loading endpoints with schema inference. All payloads are synthetic."""

import pytest

from pollhouse.feeds.bodies import table_rows, parse_valid_body
from pollhouse.feeds.inferred import CATALOG, get_inferred_table
from pollhouse.plans.loads import load_any_endpoint
from tests.models import warehouses
from tests.result_columns import run_job
from tests.support import (
    assert_same_rows,
    append_to_tables,
    make_response,
    stop_at_commit,
    collect_sorted_tuples,
)

EDGE_CASE_BODIES = [
    '{"a": {"b": 1}, "a_b": 2, "Name": "x", "name": true, "": 1.50, "_seq": -0.0, "`.$": "é"}',
    '{"data": {"a_b": 3, "name": 1.50, "": 9223372036854775808, "_seq": 0, "l": [[1, null], {"7": {}}, "${x}"]}}',
    '{"12": {"k": 1e400}, "other": 5}',
    "{}",
    '{"error": "no"}',
]


@pytest.mark.parametrize("dataset", ["sample_tables", "empty_tables"], indirect=True)
def test_load_metrics_match_reference_model(spark, dataset):
    assert_same_rows(
        run_job("load_any_endpoint", spark, dataset.folder),
        warehouses.load_any_endpoint(dataset.tables),
    )


def test_loads_edge_case_keys_and_mixed_types(spark, tmp_path):
    responses = [
        make_response("v9_thing_12", body, run)
        for run, body in enumerate(EDGE_CASE_BODIES)
    ] * 2
    metrics_df = load_any_endpoint(
        spark, append_to_tables(tmp_path, api_responses=responses)
    )
    assert_same_rows(
        metrics_df, warehouses.load_any_endpoint({"api_responses": responses})
    )


def test_flattened_column_name_collision_uses_last_value():
    (row,) = table_rows(
        parse_valid_body('{"a": {"b": 1, "c": 1}, "a_b": 2, "a": {"b": 3}}')
    )
    assert row[-1] == [("a_b", "bigint", "3")]


def test_schema_evolves_across_batches_and_restart_is_idempotent(
    spark, tmp_path, warehouse
):
    data_dir = append_to_tables(
        tmp_path,
        api_responses=[
            make_response(
                "pets", {"size": 1, "ok": True, "pets": [{"age": 3}, {"age": 4}]}
            )
        ],
    )
    with stop_at_commit(CATALOG):
        load_any_endpoint(spark, data_dir, warehouse.folder)
    append_to_tables(
        tmp_path,
        api_responses=[
            make_response(
                "pets", {"size": 1.5, "ok": "no", "pets": {"9": {"kind": "cat"}}}, run=2
            )
        ],
    )
    load_any_endpoint(spark, data_dir, warehouse.folder)
    assert collect_sorted_tuples(
        get_inferred_table(warehouse, "pets", "$").read(), "size", "ok"
    ) == [(1.0, "true"), (1.5, "no")]
    child_df = get_inferred_table(warehouse, "pets", "$/pets").read()
    assert collect_sorted_tuples(
        child_df, "_parent_no", "_position", "_map_key", "age", "kind"
    ) == [
        (0, None, "9", None, "cat"),
        (0, 0, None, 3, None),
        (0, 1, None, 4, None),
    ]
