"""Tests for how validation jobs write, quarantine and reject records. All API keys are fake."""

import json
from datetime import datetime

import pytest

from pollhouse.errors import SchemaError
from pollhouse.plans import maintenance, operations, staging
from pollhouse.quality.conform import convert_columns_by_name
from pollhouse.quality.guarded_replace import GuardedTable
from pollhouse.quality.profile import check_group_quality, profile_columns
from tests.models.records import schema_revisions
from tests.result_columns import run_job
from tests.support import (
    assert_same_rows,
    config,
    create_df,
    timestamp_at_hour,
    append_to_tables,
    collect_dicts,
    stop_at_commit,
    collect_sorted_tuples,
)


def make_staged_rows(dataset, *records):
    """Build staged rows from ``(version_id, record)`` pairs."""
    return [
        {
            "record_id": record_id,
            "dataset": dataset,
            "version_id": version_id,
            "record_json": json.dumps(record),
        }
        for record_id, (version_id, record) in enumerate(records)
    ]


def version(version_id, *field_names, at=0):
    fields = [
        {"name": name, "type": "INTEGER", "mode": "REQUIRED"} for name in field_names
    ]
    return {
        "version_id": version_id,
        "proposed_at": timestamp_at_hour(at),
        "field_list": fields,
    }


def test_required_column_must_be_present_in_at_least_one_record(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path,
        staged_records=make_staged_rows(
            "members", (1, {"a": None}), (1, {"b.c": "2.5"})
        ),
    )
    schema = "a bigint NOT NULL, `b.c` double NOT NULL"
    assert collect_sorted_tuples(
        staging.conform_fill_defaults(spark, data_dir, schema)
    ) == [(0, 0, 0.0), (1, 0, 2.5)]
    with pytest.raises(SchemaError, match="required columns d"):
        staging.conform_fill_defaults(spark, data_dir, f"{schema}, d string NOT NULL")
    with pytest.raises(SchemaError, match="Cannot convert"):
        staging.conform_fill_defaults(spark, data_dir, "a binary")


def test_strict_validation_writes_only_valid_records(spark, tmp_path, warehouse):
    data_dir = append_to_tables(
        tmp_path,
        staged_records=make_staged_rows(
            "crimes", (1, {"id": "7"}), (1, {"id": 7.5}), (1, [7])
        ),
    )
    staging.strict_validation(
        spark, data_dir, warehouse.folder, schema="id bigint NOT NULL"
    )
    assert collect_sorted_tuples(warehouse.table("valid_crime_records").read()) == [
        (0, 7)
    ]
    assert collect_sorted_tuples(
        warehouse.table("invalid_crime_records").read(), "reason", "record_json"
    ) == [
        ("bad_fields", '{"id": 7.5}'),
        ("unparsable", "[7]"),
    ]


def test_entire_batch_is_filled_with_defaults_or_quarantined(
    spark, tmp_path, warehouse
):
    complete_record = {"id": 1, "name": "A", "created_at": "then"}
    records = make_staged_rows(
        "any",
        (1, complete_record),
        (1, {"id": None, "x": 2.0}),
        (2, {"level": 1}),
        (2, {}),
        (3, {}),
        (9, {}),
    )
    versions = [version(1, *complete_record), version(2, "level"), version(3)]
    staging.conform_named_defaults(
        spark,
        append_to_tables(tmp_path, staged_records=records, schema_versions=versions),
        warehouse.folder,
    )
    assert collect_sorted_tuples(
        warehouse.table("conformed_records").read(), "record_id", "record_json"
    ) == [
        (0, json.dumps(complete_record)),
        (1, '{"created_at":"2025-06-02T00:00:00","id":0,"name":"Unknown","x":2.0}'),
        (4, "{}"),
    ]
    assert collect_sorted_tuples(
        warehouse.table("held_records").read(), "record_id"
    ) == [(2,), (3,)]


def test_type_violation_rejects_all_records_with_same_schema_version(
    spark, tmp_path, warehouse
):
    records = make_staged_rows(
        "any", (1, {"id": 1}), (2, {"id": 2}), (2, {"id": "two"})
    )
    data_dir = append_to_tables(
        tmp_path,
        staged_records=records,
        schema_versions=[version(1, "id"), version(2, "id")],
    )
    with stop_at_commit("type_checked_records"):
        staging.record_type_check(spark, data_dir, warehouse.folder)
    assert collect_sorted_tuples(
        warehouse.table("type_violations").read(), "record_id", "rule"
    ) == [(2, "bad_type")]
    staging.record_type_check(spark, data_dir, warehouse.folder)
    assert collect_sorted_tuples(
        warehouse.table("type_checked_records").read(), "record_id"
    ) == [(0,)]


def test_template_and_excluded_keys_are_configurable(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path,
        staged_records=make_staged_rows(
            "readings", (1, {"n": "many", "timestamp": 1, "Own_Timestamp": 2})
        ),
    )
    template = {"n": 1, "at": datetime(2025, 3, 9, 2, 30), "ok": True}
    filled_df = staging.template_fill(
        spark,
        data_dir,
        schema="n bigint, at timestamp_ntz, ok boolean",
        template=template,
    )
    assert collect_sorted_tuples(filled_df) == [
        (0, None, template["at"], True, ["at", "ok"])
    ]
    converted_df = staging.normalize_timestamps(spark, data_dir, exclude=["timestamp"])
    assert collect_sorted_tuples(converted_df, "field_name") == [("Own_Timestamp",)]


def test_columns_are_converted_by_name(spark):
    ddl = "a_Timestamp string, timestamp double, raw_timestamp int, n int, share float"
    df = create_df(spark, ddl, [("2025-06-02T02:00:00+01:00", 1748822400.0, 5, 1, 0.5)])
    converted_df = convert_columns_by_name(df, exclude=["raw_timestamp"])
    assert [data_type for _, data_type in converted_df.dtypes] == [
        "timestamp_ntz"
    ] * 2 + ["int", "bigint", "double"]
    assert collect_sorted_tuples(converted_df) == [
        (timestamp_at_hour(1), timestamp_at_hour(0), 5, 1, 0.5)
    ]


def test_profile_columns_supports_arbitrary_schemas(spark):
    rows = [(1, float("nan"), "", None, [1]), (3, 2.0, "a", None, None)]
    df = create_df(
        spark, "`a.b` int, f float, `s t` string, void string, list array<int>", rows
    )
    assert collect_sorted_tuples(profile_columns(df)) == [
        ("a.b", 2, 0, 1.0, 3.0, 2.0, None, None),
        ("f", 2, 1, 2.0, 2.0, 2.0, None, None),
        ("list", 2, 1, None, None, None, None, None),
        ("s t", 2, 0, None, None, None, 1, 2),
        ("void", 2, 2, None, None, None, None, None),
    ]
    assert collect_sorted_tuples(profile_columns(spark.range(2))) == [
        ("id", 2, 0, 0.0, 1.0, 0.5, None, None)
    ]


def test_quality_check_alerts_only_above_thresholds(spark):
    rows = [("at", value) for value in [None, None, *range(18)]] + [
        ("above", value) for value in [None, None, *range(17)]
    ]
    quality_df = check_group_quality(
        create_df(spark, "key string, value int", rows), ["key"], uncounted=["key"]
    )
    assert collect_sorted_tuples(
        quality_df, "key", "null_alert", "duplicate_alert"
    ) == [("above", True, True), ("at", False, False)]


def test_guarded_table_handles_rejection_interrupted_commit_and_rollback(
    spark, warehouse
):
    table = GuardedTable(warehouse, "rosters", key="faction", time="at")

    def submit_snapshots(*rows):
        table.offer(create_df(spark, "faction int, at int, name string", rows))

    submit_snapshots((1, 1, "first"), (1, 2, "second"), (1, 3, None), (2, 1, "only"))
    expected = [("backup", "first"), ("current", "only"), ("current", "second")]
    assert collect_sorted_tuples(table.read(), "role", "name") == expected

    with stop_at_commit("rosters"):
        submit_snapshots((1, 4, "fourth"))
    assert collect_sorted_tuples(table.current.read(), "name") == [
        ("only",),
        ("second",),
    ]
    submit_snapshots((1, 4, "fourth"))
    assert collect_sorted_tuples(table.read(), "role", "name") == [
        ("backup", "second"),
        ("current", "fourth"),
        ("current", "only"),
    ]

    table.roll_back([1])
    submit_snapshots((1, 4, "fourth"), (1, 0, "ancient"))
    assert collect_sorted_tuples(table.current.read(), "name") == [
        ("only",),
        ("second",),
    ]
    assert collect_sorted_tuples(table.refused.read()) == [
        (1, 3, "too_many_nulls"),
        (1, 4, "rolled_back"),
    ]


def test_version_log_has_one_fingerprint_per_distinct_schema(spark, dataset):
    log_df = run_job("schema_version_log", spark, dataset.folder)
    expected = list(schema_revisions(dataset.tables))
    fingerprints = dict(collect_sorted_tuples(log_df, "version_id", "fingerprint"))
    pairs = {(row.pop("shape"), fingerprints[row["version_id"]]) for row in expected}
    assert (
        len(pairs)
        == len({schema for schema, _ in pairs})
        == len(set(fingerprints.values()))
    )
    assert_same_rows(log_df.drop("fingerprint"), expected)


def test_version_log_is_idempotent_and_handles_late_arriving_version(
    spark, tmp_path, warehouse
):
    data_dir = append_to_tables(
        tmp_path, schema_versions=[version(1, "a", at=1), version(3, "a", "b", at=3)]
    )
    for _ in range(2):
        maintenance.schema_version_log(spark, data_dir, warehouse.folder)
    assert warehouse.table("schema_revisions").state().version == 1
    append_to_tables(tmp_path, schema_versions=[version(2, "b", at=2)])
    log_df = maintenance.schema_version_log(spark, data_dir, warehouse.folder)
    assert collect_sorted_tuples(log_df, "revision", "version_id", "added") == [
        (1, 1, ["a"]),
        (2, 2, ["b"]),
        (3, 3, ["a"]),
    ]


def test_masked_log_contains_no_plaintext_secrets(spark, tmp_path, warehouse):
    data_dir = append_to_tables(
        tmp_path, run_log=[{"error_text": "hunter-2 was refused"}], collector_configs=[]
    )
    masked_df = operations.mask_log_secrets(
        spark, data_dir, warehouse.folder, key_values=["hunter-2"]
    )
    assert collect_sorted_tuples(masked_df) == [(0, "*** was refused", True)]
    assert "hunter" not in str(collect_dicts(warehouse.table("masked_log").read()))


def test_catalog_reports_entries_with_missing_names(spark, tmp_path, warehouse):
    data_dir = append_to_tables(
        tmp_path,
        collector_configs=[
            config(dict.fromkeys(["v2_user_1", "", None], ("p.d.t", None)))
        ],
    )
    assert collect_sorted_tuples(
        operations.endpoint_catalog(spark, data_dir, warehouse.folder), "endpoint"
    ) == [("v2_user_1",)]
    assert collect_sorted_tuples(
        warehouse.table("endpoint_catalog_errors").read(), "entry_no"
    ) == [(1,), (2,)]
