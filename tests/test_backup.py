"""Tests for backup and restore, covering complete, interrupted and corrupted backups."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from pollhouse.errors import BackupError
from pollhouse.filesystem import FileSystem
from pollhouse.plans.maintenance import STORED_TABLES
from pollhouse.sinks.backup import Backup, compare_rows
from tests.result_columns import run_job
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

ROWS = [(1, float("nan")), (1, float("nan")), (2, None)]


@pytest.fixture
def rows(spark):
    return create_df(spark, "at int, value double", ROWS).coalesce(1)


def test_restored_tables_match_source_tables(spark, dataset, tmp_path):
    source_tables = {name: dataset.tables[name] for name in STORED_TABLES}
    expected = [
        {
            "table_name": name,
            "row_count": len(rows),
            "distinct_rows": len(set(map(repr, rows))),
            "null_cells": sum(value is None for row in rows for value in row.values()),
            "latest_at": max((row["server_timestamp"] for row in rows), default=None),
            "mismatches": 0,
        }
        for name, rows in source_tables.items()
    ]
    result = run_job(
        "backup_and_restore", spark, dataset.folder, str(tmp_path)
    ).toArrow()
    assert_same_rows(result.drop_columns(["folder", "size_bytes"]), expected)
    if any(source_tables.values()):
        backup_dir = f"backups/{max(row['latest_at'] for row in expected) + timedelta(days=1):%Y/%m/%d}/"
        assert set(result["folder"].to_pylist()) == {backup_dir}
        assert sum(result["size_bytes"].to_pylist()) == sum(
            file.stat().st_size for file in (tmp_path / backup_dir).rglob("*.parquet")
        )


def test_interrupted_backup_is_not_treated_as_complete(
    spark, tmp_path, warehouse, rows
):
    backup = Backup(spark, str(tmp_path / "night"))

    def simulate_interrupted_write():
        with patch.object(
            FileSystem, "publish_text", side_effect=InterruptedError
        ), pytest.raises(InterruptedError):
            backup.write({"things": rows.limit(1)})

    simulate_interrupted_write()
    with pytest.raises(BackupError, match="no complete backup"):
        backup.validate()
    backup.write({"things": rows})
    simulate_interrupted_write()
    backup.restore(warehouse)
    assert collect_sorted_tuples(
        compare_rows(warehouse.table("things").read(), rows, time="at")
    ) == [(3, 2, 1, 2, 0)]


@pytest.mark.parametrize(
    "damage",
    [
        lambda file: file.unlink(),
        lambda file: file.write_bytes(file.read_bytes()[:-9]),
        lambda file: file.write_bytes(file.read_bytes().replace(b"value", b"vague")),
    ],
    ids=["missing", "cut off", "altered"],
)
def test_missing_or_corrupted_file_fails_validation(
    spark, tmp_path, warehouse, rows, damage
):
    backup = Backup(spark, str(tmp_path / "night"))
    backup.write({"things": rows})
    damage(*tmp_path.glob("night/*/things/*.parquet"))
    with pytest.raises(BackupError, match="things"):
        backup.restore(warehouse)
    assert not warehouse.table("things").exists()


def test_missing_and_extra_rows_count_as_mismatches(spark, rows):
    modified_df = create_df(spark, "at int, value double", [ROWS[0], ROWS[2], (3, 1.0)])
    assert collect_sorted_tuples(
        compare_rows(modified_df, rows, time="at"), "mismatches"
    ) == [(2,)]
