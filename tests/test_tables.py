"""Tests for write modes, schema enforcement and atomicity of warehouse tables."""

import shutil
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from pollhouse.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    SchemaError,
    TableExistsError,
    TableNotFoundError,
)
from pollhouse.quality.declared_schemas import FIELD_TYPES, to_spark_schema
from pollhouse.schemas import parse_schema
from pollhouse.sinks.commit_log import Commit, CommitLog
from pollhouse.sinks.enforcement import find_breaking_changes
from pollhouse.sinks.inserts import append_inserts
from pollhouse.sinks.json_lines import write_json_lines
from tests.support import (
    create_df,
    timestamp_at_hour,
    stop_at_commit,
    create_table_df,
    collect_sorted_tuples,
)

SCHEMA = "id int NOT NULL, name string"
EXISTING_ROWS = [(1, "a"), (2, "b")]


@pytest.fixture
def batch(spark):
    return lambda *rows: create_df(spark, "id int, name string", rows).coalesce(1)


@pytest.fixture
def table(warehouse, batch):
    table = warehouse.table("things", parse_schema(SCHEMA))
    table.write(batch(*EXISTING_ROWS))
    return table


def get_data_files(table):
    return {unquote(urlparse(uri).path) for uri in table.read().inputFiles()}


def test_append_preserves_existing_files(table, batch):
    original_files = get_data_files(table)
    assert table.write(batch((2, "b")), "append")
    assert collect_sorted_tuples(table.read()) == [*EXISTING_ROWS, (2, "b")]
    assert original_files < get_data_files(table)


def test_replace_preserves_reader_snapshots_and_previous_versions(table, batch):
    snapshot_df = table.read()
    version = table.state().version
    table.write(batch((3, "c")), "replace")
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(snapshot_df),
    ) == ([(3, "c")], EXISTING_ROWS)
    table.restore(version)
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_empty_batch_is_skipped_with_a_warning(table, batch, mode, caplog):
    original_state = table.state()
    assert not table.write(batch(), mode)
    assert table.state() == original_state
    assert "empty batch" in caplog.text
    assert table.unused_files().isEmpty()


def test_write_if_empty_requires_empty_table(table, batch):
    with pytest.raises(TableExistsError):
        table.write(batch((3, "c")), "empty")
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS
    table.overwrite(batch())
    assert table.write(batch((3, "c")), "empty")


def test_unknown_mode_is_rejected_before_writing(warehouse, batch):
    with pytest.raises(ConfigurationError, match="upsert"):
        warehouse.table("things").write(batch(*EXISTING_ROWS), "upsert")
    assert not Path(warehouse.folder).exists()


def test_write_respects_max_rows_per_file(spark, warehouse):
    table = warehouse.table("numbers", max_rows_per_file=1000)
    table.write(spark.range(2500, numPartitions=1))
    assert sorted(
        pq.read_metadata(path).num_rows for path in get_data_files(table)
    ) == [500, 1000, 1000]


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        (["name"], "id is required"),
        (["string(id) AS id"], "id is string, not int"),
        (["*", "1 AS x"], "x is not in the table"),
    ],
)
def test_write_rejects_schema_mismatch(table, batch, columns, problem):
    with pytest.raises(SchemaError, match=problem):
        table.write(batch((3, "c")).selectExpr(*columns))


def test_null_in_required_column_fails_entire_write(table, batch):
    with pytest.raises(PySparkException, match="Null in required column id"):
        table.write(batch((3, "c")).union(batch((None, "d"))), "replace")
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS


def test_append_new_uses_null_safe_equality(table, batch):
    assert table.append_new(batch((2, "b"), (2, None)), ["id", "name"])
    assert not table.append_new(batch((2, None)), ["id", "name"])
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, None), (2, "b")]


def test_replace_keys_rewrites_only_files_with_matching_keys(table, batch):
    unaffected_files = get_data_files(table)
    table.write(batch((3, "c"), (3, "c"), (4, "d"), (5, "e")))
    table.replace_keys(
        batch((3, "new"), (6, "f")), ["id"], also_remove=batch((4, None))
    )
    assert collect_sorted_tuples(table.read()) == [
        *EXISTING_ROWS,
        (3, "new"),
        (5, "e"),
        (6, "f"),
    ]
    assert unaffected_files < get_data_files(table)


def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(table, batch):
    with stop_at_commit("things"):
        table.replace_keys(batch((1, "new")), ["id"])
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS
    table.replace_keys(batch((1, "new")), ["id"])
    assert collect_sorted_tuples(table.read()) == [(1, "new"), (2, "b")]


def test_compaction_preserves_rows(table, batch):
    table.write(batch((3, "c")))
    table.compact()
    assert (len(get_data_files(table)), collect_sorted_tuples(table.read())) == (
        1,
        [*EXISTING_ROWS, (3, "c")],
    )


def test_unused_files_lists_replaced_and_uncommitted_files(table, batch):
    def get_unused_paths(kept_versions):
        return {
            path.removeprefix("file:")
            for (path,) in collect_sorted_tuples(
                table.unused_files(kept_versions), "object_path"
            )
        }

    replaced_files = get_data_files(table)
    table.write(batch((3, "c")))
    table.replace_keys(batch((1, "new")), ["id"])
    assert (get_unused_paths(kept_versions=1), get_unused_paths(kept_versions=2)) == (
        replaced_files,
        set(),
    )
    with stop_at_commit("things"):
        table.write(batch((4, "d")))
    assert len(get_unused_paths(kept_versions=9)) == 1


def test_copied_table_reads_its_own_files(warehouse, table, batch):
    table.write(batch((3, "c")))
    table.replace_keys(batch((3, "new")), ["id"])
    shutil.copytree(warehouse.location("things"), warehouse.location("copy"))
    copied_table = warehouse.table("copy")
    assert collect_sorted_tuples(copied_table.read()) == [*EXISTING_ROWS, (3, "new")]
    assert get_data_files(copied_table).isdisjoint(get_data_files(table))


def test_commit_log_returns_latest_commit_and_rejects_concurrent_write(spark, tmp_path):
    for version in range(1, 20):
        CommitLog(spark, str(tmp_path)).add(Commit(version))
        assert CommitLog(spark, str(tmp_path)).latest().version == version
    with pytest.raises(ConcurrentWriteError):
        CommitLog(spark, str(tmp_path)).add(Commit(19))


def test_adding_columns_does_not_rewrite_existing_files(spark, table):
    original_files = get_data_files(table)
    table.evolve(parse_schema(f"{SCHEMA}, level int"))
    table.write(create_df(spark, "level int, id int", [(9, 3)]))
    assert collect_sorted_tuples(table.read()) == [
        (1, "a", None),
        (2, "b", None),
        (3, None, 9),
    ]
    assert original_files < get_data_files(table)


@pytest.mark.parametrize(
    ("schema", "problem"),
    [
        ("name string", "required_removed:id"),
        ("id int, name string", "required_relaxed:id"),
        ("id int NOT NULL, name int", "type_changed:name"),
        (f"{SCHEMA}, level int NOT NULL", "required_added:level"),
    ],
)
def test_breaking_schema_change_is_rejected(table, schema, problem):
    with pytest.raises(SchemaError, match=problem):
        table.evolve(parse_schema(schema))
    assert table.state().schema == parse_schema(SCHEMA)


def test_reordering_and_adding_required_columns_are_compatible_on_empty_table(spark):
    new_schema = parse_schema("level int NOT NULL, name string, id int NOT NULL")
    assert find_breaking_changes(parse_schema(SCHEMA), new_schema, has_rows=False) == []


def test_create_describe_and_drop(warehouse):
    fields = [
        {"name": "id", "type": "integer", "mode": "required", "description": "The key"},
        {"name": "tags", "mode": "REPEATED"},
    ]
    table = warehouse.table("things", to_spark_schema(fields))
    table.create()
    assert table.read().isEmpty()
    assert collect_sorted_tuples(warehouse.describe(["things"])) == [
        ("things", 0, "id", "bigint", True, "The key"),
        ("things", 1, "tags", "array<string>", False, None),
    ]
    with pytest.raises(TableExistsError):
        table.create()
    with pytest.raises(TableNotFoundError):
        warehouse.drop(["things", "others"])
    assert table.exists()
    warehouse.drop(["things"])
    assert not table.exists()
    for operation in (warehouse.describe, warehouse.drop):
        with pytest.raises(TableNotFoundError):
            operation(["things"])


def test_every_declared_type_can_be_stored(spark, warehouse):
    fields = [
        {"name": "id", "type": "INT64"},
        *({"name": f"a_{name}", "type": name} for name in FIELD_TYPES),
    ]
    table = warehouse.table("things", to_spark_schema(fields))
    table.write(spark.range(1))
    assert collect_sorted_tuples(table.read()) == [(0, *[None] * len(FIELD_TYPES))]


@pytest.mark.parametrize(
    "fields",
    [
        [],
        [{}],
        [{"name": "9a"}],
        [{"name": "a", "type": "TEXT"}],
        [{"name": "a", "mode": "OFTEN"}],
    ],
)
def test_invalid_schema_declaration_is_rejected(fields):
    with pytest.raises(SchemaError):
        to_spark_schema(fields)


@pytest.mark.parametrize("name", ["..", "../outside", "_checkpoints", "", "a*b"])
def test_unsafe_table_names_resolve_inside_warehouse_directory(warehouse, batch, name):
    table = warehouse.table(name)
    table.write(batch(*EXISTING_ROWS))
    table.replace_keys(batch((1, "new")), ["id"])
    assert Path(warehouse.location(name)).resolve().parent == Path(warehouse.folder)
    assert collect_sorted_tuples(table.read()) == [(1, "new"), (2, "b")]


def test_retried_inserts_are_deduplicated(spark, warehouse):
    def create_staged_df(*records):
        rows = [
            {
                "record_id": record_id,
                "row_id": row_id,
                "staged_at": timestamp_at_hour(hour),
            }
            for record_id, row_id, hour in records
        ]
        return create_table_df(spark, "staged_records", rows)

    table = warehouse.table("inserts")
    first_batch_df = create_staged_df(
        (1, "a", 2), (2, "a", 1), (3, None, 1), (3, None, 1), (4, None, 1)
    )
    with stop_at_commit("inserts"):
        append_inserts(table, first_batch_df)
    assert append_inserts(table, first_batch_df)
    assert not append_inserts(table, first_batch_df)
    assert append_inserts(table, create_staged_df((5, "a", 0), (6, "3", 0)))
    assert collect_sorted_tuples(table.read(), "record_id") == [(2,), (3,), (4,), (6,)]


def test_json_lines_contain_iso_timestamps_and_explicit_nulls(spark, tmp_path):
    row = (
        datetime(2025, 3, 9, 2, 30, 0, 500),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        date(2025, 3, 9),
        None,
    )
    write_json_lines(
        create_df(spark, "a timestamp_ntz, b timestamp, c date, d int", [row]),
        str(tmp_path / "lines"),
    )
    output = "".join(path.read_text() for path in tmp_path.glob("lines/*.json"))
    assert (
        output
        == '{"a":"2025-03-09T02:30:00.000500","b":"2025-03-09T02:30:00","c":"2025-03-09","d":null}\n'
    )
