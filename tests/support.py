"""Test helpers for building small tables and comparing results with expected rows."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pollhouse.filesystem import FileSystem
from pollhouse.schemas import parse_schema, get_table_schema
from tests.models import values

INPUT_TABLES = (
    "api_responses",
    "backup_objects",
    "collector_configs",
    "crime_rows",
    "faction_basic",
    "faction_currency",
    "faction_members",
    "item_catalog",
    "keyed_responses",
    "member_history",
    "run_log",
    "schema_versions",
    "staged_records",
)

# JSON columns whose formatting is ignored in comparisons.
_FREEFORM_JSON_COLUMNS = ("raw_json", "value_json")


@dataclass
class Dataset:
    """A directory of input tables that can also be read as Python rows or queried with DuckDB."""

    folder: str

    @cached_property
    def tables(self) -> dict[str, list[dict]]:
        return {
            name: pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            for name in INPUT_TABLES
        }

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in INPUT_TABLES:
                connection.register(
                    name, pq.read_table(f"{self.folder}/{name}.parquet")
                )
            return connection.sql(query).to_arrow_table().to_pylist()


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight on Monday, 2025-06-02."""
    return datetime(2025, 6, 2) + timedelta(hours=hours)


def make_response(
    endpoint: str,
    body: object,
    run: float = 1,
    seq: int = 1,
    mode: str = "single",
    **overrides: object,
) -> dict:
    """Build a raw API response row. ``body`` is serialized as JSON unless it is a string or None."""
    return {
        "endpoint": endpoint,
        "run_at": timestamp_at_hour(run),
        "seq": seq,
        "fetch_mode": mode,
        "collector_id": 1,
        "requested_at": timestamp_at_hour(run),
        "http_status": 200,
        "payload": body if isinstance(body, str | None) else json.dumps(body),
    } | overrides


def config(entries: dict[str | None, tuple[str, str | None]]) -> dict:
    """Build a collector config from a mapping of endpoint name to (table name, storage mode)."""
    endpoints = [
        {
            "name": name,
            "url": "https://api.example",
            "table_name": table_name,
            "storage_mode": mode,
        }
        for name, (table_name, mode) in entries.items()
    ]
    return {"collector_id": 1, "key_names": ["default"], "endpoints": endpoints}


@contextmanager
def stop_at_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between writing a table's files and committing them, and assert that the block raises it."""
    original_publish = FileSystem.publish_text

    def publish_or_fail(fs: FileSystem, path: str, text: str) -> bool:
        if f"/{table_name}/_commits/" in path:
            raise InterruptedError("stopped by the test")
        return original_publish(fs, path, text)

    with patch.object(FileSystem, "publish_text", publish_or_fail):
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def _build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling omitted non-nullable columns with a default for their type."""
    defaults_by_type = {
        "bigint": 0,
        "int": 0,
        "string": "",
        "boolean": False,
        "timestamp_ntz": timestamp_at_hour(0),
    }
    schema = get_table_schema(table_name)
    required_defaults = {
        field.name: defaults_by_type[field.dataType.simpleString()]
        for field in schema
        if not field.nullable
    }
    return pa.Table.from_pylist(
        [required_defaults | row for row in rows], to_arrow_schema(schema)
    )


def append_to_tables(folder: Path | str, **tables: list[dict]) -> str:
    """Atomically append one Parquet file to each named table in ``folder``, so streams never read a partial file."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(_build_arrow_table(name, rows), table_dir / ".landing")
        (table_dir / ".landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        _build_arrow_table(table_name, rows), get_table_schema(table_name)
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = parse_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets, allowing a small tolerance for doubles."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    double_columns = [
        field.name for field in table.schema if field.type == pa.float64()
    ]

    def normalize_row(row: dict) -> tuple[str, list[float]]:
        assert row.keys() == set(table.column_names)
        row = row | {
            name: values.compact(values.parse(row[name]), sort_keys=True)
            for name in _FREEFORM_JSON_COLUMNS
            if name in row
        }
        finite_columns = [
            name
            for name in double_columns
            if row[name] is not None and math.isfinite(row[name])
        ]
        exact_values = {
            name: row[name] for name in table.column_names if name not in finite_columns
        }
        return repr(exact_values), [row[name] for name in finite_columns]

    actual_rows = sorted(map(normalize_row, table.to_pylist()))
    expected_rows = sorted(map(normalize_row, expected))
    for (actual_exact, actual_doubles), (expected_exact, expected_doubles) in zip(
        actual_rows, expected_rows, strict=False
    ):
        assert (
            actual_exact == expected_exact
        ), f"{len(actual_rows)} rows against {len(expected_rows)}:\n{actual_exact}\n{expected_exact}"
        is_close = (
            math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-9)
            for pair in zip(actual_doubles, expected_doubles, strict=True)
        )
        assert all(
            is_close
        ), f"{actual_exact}: {actual_doubles} against {expected_doubles}"
    assert len(actual_rows) == len(expected_rows)
