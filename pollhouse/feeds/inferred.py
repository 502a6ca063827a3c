"""Load endpoints that have no feed by inferring tables, columns and types from their response bodies.

Each endpoint family gets a root table ``$`` with one row per body, and a child table for every list
or id-keyed map in it. Columns prefixed with an underscore hold lineage. The ``inferred_tables``
catalog lists all tables. Only table schemas are collected to the driver, never rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pollhouse.feeds.bodies import table_rows
from pollhouse.feeds.shapes import walk_bodies
from pollhouse.functions.sql import identifier, literal
from pollhouse.schemas import parse_schema
from pollhouse.session import run_concurrently, empty_dataframe, materialized
from pollhouse.sinks.table import Table
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.responses import RESPONSE_KEYS

CATALOG = "inferred_tables"

_SOURCES = "inferred_sources"
_TABLE_KEY = ["family", "table_path"]
_SPARK_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}
_POSITION_SCHEMA = (
    "_row_no bigint, _parent_no bigint, _position bigint, _map_key string"
)
_LINEAGE_SCHEMA = f"_endpoint string, _run_at timestamp_ntz, _seq int, _run_date date, {_POSITION_SCHEMA}"
_FLATTENED_SCHEMA = f"table_path string, {_POSITION_SCHEMA}, cells array<struct<name string, kind string, text string>>"


def get_inferred_table(warehouse: Warehouse, family: str, table_path: str) -> Table:
    return warehouse.table(_sanitize_name(f"inferred_{family}/{table_path}"))


def load_inferred(responses: DataFrame, warehouse: Warehouse) -> None:
    """Idempotently append each usable response to its family's tables. Reruns parse only new responses.

    A new key adds a nullable column. A value that does not fit its column widens the column type,
    which rewrites the table; doubles widened to strings use Spark's formatting.
    """
    sources = warehouse.table(_SOURCES)
    flattened = walk_bodies(
        sources.not_yet_stored(responses, RESPONSE_KEYS), table_rows, _FLATTENED_SCHEMA
    )
    # Sort by table key so that reading one table can skip the data pages of the others.
    with materialized(flattened.sortWithinPartitions(*_TABLE_KEY), "rows") as rows:
        table_schemas = (
            rows.selectExpr(*_TABLE_KEY, "inline_outer(cells)")
            .groupBy(*_TABLE_KEY, "name")
            .agg(F.collect_set("kind").alias("kinds"))
            .groupBy(*_TABLE_KEY)
            .agg(
                F.expr(
                    "map_from_entries(collect_list(if(name IS NULL, NULL, struct(name, kinds)))) AS columns"
                )
            )
        )

        def append_to_table(table_schema: Row) -> None:
            table = get_inferred_table(
                warehouse, table_schema.family, table_schema.table_path
            )
            _evolve_schema(table, table_schema.columns)
            table_df = rows.filter(
                (F.col("family") == table_schema.family)
                & (F.col("table_path") == table_schema.table_path)
            )
            table.append_new(
                _cast_to_table_schema(table_df, table),
                [f"_{name}" for name in RESPONSE_KEYS],
                since="_run_date",
            )

        run_concurrently(warehouse.spark, append_to_table, table_schemas.collect())
        warehouse.table(CATALOG).append_new(
            rows.select(*_TABLE_KEY).distinct(), _TABLE_KEY
        )
    sources.append_new(responses.select(*RESPONSE_KEYS).distinct(), RESPONSE_KEYS)


def compute_column_stats(warehouse: Warehouse) -> DataFrame:
    """Return the data type and the row, non-null and distinct counts for each column of every inferred table."""

    def unpivot_table(entry: Row) -> DataFrame | None:
        table = get_inferred_table(warehouse, entry.family, entry.table_path)
        fields = _get_fields_by_source_name(table)
        if not fields:
            return None
        # Adding zero normalizes -0.0 to 0.0, so the two count as one distinct value.
        stack_args = ", ".join(
            f"{literal(name)}, '{field.dataType.simpleString()}', "
            f"string({identifier(field.name)}{' + 0' if field.dataType == DoubleType() else ''})"
            for name, field in fields.items()
        )
        return table.read().selectExpr(
            *map(literal, entry), f"stack({len(fields)}, {stack_args})"
        )

    column_keys = [*_TABLE_KEY, "column_name", "data_type"]
    empty_df = empty_dataframe(
        warehouse.spark, ", ".join(f"{name} string" for name in (*column_keys, "value"))
    )
    unpivoted_dfs = run_concurrently(
        warehouse.spark, unpivot_table, warehouse.table(CATALOG).read().collect()
    )
    return (
        reduce(
            DataFrame.union, (df for df in unpivoted_dfs if df is not None), empty_df
        )
        .groupBy(*column_keys, "value")
        .count()
        .groupBy(*column_keys)
        .agg(
            F.expr("sum(count) AS table_rows"),
            F.expr("sum(if(value IS NULL, 0, count)) AS cells"),
            F.expr("count(value) AS distinct_values"),
        )
    )


def _sanitize_name(name: str) -> str:
    """Return a name that is unique in Spark and on any file system. Non-standard names get a hash suffix."""
    if re.fullmatch("[a-z][a-z0-9_]{0,99}", name):
        return name
    slug = re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")[:100] or "unnamed"
    return f"{slug}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def _get_fields_by_source_name(table: Table) -> dict[str, StructField]:
    """Return the table's data fields keyed by source JSON name, which is stored in the column comment."""
    fields = table.state().schema if table.exists() else []
    return {
        field.metadata["comment"]: field
        for field in fields
        if not field.name.startswith("_")
    }


def _resolve_common_type(type_names: Iterable[str]) -> str:
    type_names = set(type_names)
    return (
        type_names.pop()
        if len(type_names) == 1
        else "double" if type_names == {"bigint", "double"} else "string"
    )


def _evolve_schema(table: Table, column_types: dict[str, list[str]]) -> None:
    """Create the table or evolve its schema to fit the given columns and their observed types."""
    existing_fields = _get_fields_by_source_name(table)
    fields = dict(existing_fields)
    for name, observed_types in sorted(column_types.items()):
        existing_types = (
            [existing_fields[name].dataType.simpleString()]
            if name in existing_fields
            else []
        )
        fields[name] = StructField(
            _sanitize_name(name),
            _SPARK_TYPES[_resolve_common_type(observed_types + existing_types)],
            metadata={"comment": name},
        )
    schema = StructType([*parse_schema(_LINEAGE_SCHEMA), *fields.values()])
    if not table.exists():
        Table(table.spark, table.folder, schema).create()
    elif any(
        field.dataType != fields[name].dataType
        for name, field in existing_fields.items()
    ):
        table.retype(schema)
    elif len(fields) > len(existing_fields):
        table.evolve(schema)


def _cast_to_table_schema(rows: DataFrame, table: Table) -> DataFrame:
    cast_exprs = (
        f"CAST(try_element_at(texts, {literal(name)}) AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
        for name, field in _get_fields_by_source_name(table).items()
    )
    return rows.selectExpr(
        "*", "map_from_arrays(cells.name, cells.text) AS texts"
    ).selectExpr(
        *(f"{name} AS _{name}" for name in RESPONSE_KEYS),
        "date(run_at) AS _run_date",
        *parse_schema(_POSITION_SCHEMA).names,
        *cast_exprs,
    )
