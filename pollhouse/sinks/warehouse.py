"""A warehouse directory of named tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollhouse.session import new_scratch_path
from pollhouse.sinks.table import Table

_DESCRIBE_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_no": pa.int32(),
        "column_name": pa.string(),
        "data_type": pa.string(),
        "is_required": pa.bool_(),
        "description": pa.string(),
    }
)


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under ``folder``, on any file system that Spark supports."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None = None) -> Warehouse:
        """Open the warehouse in ``folder``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, folder or new_scratch_path(spark, "warehouse"))

    def location(self, name: str) -> str:
        """Return the table directory, escaping ``name`` into a single safe path segment."""
        segment = quote(name, safe="")
        if not segment[:1].isalnum():
            segment = f"+{segment}"
        return f"{self.folder.rstrip('/')}/{segment}"

    def table(
        self,
        name: str,
        initial_schema: StructType | None = None,
        max_rows_per_file: int | None = None,
    ) -> Table:
        return Table(self.spark, self.location(name), initial_schema, max_rows_per_file)

    def describe(self, names: Iterable[str]) -> DataFrame:
        """Return one row per column of the named tables. Raise if a table is missing."""
        columns = [
            (
                name,
                index,
                field.name,
                field.dataType.simpleString(),
                not field.nullable,
                field.metadata.get("comment"),
            )
            for name in names
            for index, field in enumerate(self.table(name).state().schema)
        ]
        rows = [
            dict(zip(_DESCRIBE_SCHEMA.names, column, strict=True)) for column in columns
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(rows, _DESCRIBE_SCHEMA))

    def drop(self, names: Iterable[str]) -> None:
        """Drop the named tables. If any is missing, raise before dropping anything."""
        tables = [self.table(name) for name in dict.fromkeys(names)]
        for table in tables:
            table.state()
        for table in tables:
            table.drop()
