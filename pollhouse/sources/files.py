"""File sources: landed responses, JSON Lines with schema inference, and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from pollhouse.functions.times import from_instant
from pollhouse.schemas import get_table_schema


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses landed as JSON Lines, each with its payload stored as a string.

    Malformed payloads are preserved, but a malformed line indicates a corrupt file and fails the read.
    """
    return spark.read.schema(get_table_schema("api_responses")).json(
        folder, mode="FAILFAST"
    )


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines as a flat table, inferring the schema from all records.

    Columns are nullable and boolean, bigint, double or string; nested values remain JSON strings.
    """

    def to_scalar_type(data_type: DataType) -> DataType:
        if isinstance(data_type, BooleanType | LongType):
            return data_type
        return DoubleType() if isinstance(data_type, NumericType) else StringType()

    inferred_schema = spark.read.json(folder, mode="FAILFAST").schema
    schema = StructType(
        [
            StructField(field.name, to_scalar_type(field.dataType))
            for field in inferred_schema
        ]
    )
    return spark.read.schema(schema).json(folder, mode="FAILFAST")


def list_objects(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> DataFrame:
    """Recursively list the path, modification time and size of non-empty files without reading their contents."""
    files = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=name_pattern,
    )
    return files.selectExpr(
        "path AS object_path",
        f"{from_instant('modificationTime')} AS created_at",
        "length AS size_bytes",
    )
