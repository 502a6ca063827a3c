"""Convert loosely typed records to typed columns using lenient coercion, strict validation or template defaults."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from pollhouse.errors import SchemaError
from pollhouse.functions import times, tokens
from pollhouse.functions.sql import (
    all_matching_labels,
    bind,
    first_matching_label,
    identifier,
)
from pollhouse.sources.staged import (
    parse_distinct_records,
    get_parsable_records,
    parse_records,
    explode_record_values,
    get_field_value,
)

Converter = Callable[[str], str]


@dataclass(frozen=True)
class _TypeConverters:
    """The converters for one data type and its default expression for required columns."""

    lenient: Converter
    strict: Converter
    plain: Converter
    fill: str


_CONVERTERS_BY_TYPE = {
    "bigint": _TypeConverters(
        tokens.integer_or_boolean, tokens.whole_integer, tokens.integer, "0"
    ),
    "double": _TypeConverters(
        tokens.double_or_boolean, tokens.double_or_boolean, tokens.double, "0"
    ),
    "string": _TypeConverters(tokens.text_or_empty, tokens.text, tokens.text, "''"),
    "boolean": _TypeConverters(tokens.flag, tokens.boolean, tokens.boolean, "false"),
    "timestamp_ntz": _TypeConverters(
        tokens.any_time, tokens.any_time, tokens.iso_time, "staged_at"
    ),
}


def _get_converters(field: StructField) -> _TypeConverters:
    type_name = field.dataType.simpleString()
    if type_name not in _CONVERTERS_BY_TYPE:
        raise SchemaError(
            f"Cannot convert {field.name} to {type_name}; use one of {', '.join(_CONVERTERS_BY_TYPE)}"
        )
    return _CONVERTERS_BY_TYPE[type_name]


def _read_field(field: StructField, convert: Converter) -> str:
    return bind("_token", get_field_value(field.name).token, convert("_token"))


def conform_leniently(staged: DataFrame, schema: StructType) -> DataFrame:
    """Coerce every parsable record to ``schema``, filling nulls in required columns with defaults.

    Raises ``SchemaError`` if a required key is missing from every record, as this suggests the wrong schema.
    """
    _require_keys(staged, [field.name for field in schema if not field.nullable])
    columns = []
    for field in schema:
        converters = _get_converters(field)
        default_expr = "NULL" if field.nullable else converters.fill
        columns.append(
            f"coalesce({_read_field(field, converters.lenient)}, {default_expr}) AS {identifier(field.name)}"
        )
    return get_parsable_records(staged).selectExpr("record_id", *columns)


def _require_keys(staged: DataFrame, keys: list[str]) -> None:
    """Raise if a key is missing from every record. An early record usually has all keys, avoiding a full scan."""
    records = parse_records(staged).filter("content IS NOT NULL")
    presence_checks = [f"{get_field_value(key).variant} IS NOT NULL" for key in keys]
    if not keys or not records.filter(" AND ".join(presence_checks)).isEmpty():
        return
    presence_flags = records.selectExpr(
        *(f"bool_or({condition})" for condition in presence_checks)
    ).first()
    missing_keys = [
        key
        for key, is_present in zip(keys, presence_flags, strict=True)
        if is_present is False
    ]
    if missing_keys:
        raise SchemaError(
            f"No record has the required columns {', '.join(missing_keys)}"
        )


def validate_strictly(staged: DataFrame, schema: StructType) -> DataFrame:
    """Convert each record to ``schema`` with the strict converters, listing failures in ``bad_fields``.

    Unparsable records are retained with ``is_parsable`` set to false. Only invalid records keep ``record_json``.
    """
    columns = [
        f"{_read_field(field, _get_converters(field).strict)} AS {identifier(field.name)}"
        for field in schema
    ]
    needs_value = {
        field.name: get_field_value(field.name).is_given if field.nullable else "true"
        for field in schema
    }
    failure_conditions = {
        name: f"{identifier(name)} IS NULL AND {needs_value[name]}"
        for name in schema.names
    }
    return (
        parse_distinct_records(staged)
        .selectExpr("record_id", *columns, "content", "record_json")
        .selectExpr(
            "* EXCEPT (content)",
            f"{all_matching_labels(failure_conditions)} AS bad_fields",
            "content IS NOT NULL AS is_parsable",
        )
        .withColumn("is_valid", F.expr("is_parsable AND size(bad_fields) = 0"))
        .withColumn("record_json", F.expr("if(is_valid, NULL, record_json)"))
    )


def fill_from_template(
    staged: DataFrame, schema: StructType, template: Mapping[str, object]
) -> DataFrame:
    """Fill missing and null fields from ``template`` and list them in ``filled_fields``.

    Values that are present but fail conversion become null, so defaults never mask invalid data.
    """
    is_missing = {
        name: f"NOT {get_field_value(name).is_given}" for name in schema.names
    }
    columns = []
    for field in schema:
        default = template.get(field.name)
        default_col = F.lit(None if default is None else str(default)).cast(
            field.dataType
        )
        value_col = F.expr(_read_field(field, _get_converters(field).plain))
        columns.append(
            F.when(F.expr(is_missing[field.name]), default_col)
            .otherwise(value_col)
            .alias(field.name)
        )
    return get_parsable_records(staged).select(
        "record_id",
        *columns,
        F.expr(all_matching_labels(is_missing)).alias("filled_fields"),
    )


def parse_timestamp_fields(
    staged: DataFrame, exclude: Collection[str] = ()
) -> DataFrame:
    """Parse fields with "timestamp" in their name as ISO or Unix time, falling back to ``staged_at``."""
    source_expr = first_matching_label(
        {"iso": "from_iso IS NOT NULL", "epoch": "from_epoch IS NOT NULL"},
        otherwise="fallback",
    )
    return (
        explode_record_values(staged)
        .filter(
            F.col("field_name").rlike("(?i)timestamp")
            & ~F.col("field_name").isin(list(exclude))
        )
        .selectExpr(
            "*",
            f"{tokens.iso_time('token')} AS from_iso",
            f"{tokens.positive_unix_time('token')} AS from_epoch",
        )
        .selectExpr(
            "record_id",
            "field_name",
            "coalesce(from_iso, from_epoch, staged_at) AS converted_at",
            f"{source_expr} AS source",
        )
    )


def convert_columns_by_name(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Parse top-level string and numeric columns with "timestamp" in their name, and widen other ints and floats."""
    converted = {}
    for field in df.schema:
        if field.name in exclude:
            continue
        column = identifier(field.name)
        if "timestamp" in field.name.lower() and isinstance(
            field.dataType, StringType | NumericType
        ):
            string_expr = f"string({column})"
            converted[field.name] = F.expr(
                f"coalesce({times.from_iso(string_expr)}, {times.from_unix_seconds(string_expr)})"
            )
        elif isinstance(field.dataType, IntegralType):
            converted[field.name] = F.col(column).cast("bigint")
        elif isinstance(field.dataType, FloatType):
            converted[field.name] = F.col(column).cast("double")
    return df.withColumns(converted)


def coerce_integer_fields(staged: DataFrame, keys: Collection[str]) -> DataFrame:
    """Coerce the fields in ``keys`` to 64-bit integers. Failed conversions become 0 and set ``was_defaulted``."""
    return (
        explode_record_values(staged)
        .filter(F.col("field_name").isin(list(keys)))
        .selectExpr(
            "record_id",
            "field_name",
            f"{tokens.integer_or_boolean('token')} AS converted",
        )
        .selectExpr(
            "record_id",
            "field_name",
            "coalesce(converted, 0) AS int_value",
            "converted IS NULL AS was_defaulted",
        )
    )
