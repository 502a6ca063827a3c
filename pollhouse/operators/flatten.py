"""Declarative flattening of dirty, nested JSON records into typed structs.

A layout lists the fields of a record. It compiles to a Spark schema that the record is cast to and
a single expression that converts the leaves. A value that does not match the schema is treated as
missing, along with everything nested under it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions import numbers, times, tokens
from pollhouse.functions.json_escapes import unescape_number
from pollhouse.functions.json_values import Json
from pollhouse.functions.sql import (
    all_matching_labels,
    bind,
    first_matching_label,
    identifier,
    struct,
)

ELEMENT = Json("element")

# Default value for missing names and states.
UNKNOWN = "'Unknown'"

# Reasons for rejecting an element, for ``with_rejections``.
REJECT_NO_MEMBERS = {"junk": f"NOT {ELEMENT.has_members}"}
REJECT_NON_OBJECT = {"junk": f"NOT {ELEMENT.is_object}"}
REJECT_MISSING_ID = {"no_id": "record_id IS NULL"}
REJECT_INVALID_NUMBER = {"unreadable_number": "size(record.bad_columns) > 0"}


@dataclass(frozen=True)
class FieldType:
    """Parsing rules for a leaf value, which is cast to ``leaf_type`` and then passed to ``convert``.

    A missing leaf becomes ``default`` unless its field overrides it. With ``strict``, a leaf
    that is present but cannot be converted is reported in ``bad_columns``.
    """

    leaf_type: str
    convert: Callable[[str], str]
    default: str = "NULL"
    strict: bool = False


def wrap_token_converter(convert: Callable[[str], str]) -> Callable[[str], str]:
    """Adapt a converter from ``functions.tokens`` to accept a VARIANT leaf."""
    return (
        lambda leaf: f"if(is_variant_null({leaf}), NULL, {bind('_token', Json(leaf).token, convert('_token'))})"
    )


def _to_boolean(leaf: str) -> str:
    fallback = wrap_token_converter(tokens.boolean)(leaf)
    return f"if(schema_of_variant({leaf}) != 'BOOLEAN', {fallback}, {Json(leaf).cast('boolean')})"


def _time(leaf: str) -> str:
    fallback = wrap_token_converter(tokens.api_time)(leaf)
    fast_path = times.from_whole_unix_seconds(Json(leaf).cast("bigint"))
    return f"if(schema_of_variant({leaf}) != 'BIGINT', {fallback}, {fast_path})"


TEXT = FieldType("variant", lambda leaf: Json(leaf).text, default="''")
BOOLEAN = FieldType("variant", _to_boolean, default="false")
TIME = FieldType("variant", _time)
INTEGER = FieldType(
    "string", lambda leaf: numbers.to_integer(unescape_number(leaf)), strict=True
)
DOUBLE = FieldType(
    "string", lambda leaf: numbers.to_double(unescape_number(leaf)), strict=True
)


@dataclass(frozen=True)
class Field:
    """A leaf field at a dotted ``path``. Its column name is ``name``, defaulting to the path joined by underscores."""

    path: str
    kind: FieldType
    default: str | None = None
    name: str | None = None

    @property
    def column(self) -> str:
        return self.name or self.path.replace(".", "_")


@dataclass(frozen=True)
class ArrayField:
    """An array of objects at a dotted ``path``. Elements that are not objects are read as null."""

    path: str
    layout: Layout

    @property
    def column(self) -> str:
        return self.path.replace(".", "_")


Layout = Sequence[Field | ArrayField]


def prune_layout(layout: Layout, *columns: str) -> Layout:
    """Restrict a layout to the given columns. Pruned fields cost nothing to read."""
    fields_by_column = {field.column: field for field in layout}
    return tuple(fields_by_column[column] for column in columns)


def read_object(value: Json, layout: Layout) -> str:
    """Build a struct expression with the layout's columns (null where missing) and the sorted ``bad_columns``.

    The struct itself is null if the value is not an object.
    """
    return bind("_raw", value.cast(_declared_type(layout)), _convert("_raw", layout))


def with_defaults(record: str, layout: Layout) -> list[str]:
    """Build select expressions for the leaves of a ``read_object`` struct, filling nulls with defaults."""
    return [
        f"coalesce({record}.{field.column}, {field.default or field.kind.default}) AS {field.column}"
        for field in layout
        if isinstance(field, Field)
    ]


def array_entries(value: Json) -> str:
    """Convert the elements of a JSON array to entries for ``read_records``."""
    return f"transform({value.elements}, _element -> {_keyless_entry('_element')})"


def object_entries(value: Json) -> str:
    """Convert the members of a JSON object to entries for ``read_records``."""
    return f"map_entries({value.members})"


def single_entry(value: Json) -> str:
    """Wrap a value, if present, as a single entry for ``read_records``."""
    return f"filter(array({_keyless_entry(value.variant)}), _entry -> _entry.value IS NOT NULL)"


def read_records(df: DataFrame, entries: str, layout: Layout) -> DataFrame:
    """Explode entries into rows with ``element_no``, the map ``key``, the raw ``element`` and the typed ``record``.

    Rows of ``df`` without entries are preserved, with nulls in these columns.
    """
    return (
        df.selectExpr("*", f"posexplode_outer({entries}) AS (element_no, entry)")
        .selectExpr("* EXCEPT (entry)", "entry.key AS key", "entry.value AS element")
        .selectExpr("*", f"explode(array({read_object(ELEMENT, layout)})) AS record")
    )


def read_collection(df: DataFrame, collection: Json, layout: Layout) -> DataFrame:
    """Read an id-to-record map or an array of records with an ``id``, and flag rejected records.

    For a map, the key becomes the ``record_id`` and overrides the record's own ``id``.
    """
    records = read_records(
        df,
        f"coalesce({object_entries(collection)}, {array_entries(collection)})",
        layout,
    )
    non_id_bad_columns = F.array_remove("record.bad_columns", "id")
    records_with_id = records.withColumn(
        "record_id", F.expr(f"if(key IS NULL, record.id, {numbers.to_id('key')})")
    )
    record = (
        F.col("record")
        .withField("id", F.col("record_id"))
        .withField("bad_columns", non_id_bad_columns)
    )
    return with_rejections(
        records_with_id.withColumn("record", record),
        REJECT_NO_MEMBERS | REJECT_MISSING_ID | REJECT_INVALID_NUMBER,
    )


def with_rejections(records: DataFrame, reasons: Mapping[str, str]) -> DataFrame:
    """Add the first matching rejection ``reason`` and, for rejected elements, their ``raw_json``."""
    return records.selectExpr(
        "*", f"if(element IS NULL, NULL, {first_matching_label(reasons)}) AS reason"
    ).selectExpr(
        "*",
        "coalesce(record.bad_columns, array()) AS bad_columns",
        f"if(reason IS NULL, NULL, {ELEMENT.json}) AS raw_json",
    )


def _keyless_entry(value: str) -> str:
    return struct({"key": "CAST(NULL AS string)", "value": value})


def _declared_type(layout: Layout) -> str:
    tree: dict = {}
    for field in layout:
        *parents, leaf = field.path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = (
            field.kind.leaf_type
            if isinstance(field, Field)
            else f"array<{_declared_type(field.layout)}>"
        )
    return _struct_type(tree)


def _struct_type(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    return f"struct<{', '.join(f'{identifier(key)}: {_struct_type(child)}' for key, child in node.items())}>"


def _convert(raw: str, layout: Layout) -> str:
    """Build the expression that converts a raw struct of the declared type to a typed record.

    All leaves of the same field type share one lambda, which keeps the query plan small even for
    wide records.
    """

    def get_field_ref(field: Field | ArrayField) -> str:
        return ".".join([raw, *map(identifier, field.path.split("."))])

    leaf_fields = [field for field in layout if isinstance(field, Field)]
    groups = {}
    values = {}
    error_conditions = {}
    nested_bad_columns = []
    for type_index, field_type in enumerate(
        dict.fromkeys(leaf_field.kind for leaf_field in leaf_fields)
    ):
        group_fields = [
            leaf_field for leaf_field in leaf_fields if leaf_field.kind == field_type
        ]
        groups[f"kind_{type_index}"] = (
            f"transform(array({', '.join(map(get_field_ref, group_fields))}), _leaf -> {field_type.convert('_leaf')})"
        )
        for position, leaf_field in enumerate(group_fields):
            values[leaf_field.column] = f"_read.kind_{type_index}[{position}]"
            if field_type.strict:
                error_conditions[leaf_field.column] = (
                    f"{values[leaf_field.column]} IS NULL AND {get_field_ref(leaf_field)} IS NOT NULL"
                )
    for field in layout:
        if isinstance(field, ArrayField):
            groups[field.column] = (
                f"transform({get_field_ref(field)}, {raw}_item -> {_convert(f'{raw}_item', field.layout)})"
            )
            values[field.column] = f"_read.{field.column}"
            nested_bad_columns.append(
                f"flatten(array_compact(_read.{field.column}.bad_columns))"
            )
    values["bad_columns"] = all_matching_labels(error_conditions)
    if nested_bad_columns:
        bad_column_arrays = ", ".join([values["bad_columns"], *nested_bad_columns])
        values["bad_columns"] = (
            f"sort_array(array_distinct(flatten(array_compact(array({bad_column_arrays})))))"
        )
    return f"if({raw} IS NULL, NULL, {bind('_read', struct(groups), struct(values))})"
