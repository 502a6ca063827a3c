"""Schema enforcement for incoming batches and compatibility checks for schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from pollhouse.errors import SchemaError
from pollhouse.functions.sql import identifier, literal


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` with ``schema``, matching columns by name and filling missing nullable columns with null.

    Unknown columns, type mismatches and missing required columns raise immediately. A null in a
    required column fails the job that consumes the result, so validation needs no extra scan.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = [
        f"{name} is not in the table"
        for name in actual_types
        if name not in schema.names
    ]
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types and not field.nullable:
            errors.append(f"{field.name} is required")
        elif actual_types.get(field.name, expected_type) != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"The batch does not fit the table: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"{_column_expr(field, field.name in actual_types)} AS {identifier(field.name)}"
            for field in schema
        )
    )


def _column_expr(field: StructField, is_present: bool) -> str:
    if not is_present:
        return f"CAST(NULL AS {field.dataType.simpleString()})"
    if field.nullable:
        return identifier(field.name)
    return f"coalesce({identifier(field.name)}, raise_error({literal(f'Null in required column {field.name}')}))"


def find_breaking_changes(
    old: StructType, new: StructType, has_rows: bool
) -> list[str]:
    """Return breaking changes from ``old`` to ``new`` as sorted ``rule:column`` strings. Column order is ignored."""
    changes = [
        f"required_removed:{field.name}"
        for field in old
        if not field.nullable and field.name not in new.names
    ]
    for field in new:
        if field.name not in old.names:
            violations = {"required_added": has_rows and not field.nullable}
        else:
            old_field = old[field.name]
            violations = {
                "type_changed": old_field.dataType.simpleString()
                != field.dataType.simpleString(),
                "required_relaxed": field.nullable and not old_field.nullable,
            }
        changes += [
            f"{rule}:{field.name}"
            for rule, is_violated in violations.items()
            if is_violated
        ]
    return sorted(changes)
