"""Export as newline-delimited JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from pollhouse.functions.sql import identifier
from pollhouse.functions.times import from_instant, to_iso


def write_json_lines(df: DataFrame, folder: str) -> StructType:
    """Write ``df`` to a new directory with timestamps as ISO strings in UTC, and return the output schema."""
    iso_columns = {}
    for field in df.schema:
        if isinstance(field.dataType, TimestampNTZType):
            iso_columns[field.name] = F.expr(to_iso(identifier(field.name)))
        elif isinstance(field.dataType, TimestampType):
            iso_columns[field.name] = F.expr(
                to_iso(from_instant(identifier(field.name)))
            )
    output_df = df.withColumns(iso_columns)
    output_df.write.json(folder, ignoreNullFields=False)
    return output_df.schema
