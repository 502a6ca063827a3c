"""Idempotent appends of staged records, deduplicated by client-supplied insert ID."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollhouse.operators.sequences import top_n_per_key
from pollhouse.sinks.table import Table

# Clients reuse row_id on retries. A record without one is treated as a separate insert, keyed by record_id.
_FALLBACK_INSERT_KEY = "if(row_id IS NULL, record_id, NULL)"


def append_inserts(table: Table, staged: DataFrame) -> bool:
    """Append the earliest record for each insert key not already in the table. Return whether rows were written."""
    keyed = staged.selectExpr("*", f"{_FALLBACK_INSERT_KEY} AS own_insert")
    deduplicated = top_n_per_key(
        keyed, ["dataset", "row_id", "own_insert"], ["staged_at", "record_id"]
    )
    return table.append_new(
        deduplicated.drop("own_insert"), ["dataset", "row_id", _FALLBACK_INSERT_KEY]
    )
