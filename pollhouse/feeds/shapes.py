"""Profile the JSON paths and types in landed bodies to detect schema drift: added, removed or retyped fields."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pollhouse.feeds.bodies import count_paths, parse_valid_body
from pollhouse.operators.copies import deduplicate
from pollhouse.schemas import parse_schema
from pollhouse.sources.responses import RESPONSE_KEYS

_ENDPOINT_FAMILY = "regexp_replace(endpoint, '(?<![^_])[0-9]+(?![^_])', 'N')"
_ROWS_PER_BATCH = 2000


def walk_bodies(
    responses: DataFrame,
    extract_rows: Callable[[dict], Iterable[tuple]],
    row_schema: str,
) -> DataFrame:
    """Apply ``extract_rows`` to each deduplicated usable body, adding the response key and endpoint ``family``.

    The family is the endpoint name with its ids replaced by ``N``.
    """
    payloads = responses.where("http_status = 200 AND payload IS NOT NULL").select(
        *RESPONSE_KEYS, "payload"
    )
    row_type = to_arrow_type(parse_schema(row_schema))
    key_columns = list(RESPONSE_KEYS)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = enumerate(
                parse_valid_body(payload.as_py()) for payload in batch["payload"]
            )
            indexed_rows = (
                (index, row)
                for index, body in bodies
                if body is not None
                for row in extract_rows(body)
            )
            for chunk in batched(indexed_rows, _ROWS_PER_BATCH):
                indices, rows = zip(*chunk, strict=True)
                yield batch.select(key_columns).take(list(indices)).append_column(
                    "found", pa.array(rows, row_type)
                )

    output_schema = StructType(payloads.schema.fields[:-1]).add(
        "found", parse_schema(row_schema)
    )
    extracted = deduplicate(payloads, RESPONSE_KEYS).mapInArrow(
        process_batches, output_schema
    )
    return extracted.selectExpr(
        *RESPONSE_KEYS, f"{_ENDPOINT_FAMILY} AS family", "found.*"
    )


def profile_json_paths(responses: DataFrame) -> DataFrame:
    """Return occurrence and response counts and first and last seen times per endpoint family, path and type."""
    return (
        walk_bodies(
            responses, count_paths, "path string, json_type string, occurrences bigint"
        )
        .groupBy("family", "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.expr("count(*) AS responses"),
            F.min("run_at").alias("first_seen"),
            F.max("run_at").alias("last_seen"),
        )
    )
