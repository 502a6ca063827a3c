"""Classify landed responses as valid bodies, errors or malformed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollhouse.feeds.loading import append_new_findings
from pollhouse.functions.json_values import extract_member_json
from pollhouse.session import run_concurrently, materialize, materialized
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.responses import RESPONSE_KEYS, parse_envelopes

# Maps each destination table to its outcome filter and the columns stored alongside the response key.
_DESTINATIONS = {
    "response_bodies": ("outcome = 'ok'", ["body_json"]),
    "api_errors": ("outcome = 'api_error'", ["error_code", "error_message"]),
    "transport_errors": ("outcome IN ('no_response', 'http_error')", ["http_status"]),
    "malformed_payloads": ("outcome = 'malformed'", ["raw_text"]),
    "deep_payloads": ("outcome = 'too_deep'", ["raw_text"]),
}


def triage(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Idempotently append each response to the table for its outcome and return one summary row per response."""
    summary_columns = [
        *RESPONSE_KEYS,
        "outcome",
        "is_wrapped",
        "error_code",
        "error_message",
    ]
    unwrapped_json = extract_member_json("payload", "'data'")
    envelopes = parse_envelopes(responses).selectExpr(
        *summary_columns,
        "bigint(octet_length(payload)) AS payload_bytes",
        "http_status",
        f"if(outcome = 'ok', if(is_wrapped, {unwrapped_json}, payload), NULL) AS body_json",
        "if(outcome IN ('malformed', 'too_deep'), payload, NULL) AS raw_text",
    )
    with materialized(envelopes, "triage") as classified:

        def write_destination(table_name: str) -> None:
            condition, columns = _DESTINATIONS[table_name]
            append_new_findings(
                warehouse.table(table_name),
                classified.filter(condition).select(*RESPONSE_KEYS, *columns),
            )

        run_concurrently(warehouse.spark, write_destination, _DESTINATIONS)
        return materialize(
            classified.select(*summary_columns, "payload_bytes"), "outcomes"
        )
