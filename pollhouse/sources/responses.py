"""Deduplicate landed HTTP responses and parse their envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollhouse.functions import tokens
from pollhouse.functions.json_values import Json, is_too_deep, parse_object, with_json
from pollhouse.functions.sql import bind, first_matching_label
from pollhouse.operators.copies import deduplicate

# A run is one poll of an endpoint; its responses are the pages or time windows that it fetched.
RUN_KEYS = ["endpoint", "run_at"]
RESPONSE_KEYS = [*RUN_KEYS, "seq"]

BODY = Json("body")

_DOCUMENT = Json("document")


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Deduplicate responses, parse each payload once and add the envelope columns.

    ``outcome``: no_response, http_error, too_deep (for Spark to parse), malformed, api_error, empty or ok.
    ``is_usable``: whether the outcome is empty or ok.
    ``body``: for a usable response, its ``data`` object if present (sets ``is_wrapped``), otherwise the payload.
    ``has_next``: whether the response links to a next page.
    ``error_code``, ``error_message``: the API error details.
    ``failure``: a log message for an unusable response.
    """
    error = _DOCUMENT["error"]
    data = _DOCUMENT["data"]
    outcome = first_matching_label(
        {
            "no_response": "http_status IS NULL",
            "http_error": "http_status != 200",
            "too_deep": f"document IS NULL AND {is_too_deep('payload')}",
            "malformed": "document IS NULL",
            "api_error": f"{error.variant} IS NOT NULL",
            "ok": f"if({data.is_object}, {data.has_members}, {_DOCUMENT.has_members})",
        },
        otherwise="empty",
    )
    error_code = bind("_code", error["code"].token, tokens.json_integer("_code"))
    error_detail = Json(f"coalesce({error['error'].variant}, {error.variant})")
    error_message = bind("_said", error_detail.token, tokens.string("_said"))
    next_link = bind(
        "_link", _DOCUMENT["_metadata"]["next"].token, tokens.string("_link")
    )
    document = f"if(http_status = 200, {parse_object('payload')}, NULL)"
    return (
        with_json(deduplicate(responses, RESPONSE_KEYS), "document", document)
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr(
            "*",
            "outcome IN ('ok', 'empty') AS is_usable",
            f"if(outcome = 'api_error', {error_code}, NULL) AS error_code",
            f"if(outcome = 'api_error', {error_message}, NULL) AS error_message",
        )
        .selectExpr(
            "* EXCEPT (document)",
            f"is_usable AND {data.is_object} AS is_wrapped",
            f"if(is_usable, if({data.is_object}, {data.variant}, document), NULL) AS body",
            f"coalesce({next_link} != '', false) AS has_next",
            """if(is_usable, NULL, concat_ws(' ', outcome, string(nullif(http_status, 200)),
                string(error_code), error_message)) AS failure""",
        )
    )
