"""Convert logged chat turns with tool calls to canonical JSON transcripts using only Spark expressions.

Each turn has a ``conv_id``, a ``turn`` number, a ``role``, a ``text`` and optional ``tool_calls``.
A turn with the role ``tool`` references its call through ``tool_call_id``. Tool results are
logged in arrival order; the transcript places each result directly after its call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.sql import all_matching_labels, bind
from pollhouse.llm.tool_schemas import validate_tool_arguments
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import (
    max_row_per_key,
    with_position,
    with_range_buckets,
)
from pollhouse.session import Materializer, materialize, scratch_tables

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TURNS_PER_PART = 1000

_CALL_KEY = ["conversation", "id"]
_MAX_TURN = 2**63 - 1

# Kahn's algorithm over one turn's calls: each iteration appends the calls with no pending dependencies.
_READY_CALLS = bind(
    "missing",
    "filter(calls, call -> NOT array_contains(done, call.place)).id",
    "filter(calls, call -> arrays_overlap(call.depends_on, missing) IS NOT TRUE).place",
)
_TOPOLOGICAL_ORDER = f"""aggregate(
    calls, CAST(array() AS array<int>), (done, _) -> if(size(done) = size(calls), done, array_union(done, {_READY_CALLS}))
)"""


def format_chats(
    turns: DataFrame, tools: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Link, order, validate and serialize conversations. ``tools`` has a ``name`` and JSON Schema ``parameters``.

    Returns ``conv_id``, ``part``, ``messages`` (a compact JSON array with sorted keys),
    ``n_messages``, ``n_calls``, the sorted ``problems`` and a ``valid`` flag. Long conversations are
    split into parts of ``turns_per_part`` turns, always keeping a call and its result together.

    Calls follow their ``depends_on`` dependencies and otherwise keep log order. Problems are reported
    without dropping data. In addition to those from ``validate_tool_arguments``, they are:

    - ``missing_result``, ``result_before_call``, ``duplicate_call_id``: an id links its first call and first result;
    - ``unlinked_result``: any other result, which keeps its logged position;
    - ``unknown_dependency``, ``later_dependency``, ``dependency_cycle``: calls blocked by a cycle sort last;
    - ``missing_turn``, ``missing_role``: turns without a number sort last, and a missing role stays null.

    Identical rows are deduplicated, and distinct rows sharing a turn number are kept in deterministic order.
    Null text becomes JSON null, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    with scratch_tables(turns.sparkSession, "chats") as store:
        messages = store(_build_messages(turns))
        calls = store(validate_tool_arguments(_order_tool_calls(messages), tools))
        results = messages.filter("role = 'tool'").selectExpr(
            "conversation",
            "tool_call_id AS id",
            "message AS result",
            "at AS result_at",
            "text AS content",
        )
        linked = store(_join_calls_to_results(calls, results))
        exchanges = _serialize_exchanges(
            messages.join(_number_messages(messages, linked, store), "message"), linked
        )
        parts = exchanges.groupBy(
            "conversation.conv_id", F.expr(f"(number - 1) DIV {turns_per_part} AS part")
        ).agg(
            F.expr(
                "'[' || array_join(sort_array(collect_list(struct(number, json))).json, ',') || ']' AS messages"
            ),
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(problems)))) AS problems"
            ),
        )
        return materialize(
            parts.withColumn("valid", F.size("problems") == 0), "transcripts"
        )


def _build_messages(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add a ``message`` id. ``conv_id`` is wrapped in a struct to make joins null-safe."""
    optional_types = {"tool_calls": TOOL_CALLS_TYPE, "tool_call_id": "string"}
    source_exprs = {
        name: name if name in turns.columns else "NULL" for name in optional_types
    }
    columns = [
        f"CAST({source_exprs[name]} AS {data_type}) AS {name}"
        for name, data_type in optional_types.items()
    ]
    deduped = turns.selectExpr(
        "struct(conv_id) AS conversation", "turn", "role", "text", *columns
    ).distinct()
    return deduped.selectExpr(
        "*",
        f"coalesce(turn, {_MAX_TURN}) AS at",
        "unhex(md5(to_json(struct(*)))) AS message",
    )


def _order_tool_calls(messages: DataFrame) -> DataFrame:
    """Return one row per tool call, where ``place`` is its position in the turn's topological order."""
    indexed_calls = """transform(array_compact(tool_calls), (call, place) -> named_struct(
        'place', place, 'id', call.id, 'name', call.name, 'arguments', call.arguments,
        'depends_on', coalesce(array_compact(call.depends_on), array())
    ))"""
    return (
        messages.filter("size(tool_calls) > 0 AND role IS DISTINCT FROM 'tool'")
        .selectExpr(
            "conversation", "message", "at", f"explode(array({indexed_calls})) AS calls"
        )
        .selectExpr("*", f"explode(array({_TOPOLOGICAL_ORDER})) AS sorted")
        .selectExpr(
            "conversation",
            "message",
            "at",
            "size(calls) AS n_calls",
            "sorted",
            "inline(calls)",
        )
        .selectExpr(
            "* EXCEPT (sorted, n_calls, place)",
            "NOT array_contains(sorted, place) AS in_cycle",
            "coalesce(nullif(array_position(sorted, place), 0), n_calls + place + 1) AS place",
        )
    )


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash-join each id's first call to its first result, and append link and dependency errors to ``problems``."""
    calls = calls.withColumn("call", F.struct("at", "message", "place"))
    first_calls = (
        calls.filter("id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(F.min("call").alias("first_call"))
    )
    first_results = max_row_per_key(results, _CALL_KEY, "~result_at", "result")
    call_results = first_calls.join(
        first_results.hint("shuffle_hash"), _CALL_KEY, "left"
    ).selectExpr(
        "first_call AS call", "true AS is_first", "result", "result_at", "content"
    )
    dependencies = calls.selectExpr("call", "conversation", "explode(depends_on) AS id")
    dependency_flags = (
        lookup(dependencies, first_calls, _CALL_KEY, "left")
        .groupBy("call")
        .agg(
            F.expr("any(first_call IS NULL) AS needs_unknown"),
            F.expr("any(first_call.at > call.at) AS needs_later"),
        )
    )
    problems = all_matching_labels(
        {
            "missing_result": "result IS NULL",
            "result_before_call": "result_at < at",
            "duplicate_call_id": "id IS NOT NULL AND is_first IS NULL",
            "unknown_dependency": "needs_unknown",
            "later_dependency": "needs_later",
            "dependency_cycle": "in_cycle",
        }
    )
    joined = calls.join(call_results, "call", "left").join(
        dependency_flags, "call", "left"
    )
    return joined.selectExpr(
        "message",
        "place",
        "id",
        "name",
        "arguments",
        "result",
        "content",
        f"problems || {problems} AS problems",
    )


def _number_messages(
    messages: DataFrame, linked_calls: DataFrame, store: Materializer
) -> DataFrame:
    """Number the messages in each conversation, excluding linked results. Sorts only keys, not message text."""
    message_keys = messages.select("conversation", "at", "message").join(
        linked_calls.filter("result IS NOT NULL").selectExpr("result AS message"),
        "message",
        "anti",
    )
    bucketed = with_range_buckets(
        message_keys, ["conversation", "at", "message"], "section", store
    )
    return with_position(
        bucketed, ["conversation"], ["at", "message"], "section", "number"
    ).select("message", "number")


def _serialize_exchanges(messages: DataFrame, linked_calls: DataFrame) -> DataFrame:
    """Serialize each turn, followed by its linked tool results, into a ``json`` column."""
    call_json = f"""'{{"arguments":' || arguments || ',' || substring({_json_object("id", "name")}, 2)"""
    result_json = _json_object("content", "'tool' AS role", "id AS tool_call_id")
    step_struct = f"struct(place, {call_json} AS call, if(result IS NULL, NULL, {result_json}) AS result)"
    steps_per_turn = (
        linked_calls.selectExpr("message", "problems", f"{step_struct} AS step")
        .groupBy("message")
        .agg(
            F.expr("sort_array(collect_list(step)) AS steps"),
            F.expr("flatten(collect_set(problems)) AS problems"),
        )
    )
    message_json = _json_object("text AS content", "role")
    unclosed_json = f"left({message_json}, length({message_json}) - 1)"
    json_with_calls = f"""{unclosed_json} || ',"tool_calls":[' || array_join(steps.call, ',') || ']}}'"""
    turn_problems = all_matching_labels(
        {
            "missing_turn": "turn IS NULL",
            "missing_role": "role IS NULL",
            "unlinked_result": "role = 'tool'",
        }
    )
    return messages.join(steps_per_turn, "message", "left").selectExpr(
        "conversation",
        "number",
        f"""CASE WHEN role = 'tool' THEN {_json_object("text AS content", "role", "tool_call_id")}
            WHEN steps IS NULL THEN {message_json} ELSE concat_ws(',', {json_with_calls}, steps.result) END AS json""",
        "1 + zeroifnull(array_size(array_compact(steps.result))) AS n_messages",
        "zeroifnull(array_size(steps)) AS n_calls",
        f"coalesce(problems, array()) || {turn_problems} AS problems",
    )


def _json_object(*fields: str) -> str:
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"
