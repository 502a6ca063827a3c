import json

import pytest

from pollhouse.llm.chat import TOOL_CALLS_TYPE, format_chats
from pollhouse.llm.tool_schemas import validate_tool_arguments
from tests.support import create_df, collect_dicts

# All conversations in this file are synthetic test data.
TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
WEATHER_TOOL_SCHEMA = {
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"type": ["string", "null"], "enum": ["C", "F", None]},
        "hours": {"type": "array", "items": {"type": "number"}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
UNSORTED_KEYS_JSON = '{ "z": {"y": 1, "x": "\\u00e9"}, "a": [] }'
ARGUMENT_CASES = {
    '{"days": 2.0, "unit": null, "city": "Zürich", "hours": [1, 2.5]}': [],
    '{"days": 3}': ["missing_argument"],
    None: ["missing_argument"],
    '{"city": 5}': ["wrong_type"],
    '{"city": "a", "days": 1.5}': ["wrong_type"],
    '{"city": "a", "hours": [1, "2"]}': ["wrong_type"],
    '{"city": "a", "days": 8, "unit": "K"}': ["not_in_enum", "out_of_range"],
    '{"city": "a", "é": 1}': ["unexpected_argument"],
    '{"city": "a"} trailing': ["malformed_arguments"],
    "[1]": ["malformed_arguments"],
}


def make_tool_call(call_id, *depends_on, name="free", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(turn, *calls):
    return turn, "assistant", None, list(calls), None


def result(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


def make_text_turn(turn, text, role="user"):
    return turn, role, text, None, None


CONVERSATIONS = {
    1: [
        make_text_turn(0, 'say "hi"\n😀'),
        make_text_turn(0, 'say "hi"\n😀'),
        make_tool_call_turn(
            1,
            make_tool_call("c", "b", "a"),
            make_tool_call("b", "a"),
            make_tool_call("a", arguments=UNSORTED_KEYS_JSON),
        ),
        result(2, "c"),
        make_text_turn(3, "well?"),
        result(4, "a"),
        result(5, "b"),
    ],
    2: [
        make_tool_call_turn(
            0, make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")
        ),
        result(1, "a"),
        result(2, "b"),
        result(3, "c"),
    ],
    3: [
        make_tool_call_turn(0, make_tool_call("a", "nobody", "b")),
        result(1, "b"),
        make_tool_call_turn(2, make_tool_call("b")),
    ],
    4: [
        make_tool_call_turn(0, make_tool_call("a"), make_tool_call("a"), None),
        result(1, "a", "first"),
        result(2, "a", "second"),
        result(3, None),
    ],
    5: [make_tool_call_turn(0, make_tool_call(None, name=None))],
    None: [
        make_text_turn(None, "last"),
        make_text_turn(7, None, role=None),
        make_text_turn(3, "x" * 300_000),
        make_tool_call_turn(4, make_tool_call("a")),
        result(5, "a"),
    ],
} | {
    conv_id: [
        make_tool_call_turn(
            0, make_tool_call("a", name="weather", arguments=arguments)
        ),
        result(1, "a"),
    ]
    for conv_id, arguments in enumerate(ARGUMENT_CASES, 100)
}


@pytest.fixture(scope="module")
def tools(spark):
    return create_df(
        spark,
        "name string, parameters string",
        [("weather", json.dumps(WEATHER_TOOL_SCHEMA)), ("free", None)] * 2,
    )


@pytest.fixture(scope="module")
def transcripts(spark, tools):
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, *turn)
            for conv_id, turns in CONVERSATIONS.items()
            for turn in turns
        ],
    )
    rows = collect_dicts(
        format_chats(
            turns_df.repartition(3).selectExpr("*", "1 AS message", "2 AS at"), tools
        )
    )
    assert len(rows) == len(CONVERSATIONS)
    return {row["conv_id"]: row for row in rows}


def test_orders_calls_by_dependency_and_results_by_call(transcripts):
    arguments = {"a": {"a": [], "z": {"x": "é", "y": 1}}, "b": {}, "c": {}}
    calls = [
        {"arguments": arguments[call_id], "id": call_id, "name": "free"}
        for call_id in "abc"
    ]
    assert json.loads(transcripts[1]["messages"]) == [
        {"content": 'say "hi"\n😀', "role": "user"},
        {"content": None, "role": "assistant", "tool_calls": calls},
        *(
            {"content": "ok", "role": "tool", "tool_call_id": call_id}
            for call_id in "abc"
        ),
        {"content": "well?", "role": "user"},
    ]
    assert [transcripts[1][name] for name in ("n_messages", "n_calls", "valid")] == [
        6,
        3,
        True,
    ]
    assert [
        message.get("tool_call_id")
        for message in json.loads(transcripts[2]["messages"])
    ] == [None, "c", "a", "b"]


def test_json_is_canonical_and_preserves_all_distinct_turns(transcripts):
    for conv_id, row in transcripts.items():
        messages = json.loads(row["messages"])
        assert row["messages"] == json.dumps(
            messages, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        assert (
            len(messages)
            == row["n_messages"]
            == len(set(map(repr, CONVERSATIONS[conv_id])))
        )


def test_reports_validation_problems(transcripts):
    assert {conv_id: row["problems"] for conv_id, row in transcripts.items()} == {
        1: [],
        2: ["dependency_cycle"],
        3: [
            "later_dependency",
            "missing_result",
            "result_before_call",
            "unknown_dependency",
        ],
        4: ["duplicate_call_id", "missing_result", "unlinked_result"],
        5: ["missing_result", "unknown_tool"],
        None: ["missing_role", "missing_turn"],
    } | dict(enumerate(ARGUMENT_CASES.values(), 100))


def test_validates_nested_values_and_reports_unsupported_keywords(spark):
    code_schema = {
        "type": "string",
        "pattern": "^[A-Z]+$",
        "minLength": 3,
        "description": "An airport",
    }
    stop_schema = {
        "type": "object",
        "properties": {"code": code_schema},
        "required": ["code"],
        "additionalProperties": False,
    }
    properties = {
        "trip": {"properties": {"stops": {"items": stop_schema, "maxItems": 2}}},
        "fares": {"additionalProperties": {"exclusiveMinimum": 0}},
        "seat": {"oneOf": [{"type": "string"}]},
        "pair": {"items": [{"type": "string"}]},
    }
    stop_cases = [
        ([{"code": "ZRH"}], []),
        ([{"code": "ZRH"}, {}], ["missing_argument"]),
        ([{"code": 123}], ["wrong_type"]),
        ([None], ["wrong_type"]),
        ([{"code": "zrh"}], ["pattern_mismatch"]),
        ([{"code": "ZR"}], ["wrong_length"]),
        ([{"code": "ZRH"}] * 3, ["wrong_length"]),
        ([{"code": "ZRH", "é": 1}], ["unexpected_argument"]),
    ]
    cases = [
        ({"trip": {"stops": stops}}, problems) for stops, problems in stop_cases
    ] + [
        ({"fares": {"adult": 5, "child": 0}}, ["out_of_range"]),
        ({"seat": 1}, ["unchecked_schema"]),
        ({"pair": [1]}, ["unchecked_schema"]),
        ({"trip.stops": [1]}, []),
    ]
    expected = {json.dumps(arguments): problems for arguments, problems in cases}
    calls_df = create_df(
        spark,
        "name string, arguments string, given string",
        [("book", text, text) for text in expected],
    )
    tools_df = create_df(
        spark,
        "name string, parameters string",
        [("book", json.dumps({"properties": properties}))],
    )
    assert {
        row["given"]: row["problems"]
        for row in collect_dicts(validate_tool_arguments(calls_df, tools_df))
    } == expected


@pytest.mark.parametrize("length", [0, 250])
def test_long_conversation_without_tool_columns_is_split_into_parts(
    spark, tools, length
):
    rows = [(1, turn, "user", str(turn)) for turn in range(length)]
    turns_df = create_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)
    parts = [
        json.loads(row["messages"])
        for row in collect_dicts(format_chats(turns_df, tools, 100).orderBy("part"))
    ]
    assert [message["content"] for part in parts for message in part] == list(
        map(str, range(length))
    )
    assert all(len(part) <= 100 for part in parts)
