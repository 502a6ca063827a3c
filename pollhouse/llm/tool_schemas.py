"""Validate tool call arguments against each tool's JSON Schema, using only Spark SQL expressions.

Each schema is flattened once per tool into rules keyed by path. Every value in a call's arguments,
at any nesting depth, is then validated against the rule for its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.json_values import Json, parse_object, with_json
from pollhouse.functions.sql import (
    all_matching_labels,
    bind,
    first_matching_label,
    literal,
    literals,
    struct,
)
from pollhouse.operators.joins import lookup

# Supported keywords and the Spark types they are parsed as. Subschemas are kept as JSON strings.
_KEYWORDS = {
    "properties": "map<string, string>",
    **dict.fromkeys(["required", "enum"], "array<string>"),
    **dict.fromkeys(["type", "items", "additionalProperties", "pattern"], "string"),
    **dict.fromkeys(
        ["minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"], "double"
    ),
    **dict.fromkeys(["minLength", "maxLength", "minItems", "maxItems"], "double"),
}
# Keywords that impose no validation constraints.
_ANNOTATIONS = """
    $comment $defs $id $schema default definitions deprecated description examples readOnly title writeOnly
""".split()


def validate_tool_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Canonicalize each call's JSON ``arguments`` and add its validation ``problems``, joining tools on ``name``.

    Canonical JSON has recursively sorted keys, no whitespace and consistent escaping; numbers are
    left as written. Null arguments become an empty object, and anything other than a single JSON
    object becomes a JSON string. For duplicate tool names, the maximum ``parameters`` string is used.

    Possible problems are ``unknown_tool``, ``malformed_arguments``, ``missing_argument``,
    ``unexpected_argument``, ``wrong_type``, ``not_in_enum``, ``out_of_range``, ``wrong_length`` and
    ``pattern_mismatch``. A value whose schema has an unsupported or unparseable keyword is flagged
    as ``unchecked_schema``. Raises if a ``pattern`` is not a valid Java regular expression.
    """
    schemas = (
        tools.groupBy("name")
        .agg(F.coalesce(F.max("parameters"), F.lit("{}")).alias("parameters"))
        .selectExpr("name", f"{_flatten_schema_sql('parameters')} AS tool")
    )
    parsed = Json("parsed")
    joined = with_json(
        lookup(calls, schemas, ["name"], "left"),
        parsed.root,
        parse_object("coalesce(arguments, '{}')"),
    )
    call_errors = all_matching_labels(
        {"unknown_tool": "tool IS NULL", "malformed_arguments": "parsed IS NULL"}
    )
    errors = bind(
        "_schema", "tool.rules[_given.path]", _value_errors_sql(Json("_given.value"))
    )
    arg_errors = f"array_distinct(array_compact(flatten(transform({_flatten_values_sql(parsed)}, _given -> {errors}))))"
    json_string = bind(
        "_list", "to_json(array(arguments))", "substring(_list, 2, length(_list) - 2)"
    )
    return joined.selectExpr(
        "* EXCEPT (arguments, tool, parsed)",
        f"if(parsed IS NULL, {json_string}, {parsed.json}) AS arguments",
        f"if(tool IS NULL OR parsed IS NULL, {call_errors}, {arg_errors}) AS problems",
    )


def _tree_levels_sql(root: str, children: str, depth: str) -> str:
    """Build SQL listing a tree's nodes by level, down to ``depth``. ``children`` lists the children of ``_node``."""
    level = f"flatten(transform(element_at(_tree, -1), _node -> {children}))"
    return f"aggregate(array_repeat(0, {depth}), array(array({root})), (_tree, _step) -> _tree || array({level}))"


def _flatten_schema_sql(schema_json: str) -> str:
    """Build SQL that flattens a schema into ``rules`` keyed by path and computes its ``depth``.

    A path segment is ``.`` plus a hex-encoded property name, ``*`` for additional properties, or ``#`` for items.
    """

    def node_sql(path: str, schema: str) -> str:
        ddl = literal(
            ", ".join(
                f"`{keyword}` {data_type}" for keyword, data_type in _KEYWORDS.items()
            )
        )
        parsed_fields = {
            "rule": f"from_json({schema}, {ddl})",
            "keywords": f"json_object_keys({schema})",
        }
        return struct({"path": path, "text": schema} | parsed_fields)

    def edge_sql(segment: str, schema: str) -> str:
        return struct({"step": segment, "text": schema})

    def wildcard_sql(segment: str, keyword: str, disabled_by: str) -> str:
        return edge_sql(
            literal(segment),
            f"if(array_contains(_node.keywords, '{disabled_by}'), NULL, _node.rule.{keyword})",
        )

    props = f"""transform(map_entries(_node.rule.properties), _at -> {edge_sql("'.' || hex(_at.key)", "_at.value")})"""
    wildcards = wildcard_sql(
        "*", "additionalProperties", "patternProperties"
    ), wildcard_sql("#", "items", "prefixItems")
    edges = f"filter(coalesce({props}, array()) || array({', '.join(wildcards)}), _part -> _part.text IS NOT NULL)"
    children = f"transform({edges}, _part -> {node_sql('_node.path || _part.step', '_part.text')})"
    levels = _tree_levels_sql(
        node_sql("''", schema_json), children, f"regexp_count({schema_json}, '[{{]')"
    )

    parsed_keywords = all_matching_labels(
        {keyword: f"_node.rule.{keyword} IS NOT NULL" for keyword in _KEYWORDS}
    )
    skipped_keywords = f"array_except(_node.keywords, {parsed_keywords} || array({literals(_ANNOTATIONS)}))"
    is_unchecked = f"if(_node.keywords IS NULL, _node.text NOT IN ('true', 'false'), size({skipped_keywords}) > 0)"
    subschema_keywords = "properties", "additionalProperties", "items"
    constraints = {
        keyword: f"_node.rule.{keyword}"
        for keyword in _KEYWORDS
        if keyword not in subschema_keywords
    }
    rule = struct(
        constraints | {"forbidden": "_node.text = 'false'", "unchecked": is_unchecked}
    )
    rules = f"map_from_entries(transform(flatten(_levels), _node -> {struct({'path': '_node.path', 'rule': rule})}))"
    depth = "size(filter(_levels, _level -> size(_level) > 0)) - 1"
    return bind("_levels", levels, struct({"rules": rules, "depth": depth}))


def _flatten_values_sql(arguments: Json) -> str:
    """Build SQL listing each argument ``value`` that has a rule in ``tool``, along with the rule's ``path``."""
    parent = Json("_node.value")
    property_path = "_node.path || '.' || hex(_at.key)"
    path = f"if(map_contains_key(tool.rules, {property_path}), {property_path}, _node.path || '*')"
    member, item = struct({"path": path, "value": "_at.value"}), struct(
        {"path": "_node.path || '#'", "value": "_item"}
    )
    members = (
        f"coalesce(transform(map_entries({parent.members}), _at -> {member}), array())"
    )
    items = f"coalesce(transform({parent.elements}, _item -> {item}), array())"
    children = f"filter({members} || {items}, _child -> map_contains_key(tool.rules, _child.path))"
    return f"""flatten({_tree_levels_sql(struct({"path": "''", "value": arguments.variant}), children, "tool.depth")})"""


def _value_errors_sql(value: Json) -> str:
    """Build SQL for the first ``_schema`` violation in ``value``, plus ``unchecked_schema`` if checks were skipped."""
    number = "if(_value.kind = 'number', try_cast(_value.text AS double), NULL)"
    text = "if(_value.kind = 'string', _value.text, NULL)"
    item_count = f"if(_value.kind = 'list', size({value.elements}), NULL)"
    missing_keys = f"array_except(_schema.required, map_keys({value.members}))"
    error_conditions = {
        "unexpected_argument": "_schema.forbidden",
        "wrong_type": f"NOT {_has_type('_value', '_schema.type')}",
        "missing_argument": f"_value.kind = 'object' AND size({missing_keys}) > 0",
        "not_in_enum": "NOT exists(_schema.enum, _choice -> _choice <=> _value.text)",
        "out_of_range": f"""_schema.minimum > {number} OR _schema.maximum < {number}
            OR _schema.exclusiveMinimum >= {number} OR _schema.exclusiveMaximum <= {number}""",
        "wrong_length": f"""_schema.minLength > length({text}) OR _schema.maxLength < length({text})
            OR _schema.minItems > {item_count} OR _schema.maxItems < {item_count}""",
        "pattern_mismatch": f"NOT regexp_like({text}, _schema.pattern)",
    }
    unchecked_label = first_matching_label({"unchecked_schema": "_schema.unchecked"})
    return f"array({bind('_value', value.token, first_matching_label(error_conditions))}, {unchecked_label})"


def _has_type(token: str, types: str) -> str:
    """Build SQL checking ``token`` against ``types``, a type name or JSON array of names. Nulls propagate."""
    is_integer = f"{token}.kind = 'number' AND try_cast({token}.text AS double) % 1 = 0"
    return f"(contains({types}, replace({token}.kind, 'list', 'array')) OR contains({types}, 'integer') AND {is_integer})"
