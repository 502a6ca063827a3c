"""Strict JSON parsing into VARIANT, with accessors for values of any type.

Payloads have inconsistent schemas: the same field may be a number, a string or an array. A typed
``from_json`` cannot distinguish a type mismatch from a missing field; VARIANT can.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pollhouse.functions import json_escapes as escapes
from pollhouse.functions.sql import bind, first_matching_label, literal, struct

# Spark's JSON parser allows 1000 nesting levels; ``parse_object`` uses one for its wrapper array.
MAX_DEPTH = 999

_NON_BRACKET_PATTERN = r""""(?:[^"\\]++|\\.)*+"|[^\[\]{}"]++"""


@dataclass(frozen=True)
class Json:
    """Accessor for the value at ``path`` in the VARIANT expression ``root``. Properties return SQL expressions."""

    root: str
    path: str = "$"

    def __getitem__(self, key: str | int) -> Json:
        return Json(
            self.root,
            f"{self.path}[{key}]" if isinstance(key, int) else f'{self.path}["{key}"]',
        )

    def cast(self, data_type: str) -> str:
        """Cast the value to ``data_type``, with null for any part that cannot be cast."""
        return (
            f"try_variant_get({self.root}, {literal(self.path)}, {literal(data_type)})"
        )

    @property
    def variant(self) -> str:
        """The value as a VARIANT. A missing value is SQL NULL, but a JSON null is not."""
        return self.root if self.path == "$" else self.cast("variant")

    @property
    def elements(self) -> str:
        """The elements of an array; null for any other value."""
        return self.cast("array<variant>")

    @property
    def members(self) -> str:
        """The members of an object as a map; null for any other value."""
        return f"transform_keys({self.cast('map<string, variant>')}, (_key, _) -> {escapes.unescape_text('_key')})"

    @property
    def is_given(self) -> str:
        """Whether the value is present and not JSON null."""
        return f"({self.variant} IS NOT NULL AND NOT is_variant_null({self.variant}))"

    @property
    def is_object(self) -> str:
        return f"({self.cast('struct<>')} IS NOT NULL)"

    @property
    def is_list(self) -> str:
        return f"({self.cast('array<struct<>>')} IS NOT NULL)"

    @property
    def has_members(self) -> str:
        """Whether this is a non-empty object. The members are counted without being copied."""
        return f"coalesce(size({self.cast('map<string, struct<>>')}) > 0, false)"

    @property
    def text(self) -> str:
        """The content of a string, or the original text of a number or boolean; null for any other value."""
        return bind(
            "_text",
            self.cast("string"),
            _scalar_text(f"schema_of_variant({self.variant})", "_text"),
        )

    @property
    def token(self) -> str:
        """A struct of the value's ``kind`` and ``text``, for conversion by ``functions.tokens``.

        The kind is object, list, string, number, boolean or null. Missing values also have kind null.
        """
        type_and_text = struct(
            {"type": f"schema_of_variant({self.variant})", "text": self.cast("string")}
        )
        return bind("_json", type_and_text, _build_token("_json.type", "_json.text"))

    @property
    def member_tokens(self) -> str:
        """The members of an object as a map of tokens; null for any other value."""
        return f"transform_values({self.members}, (_key, _member) -> {Json('_member').token})"

    @property
    def json(self) -> str:
        """The value as compact JSON text, with sorted keys."""
        return escapes.unescape_json(f"to_json({self.variant})")

    def updated(self, changes: str) -> Json:
        """Return this object merged with the map ``changes``, overwriting existing keys."""
        merged = f"map_zip_with({self.cast('map<string, variant>')}, {changes}, (_, _old, _new) -> nvl(_new, _old))"
        return Json(f"to_variant_object({merged})")


def _scalar_text(variant_type: str, text: str) -> str:
    is_container = f"(startswith({text}, '{{') OR startswith({text}, '[')) AND {variant_type} != 'STRING'"
    return f"if({is_container}, NULL, {escapes.unescape_text(text)})"


def _build_token(variant_type: str, text: str) -> str:
    kind_conditions = {
        "null": f"{text} IS NULL",
        "string": f"{variant_type} = 'STRING' AND NOT {escapes.is_escaped_number(text)}",
        "boolean": f"{variant_type} = 'BOOLEAN'",
        "object": f"startswith({variant_type}, 'OBJECT')",
        "list": f"startswith({variant_type}, 'ARRAY')",
    }
    return struct(
        {
            "kind": first_matching_label(kind_conditions, otherwise="number"),
            "text": _scalar_text(variant_type, text),
        }
    )


def parse_object(text: str) -> str:
    """Parse ``text`` as a VARIANT; null unless it is exactly one JSON object.

    Spark's parser ignores content after the first value. To detect it, the text is wrapped in an
    array ending with a sentinel: trailing content either invalidates the array or shifts the sentinel.
    """
    wrapper = Json("_pair")
    return bind(
        wrapper.root,
        f"""try_parse_json(concat('[', {escapes.escape(text)}, ',"{escapes.ESCAPE_MARKER}"]'))""",
        f"if({wrapper[0].is_object} AND {wrapper[1].cast('string')} = '{escapes.ESCAPE_MARKER}', {wrapper[0].variant}, NULL)",
    )


def is_too_deep(text: str) -> str:
    """Check whether ``text`` is an object with balanced brackets that exceeds the depth limit of ``parse_object``."""
    brackets = f"""regexp_replace({text}, {literal(_NON_BRACKET_PATTERN)}, '')"""
    next_depth = "_walk.depth + if(_bracket IN ('{', '['), 1, -1)"
    exceeds_max_depth = f"""aggregate(
        split({brackets}, ''),
        {struct({"depth": "0", "deepest": "0"})},
        (_walk, _bracket) -> {struct({"depth": next_depth, "deepest": "greatest(_walk.deepest, _walk.depth)"})},
        _walk -> _walk.depth = 0 AND _walk.deepest > {MAX_DEPTH}
    )"""
    return f"({text} RLIKE {literal(r'\A\s*[{]')} AND {exceeds_max_depth})"


def with_json(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add column ``name`` from ``value``, an expression using ``parse_object``, parsing each row only once.

    A generator expression prevents Spark from repeating the parse in every downstream filter on
    the column. This also enables duplicate JSON keys (the last value is kept), which Spark only
    supports through a session-level setting.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.selectExpr("*", f"explode(array({value})) AS {name}")


def with_token(df: DataFrame, name: str, value: Json) -> DataFrame:
    """Add ``value.token`` as a column, avoiding lambdas so Spark uses codegen instead of interpreted evaluation."""
    extracted_df = df.selectExpr(
        "*",
        f"schema_of_variant({value.variant}) AS _type",
        f"{value.cast('string')} AS _text",
    )
    return extracted_df.selectExpr(
        "* EXCEPT (_type, _text)", f"{_build_token('_type', '_text')} AS {name}"
    )


def extract_member_json(object_text: str, key: str) -> str:
    """Extract an array or object member of a valid JSON object as compact JSON, preserving key order."""
    entries = f"map_entries(from_json({escapes.escape_always(object_text)}, 'map<string, string>'))"
    matching_entries = (
        f"filter({entries}, _entry -> {escapes.unescape_text('_entry.key')} = {key})"
    )
    return escapes.unescape_json(f"try_element_at({matching_entries}, -1).value")
