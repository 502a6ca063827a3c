"""Small helpers for composing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Quote ``text`` as a string literal. ``$`` is escaped to prevent Spark's ``${...}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literals(texts: Iterable[str]) -> str:
    """Format strings as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, texts))


def identifier(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def matches_fully(text: str, pattern: str) -> str:
    """Check whether ``pattern`` matches all of ``text``, including any trailing newline."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from field names and expressions."""
    return f"named_struct({_format_key_value_args(fields)})"


def mapping(entries: Mapping[str, str]) -> str:
    """Build a map from literal keys and value expressions."""
    return f"map({_format_key_value_args(entries)})"


def _format_key_value_args(entries: Mapping[str, str]) -> str:
    return ", ".join(f"{literal(name)}, {value}" for name, value in entries.items())


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the labels of all true conditions as a sorted array."""
    labels = ", ".join(
        f"if({conditions[label]}, {literal(label)}, NULL)"
        for label in sorted(conditions)
    )
    return f"array_compact(CAST(array({labels}) AS array<string>))"
