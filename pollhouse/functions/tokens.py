"""Convert JSON tokens (see ``Json.token``) to typed values. Values that cannot be converted become null."""

from __future__ import annotations

from pollhouse.functions import numbers, times
from pollhouse.functions.sql import matches_fully

# Strings parsed as true (case-insensitive).
TRUE_WORDS = ("true", "1", "yes")


def is_json_integer(token: str) -> str:
    """Check whether the token is a number of any magnitude with no fractional part or exponent."""
    return f"coalesce({token}.kind = 'number' AND {matches_fully(f'{token}.text', numbers.SIGNED_DIGITS)}, false)"


def text(token: str) -> str:
    """Return the text of any scalar."""
    return f"{token}.text"


def text_or_empty(token: str) -> str:
    """Like ``text``, but return an empty string instead of null."""
    return f"coalesce({text(token)}, '')"


def string(token: str) -> str:
    """Return the content of a JSON string."""
    return f"if({token}.kind = 'string', {token}.text, NULL)"


def json_integer(token: str) -> str:
    """Convert a JSON integer to a bigint; null on overflow."""
    return f"if({is_json_integer(token)}, try_cast({token}.text AS bigint), NULL)"


def integer(token: str) -> str:
    """Convert a number or numeric string to a bigint, truncating any fractional part."""
    return numbers.to_integer(text(token))


def whole_integer(token: str) -> str:
    """Convert an integer-valued number or a string of digits to a bigint, without truncation."""
    is_digits = matches_fully(text(token), numbers.SIGNED_DIGITS)
    is_integral = f"{is_digits} OR if({token}.kind = 'number', {numbers.is_whole(text(token))}, false)"
    return f"if({is_integral}, {integer(token)}, NULL)"


def double(token: str) -> str:
    """Convert a number or numeric string to a double."""
    return numbers.to_double(text(token))


def _boolean_to_int_or(token: str, fallback: str) -> str:
    return f"if({token}.kind = 'boolean', int({token}.text = 'true'), {fallback})"


def integer_or_boolean(token: str) -> str:
    """Like ``integer``, but also convert true to 1 and false to 0."""
    return _boolean_to_int_or(token, integer(token))


def double_or_boolean(token: str) -> str:
    """Like ``double``, but also convert true to 1 and false to 0."""
    return _boolean_to_int_or(token, double(token))


def boolean(token: str) -> str:
    """Convert any scalar to a boolean: true for ``true``, non-zero numbers and ``TRUE_WORDS``."""
    return f"""CASE {token}.kind
        WHEN 'boolean' THEN {token}.text = 'true'
        WHEN 'number' THEN CAST({token}.text AS double) != 0
        WHEN 'string' THEN {matches_fully(text(token), "(?i)" + "|".join(TRUE_WORDS))}
    END"""


def flag(token: str) -> str:
    """Like ``boolean``, but return false instead of null."""
    return f"coalesce({boolean(token)}, false)"


def iso_time(token: str) -> str:
    """Parse an ISO 8601 string as a timestamp."""
    return times.from_iso(text(token))


def positive_unix_time(token: str) -> str:
    """Parse positive Unix seconds from a number or numeric string. The API sends 0 for "never"."""
    return times.from_unix_seconds(text(token), positive_only=True)


def api_time(token: str) -> str:
    """Parse positive Unix seconds, accepting only JSON numbers."""
    return f"if({token}.kind = 'number', {positive_unix_time(token)}, NULL)"


def any_time(token: str) -> str:
    """Parse an ISO 8601 string, or Unix seconds of any sign from a number or numeric string."""
    return f"coalesce({iso_time(token)}, {times.from_unix_seconds(text(token))})"
