"""SQL expressions for numeric parsing and exact integer arithmetic."""

from __future__ import annotations

from pollhouse.functions.sql import matches_fully

NUMERIC_TEXT = r" *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *"
SIGNED_DIGITS = r" *[+-]?[0-9]+ *"
ID_PATTERN = r"[1-9][0-9]{0,17}"

_WITHOUT_EXPONENT = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"


def to_double(text: str) -> str:
    """Parse a numeric string as a double. ``NaN``, ``inf`` and ``1,200`` are treated as invalid and return null."""
    return (
        f"CASE WHEN {matches_fully(text, NUMERIC_TEXT)} THEN CAST({text} AS double) END"
    )


def to_integer(text: str) -> str:
    """Truncate a numeric string to a bigint without floating-point precision loss; null on overflow."""
    magnitude = f"abs({to_double(text)})"
    return f"""CASE
        WHEN {matches_fully(text, _WITHOUT_EXPONENT)} THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN {magnitude} < 0.5D THEN 0L
        WHEN {magnitude} < 1E19D THEN try_cast(try_cast({text} AS decimal(38, 19)) AS bigint)
    END"""


def is_whole(number: str) -> str:
    """Check from its digits alone whether a JSON number is an integer after applying its exponent."""
    digits = f"regexp_replace({number}, '[eE].*|[-.]', '')"
    significant_digits = f"trim(TRAILING '0' FROM {digits})"
    trailing_zeros = f"length({digits}) - length({significant_digits})"
    exponent = (
        f"coalesce(double(nullif(regexp_extract({number}, '[eE](.+)', 1), '')), 0)"
    )
    decimal_places = f"length(regexp_extract({number}, '[.]([0-9]+)', 1))"
    return f"({significant_digits} = '' OR {trailing_zeros} + {exponent} >= {decimal_places})"


def to_id(text: str) -> str:
    """Parse an ID from a name or map key: 1 to 18 digits with no leading zero."""
    return (
        f"CASE WHEN {matches_fully(text, ID_PATTERN)} THEN CAST({text} AS bigint) END"
    )


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite; null for null input."""
    return f"(abs({number}) < double('inf'))"


def widen_to_decimal(integer: str) -> str:
    """Cast a 64-bit integer to decimal to avoid overflow in sums and products."""
    return f"CAST({integer} AS decimal(20, 0))"


def exact_sum(product: str) -> str:
    """Sum products of two 64-bit integers without intermediate overflow; null if the total overflows 64 bits."""
    base = f"{10**19}BD"
    high = f"sum({widen_to_decimal(f'({product}) DIV {base}')})"
    low = f"sum(({product}) % {base})"
    return f"try_cast(try_add(try_multiply({high}, {base}), {low}) AS bigint)"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Divide two integers using exact arithmetic, rounding half away from zero; null on division by zero."""
    numerator, denominator = (
        f"CAST({number} AS decimal(38, 0))"
        for number in (dividend, f"nullif({divisor}, 0)")
    )
    return f"((2 * {numerator} + if({numerator} < 0, -1, 1) * abs({denominator})) DIV (2 * {denominator}))"
