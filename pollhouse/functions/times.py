"""Parsing, formatting and arithmetic for UTC timestamps stored as TIMESTAMP_NTZ.

These functions are independent of the session time zone, unlike ``date_trunc``, ``date_format``
and ``timestampdiff``, which first convert their arguments to TIMESTAMP_LTZ.
"""

from __future__ import annotations

from pollhouse.functions.numbers import to_double
from pollhouse.functions.sql import bind, literal, matches_fully

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_UNIX_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_FIRST_MONDAY = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"

# Unix seconds at the start of the year 10000.
_END_SECOND = 253402300800

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = rf"{_HOURS_MINUTES}:[0-5][0-9]"
_ZONE = rf"(?:Z|[+-]{_HOURS_MINUTES})"
_ISO_TIME = rf"{_DATE}(?:[T ]{_TIME}(?:\.[0-9]{{1,6}})?{_ZONE}?)?"


def add_seconds(timestamp: str, seconds: str | int) -> str:
    return f"({timestamp} + make_dt_interval(0, 0, 0, {seconds}))"


def elapsed(start: str, end: str, unit_seconds: float) -> str:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return f"(({end} - {start}) DIV INTERVAL '{unit_seconds}' SECOND)"


def elapsed_micros(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def period_index(timestamp: str, period_seconds: int) -> str:
    """Return the index of the fixed-length period containing ``timestamp``. Weekly periods start on Monday."""
    return elapsed(_FIRST_MONDAY, timestamp, period_seconds)


def period_start(timestamp: str, period_seconds: int) -> str:
    """Truncate ``timestamp`` to the start of its period."""
    return f"({_FIRST_MONDAY} + INTERVAL '{period_seconds}' SECOND * {period_index(timestamp, period_seconds)})"


def to_instant(timestamp: str) -> str:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP_LTZ, as required for watermarks."""
    return f"timestamp_micros({elapsed_micros(_UNIX_EPOCH, timestamp)})"


def from_instant(instant: str) -> str:
    """Convert a TIMESTAMP_LTZ to a UTC TIMESTAMP_NTZ."""
    return f"({_UNIX_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({instant}))"


def from_unix_seconds(text: str, positive_only: bool = False) -> str:
    """Parse a numeric string as Unix seconds, rounded to the microsecond; null outside the years 1 to 9999."""
    exact_seconds = f"if(abs(_seconds) < 1E-7D, 0, CAST({text} AS decimal(18, 6)))"
    is_in_range = f"_seconds > {0 if positive_only else -_END_SECOND} AND _seconds <= {_END_SECOND}"
    return bind(
        "_seconds",
        to_double(text),
        f"if({is_in_range}, {_null_if_out_of_range(add_seconds(_UNIX_EPOCH, exact_seconds))}, NULL)",
    )


def _null_if_out_of_range(timestamp: str) -> str:
    return bind("_time", timestamp, "if(year(_time) BETWEEN 1 AND 9999, _time, NULL)")


def from_whole_unix_seconds(seconds: str) -> str:
    """Convert integer Unix seconds to a timestamp; null if non-positive or after the year 9999."""
    timestamp = f"{_UNIX_EPOCH} + INTERVAL '1' SECOND * _seconds"
    return bind(
        "_seconds",
        seconds,
        f"if(_seconds > 0 AND _seconds < {_END_SECOND}, {timestamp}, NULL)",
    )


def from_iso(text: str) -> str:
    """Parse ``YYYY-MM-DD[(T| )hh:mm:ss[.ffffff][Z|±hh:mm]]`` into a UTC timestamp; null if invalid."""
    local_timestamp = (
        f"try_cast(regexp_replace({text}, {literal(_ZONE + '$')}, '') AS timestamp_ntz)"
    )
    offset = f"int(substr({text}, -5, 2)) * {HOUR} + int(substr({text}, -2)) * {MINUTE}"
    offset_sign = f"substr(substr({text}, 11), -6, 1)"
    utc_shift = f"CASE {offset_sign} WHEN '+' THEN -({offset}) WHEN '-' THEN {offset} ELSE 0 END"
    return f"CASE WHEN {matches_fully(text, _ISO_TIME)} THEN {_null_if_out_of_range(add_seconds(local_timestamp, utc_shift))} END"


def _has_valid_date(text: str, pattern: str) -> str:
    return f"({matches_fully(text, pattern)} AND try_cast(left({text}, 10) AS date) IS NOT NULL)"


def is_date(text: str) -> str:
    """Check whether ``text`` is a valid date in strict ``YYYY-MM-DD`` format."""
    return _has_valid_date(text, _DATE)


def is_time(text: str) -> str:
    """Check whether ``text`` is a valid time in strict ``hh:mm:ss`` format."""
    return matches_fully(text, _TIME)


def is_datetime(text: str) -> str:
    """Check whether ``text`` is a valid datetime in strict ``YYYY-MM-DDThh:mm:ss`` format."""
    return _has_valid_date(text, f"{_DATE}T{_TIME}")


def is_iso_time(text: str) -> str:
    """Check whether ``text`` is in a format supported by ``from_iso``."""
    return _has_valid_date(text, _ISO_TIME)


def to_iso(timestamp: str) -> str:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss``, with six fractional digits unless the fraction is zero."""
    text = f"replace(CAST({timestamp} AS string), ' ', 'T')"
    return f"if(contains({text}, '.'), rpad({text}, 26, '0'), {text})"


def time_of_day(timestamp: str) -> str:
    """Return the time component of the ``to_iso`` string."""
    return f"substring_index({to_iso(timestamp)}, 'T', -1)"
