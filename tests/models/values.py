"""JSON parsing and type conversion helpers for the reference models."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal


@dataclass(frozen=True)
class Number:
    """A JSON number that preserves its source text."""

    written: str


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse(document: str) -> object:
    return json.loads(
        document,
        parse_int=Number,
        parse_float=Number,
        parse_constant=_reject_json_constant,
    )


def parse_object(document: str | None) -> dict | None:
    try:
        value = parse(document or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def compact(value: object, sort_keys: bool = False) -> str:
    if isinstance(value, Number):
        return value.written
    if isinstance(value, list):
        return "[" + ",".join(compact(element, sort_keys) for element in value) + "]"
    if isinstance(value, dict):
        keys = sorted(value) if sort_keys else value
        return (
            "{"
            + ",".join(
                f"{compact(key)}:{compact(value[key], sort_keys)}" for key in keys
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def at(value: object, path: str) -> object:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_list(value: object) -> list:
    return value if isinstance(value, list) else []


def as_dict(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def coalesce(value: object, default: object) -> object:
    return default if value is None else value


def text(value: object) -> str | None:
    if isinstance(value, bool | Number):
        return compact(value)
    return value if isinstance(value, str) else None


def decimal(value: object) -> Decimal | None:
    literal = (text(value) or "").strip(" ")
    return (
        Decimal(literal)
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", literal)
        else None
    )


def int64_or_none(number: int) -> int | None:
    return number if -(2**63) <= number < 2**63 else None


def integer(value: object) -> int | None:
    return None if decimal(value) is None else int64_or_none(int(decimal(value)))


def double(value: object) -> float | None:
    return None if decimal(value) is None else float(decimal(value))


def is_json_integer(value: object) -> bool:
    return isinstance(value, Number) and value.written.lstrip("-").isdigit()


def is_digit_string(value: object) -> bool:
    return isinstance(value, str) and bool(
        re.fullmatch("[+-]?[0-9]+", value.strip(" "))
    )


def parse_id(key: str) -> int | None:
    return int(key) if re.fullmatch("[1-9][0-9]{0,17}", key) else None


def flag(value: object) -> bool:
    if isinstance(value, Number):
        return float(value.written) != 0
    return value is True or (
        isinstance(value, str) and value.lower() in ("true", "1", "yes")
    )


def unix_time(value: object, positive: bool = True) -> datetime | None:
    seconds = decimal(value)
    if seconds is None or (positive and float(seconds) <= 0):
        return None
    try:
        return datetime(1970, 1, 1) + timedelta(
            microseconds=int((seconds * 10**6).to_integral_value(ROUND_HALF_UP))
        )
    except OverflowError:
        return None


def api_time(value: object) -> datetime | None:
    return unix_time(value) if isinstance(value, Number) else None


def _parse_iso_format(value: object, pattern: str, temporal_type: type) -> object:
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
        return None
    try:
        return temporal_type.fromisoformat(value)
    except ValueError:
        return None


def iso_time(value: object) -> datetime | None:
    parsed = _parse_iso_format(
        value,
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?",
        datetime,
    )
    return (
        parsed.astimezone(UTC).replace(tzinfo=None)
        if parsed and parsed.tzinfo
        else parsed
    )


TEMPORAL_VALIDATORS = {
    "DATE": lambda value: _parse_iso_format(value, r"\d{4}-\d\d-\d\d", date)
    is not None,
    "TIME": lambda value: _parse_iso_format(value, r"\d\d:\d\d:\d\d", time) is not None,
    "DATETIME": lambda value: _parse_iso_format(
        value, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", datetime
    )
    is not None,
    "TIMESTAMP": lambda value: iso_time(value) is not None,
}


def deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[column] for column in key_columns): row for row in rows}.values()
    )


def group_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[column] for column in key_columns), []).append(row)
    return groups
