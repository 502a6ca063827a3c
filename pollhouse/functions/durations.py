"""Convert ISO 8601 polling frequencies to seconds and cron schedules."""

from __future__ import annotations

from functools import reduce

from pollhouse.functions.sql import literal
from pollhouse.functions.times import DAY, HOUR, MINUTE

YEAR = 365 * DAY
MONTH = 30 * DAY

# Pattern for P[nY][nM][nD][T[nH][nM][nS]], and the seconds per unit of each capture group.
_DURATION_PATTERN = (
    r"\AP(?:(\d+)Y)?(?:(\d+)M)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"
)
_GROUP_SECONDS = (YEAR, MONTH, DAY, HOUR, MINUTE, 1)


def duration_seconds(text: str) -> str:
    """Convert a duration to seconds; null if it is malformed, is zero or overflows 64 bits."""
    terms = [
        f"try_multiply(try_cast('0' || regexp_extract({text}, {literal(_DURATION_PATTERN)}, {group}) AS bigint), {unit}L)"
        for group, unit in enumerate(_GROUP_SECONDS, start=1)
    ]
    total = reduce(lambda acc, term: f"try_add({acc}, {term})", terms)
    return f"nullif({total}, 0)"


def cron_schedule(seconds: str) -> str:
    """Build the cron expression for polling every ``seconds``; null for intervals under one minute.

    Cron only supports steps longer than an hour if they are whole hours. Other such intervals
    produce a four-field expression, so cron rejects them instead of running at the wrong times.
    """
    minutes = f"({seconds} DIV {MINUTE})"
    return f"""CASE
        WHEN {minutes} = 0 THEN NULL
        WHEN {minutes} < 60 THEN concat('*/', {minutes}, ' * * * *')
        WHEN {minutes} = 60 THEN '0 * * * *'
        WHEN {minutes} = 1440 THEN '0 0 * * *'
        WHEN {minutes} % 60 = 0 THEN concat('0 */', {minutes} DIV 60, ' * * *')
        ELSE concat('*/', {minutes}, ' * * *')
    END"""
