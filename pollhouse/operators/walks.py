"""Determine which responses of a multi-request run to accept.

A collector iterates over pages or time windows from ``seq`` 1 until a stop condition is met.
Responses can be out of order, missing or past the stopping point, so pagination is reconstructed
from those that arrived. Only aggregations are used, so no run has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.sources.responses import RUN_KEYS

ABSENT = "absent"


def find_pagination_stop(steps: DataFrame) -> DataFrame:
    """Return each run's lowest ``stop_seq`` where no step has ``goes_on`` set, with that response's ``failure``.

    The failure is ``ABSENT`` if the response never arrived. To detect such gaps, each step is
    exploded into the candidate sequence numbers 1, ``seq`` and ``seq + 1``.
    """
    exploded_df = steps.filter("seq >= 1").selectExpr(
        "*", "explode(array_distinct(array(1L, seq, seq + 1L))) AS stop_seq"
    )
    stop_candidates = exploded_df.groupBy(*RUN_KEYS, "stop_seq").agg(
        F.expr("bool_or(seq = stop_seq AND goes_on) AS goes_on"),
        F.expr(
            f"if(bool_or(seq = stop_seq), max(if(seq = stop_seq, failure, NULL)), '{ABSENT}') AS failure"
        ),
    )
    return (
        stop_candidates.filter("NOT goes_on")
        .groupBy(*RUN_KEYS)
        .agg(
            F.min("stop_seq").alias("stop_seq"),
            F.min_by("failure", "stop_seq").alias("failure"),
        )
    )


def follow_pages(responses: DataFrame) -> DataFrame:
    """Return each run's last accepted page as ``last_seq``, or 0 and a ``failure`` if page ``stop_seq`` is unusable."""
    stops = find_pagination_stop(
        responses.selectExpr(
            *RUN_KEYS, "seq", "failure", "failure IS NULL AND has_next AS goes_on"
        )
    )
    return stops.selectExpr(
        *RUN_KEYS,
        "stop_seq",
        "if(failure IS NULL, stop_seq, 0) AS last_seq",
        "concat('page ', stop_seq, ': ', failure) AS failure",
    )


def find_first_occurrences(records: DataFrame) -> DataFrame:
    """Return the ``seq`` of the window in which each ``record_id`` of a run first appears."""
    valid_records = records.filter("record_id IS NOT NULL AND seq >= 1")
    return valid_records.groupBy(*RUN_KEYS, "record_id").agg(F.min("seq").alias("seq"))


def follow_windows(records: DataFrame) -> DataFrame:
    """Return each run's first window with no new ids (``stop_seq``), its ``failure`` and the preceding ``last_seq``."""
    received_windows = records.selectExpr(
        *RUN_KEYS, "seq", "failure", "false AS goes_on"
    )
    windows_with_new_ids = find_first_occurrences(records).selectExpr(
        *RUN_KEYS, "seq", "NULL AS failure", "true AS goes_on"
    )
    return find_pagination_stop(
        received_windows.union(windows_with_new_ids)
    ).selectExpr(
        *RUN_KEYS,
        "stop_seq",
        "stop_seq - 1 AS last_seq",
        "concat('window ', stop_seq, ': ', failure) AS failure",
    )
