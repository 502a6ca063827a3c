"""Greedy assignment of candidates to slots, highest level first, using each candidate at most once per group.

All slots in a level rank the candidates identically, so the n-th slot gets the n-th best
unassigned candidate. This avoids a cross join between slots and candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import with_position, with_range_buckets
from pollhouse.session import Materializer

_LEVEL_KEYS = ["group", "level"]
_ASSIGNMENT_COLUMNS = [*_LEVEL_KEYS, "place", "candidate", "score"]


def assign_greedily(candidates: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the ``candidate`` and ``score`` for each filled slot (``place``, 1-based) per ``group`` and ``level``.

    ``candidates`` has one row per group, level and eligible candidate, with the level's slot count in
    ``places``. Rows are ranked by score descending, then candidate ascending. Iteration n fills every
    group's n-th highest level, so the iteration count is the maximum number of levels in any group.
    """
    sort_order = [F.desc("score"), "candidate"]
    candidates = with_range_buckets(
        candidates, [*_LEVEL_KEYS, *sort_order], "section", materializer
    )
    level_rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("level"))
    )
    candidates = materializer(
        lookup(
            candidates,
            candidates.select(*_LEVEL_KEYS).distinct().withColumn("turn", level_rank),
            _LEVEL_KEYS,
        )
    )
    assignments = (
        candidates.withColumn("place", F.expr("0L"))
        .select(*_ASSIGNMENT_COLUMNS)
        .limit(0)
    )
    for iteration in range(candidates.agg(F.zeroifnull(F.max("turn"))).first()[0]):
        unassigned = candidates.filter(F.col("turn") == iteration + 1).join(
            assignments, ["group", "candidate"], "left_anti"
        )
        ranked = with_position(unassigned, _LEVEL_KEYS, sort_order, "section", "place")
        assignments = assignments.union(
            materializer(ranked.filter("place <= places").select(*_ASSIGNMENT_COLUMNS))
        )
    return assignments
