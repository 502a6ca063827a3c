"""Reports defined as SQL queries with named parameters."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

CRIMES_BY_DIFFICULTY = """
    SELECT faction_id, difficulty,
           count(DISTINCT id) AS crimes,
           count(DISTINCT slots_user_id) AS members,
           max(executed_at) AS last_executed_at
    FROM IDENTIFIER(:crimes)
    WHERE status = :status AND difficulty >= CAST(:min_difficulty AS bigint) AND name != :excluded_name
    GROUP BY faction_id, difficulty
"""

CRIMES_BY_DIFFICULTY_DEFAULTS = {
    "status": "Successful",
    "min_difficulty": "5",
    "excluded_name": "Admiral's Last Toast",
}

# Captures names like `project.dataset.table`. String literals and comments are matched so they can be skipped.
_QUALIFIED_NAME_PATTERN = re.compile(
    r"""(?s)(['"])(?:\\.|.)*?\1|--[^\n]*|/\*.*?\*/|`([^`.]+\.[^`.]+\.[^`.]+)`|`[^`]*`"""
)


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, str],
    resolve_table: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Run a SQL statement that references tables as ``IDENTIFIER(:name)`` and parameters as ``:name``.

    Spark binds values after parsing, which prevents SQL injection. If ``resolve_table`` is provided,
    it is called to load each table referenced by a backtick-quoted three-part name.
    """
    views = {name: f"input_{uuid.uuid4().hex}" for name in tables}
    inputs = {views[name]: table for name, table in tables.items()}

    def replace_with_view(match: re.Match) -> str:
        if not (resolve_table and match[2]):
            return match[0]
        inputs[view := f"input_{uuid.uuid4().hex}"] = resolve_table(match[2])
        return view

    statement = _QUALIFIED_NAME_PATTERN.sub(replace_with_view, statement)
    try:
        for view, table in inputs.items():
            table.createTempView(view)
        return spark.sql(statement, args={**parameters, **views})
    finally:
        for view in inputs:
            spark.catalog.dropTempView(view)
