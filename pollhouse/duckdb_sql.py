"""DuckDB reference queries that define the expected output of the relational jobs.

Each query is named after its job and stored in a ``sql`` directory next to the Spark code. They
are not optimized for scale. The tests compare each job's output with its reference query.
"""

from __future__ import annotations

from pathlib import Path


def get_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name. They reference the input tables by name."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
