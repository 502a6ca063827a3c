"""The feed definition, which is the extension point for new endpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pollhouse.functions.endpoints import matches_template
from pollhouse.schemas import parse_schema

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """Defines how one endpoint type is loaded into its target table.

    Attributes:
        endpoint: The endpoint name template, such as ``v2_faction_<id>_crimes``.
        schema: The table schema as a DDL string.
        to_records: Transforms parsed responses into records, ending with ``flatten.with_rejections``.
        to_rows: Transforms accepted records into the table's columns plus ``endpoint`` and ``run_at``.
        fetch_mode: If set, the feed only reads responses fetched in this mode.
        walk: A pagination step from ``operators.walks``. If unset, only a run's first response is read.
        pick_winners: Deduplicates a run's records by id, before any are rejected.
        replace_by: None to append every run. Otherwise the latest run replaces the stored rows
            that match on these columns; an empty tuple overwrites the whole table.
        ignored: Rejection reasons that quarantine an element without counting it as a rejected record.
        same_rows_as: The name of another feed with the same row layout, whose tables this feed may share.
    """

    name: str
    endpoint_type: str
    endpoint: str
    table: str
    schema: str
    to_records: Step
    to_rows: Step
    fetch_mode: str | None = None
    walk: Step | None = None
    pick_winners: Step | None = None
    replace_by: tuple[str, ...] | None = None
    ignored: tuple[str, ...] = ("junk",)
    same_rows_as: str | None = None

    @property
    def layout(self) -> str:
        """The name of the feed's row layout."""
        return self.same_rows_as or self.name

    @property
    def columns(self) -> StructType:
        return parse_schema(self.schema)

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus run lineage columns, which are null for rows that predate the first load.

        ``_run_date`` is included because Spark pushes Parquet filters down for dates but not for ``timestamp_ntz``.
        """
        return parse_schema(
            f"{self.schema}, _endpoint string, _run_at timestamp_ntz, _run_date date"
        )

    @property
    def scope(self) -> str:
        """A SQL predicate matching all responses in this feed's runs."""
        endpoint_filter = matches_template("endpoint", self.endpoint)
        return (
            f"{endpoint_filter} AND fetch_mode = '{self.fetch_mode}'"
            if self.fetch_mode
            else endpoint_filter
        )

    @property
    def condition(self) -> str:
        """A SQL predicate matching the responses this feed reads."""
        return f"{self.scope} AND {'seq >= 1' if self.walk else 'seq = 1'}"
