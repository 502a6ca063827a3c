"""Atomic publishing of the standard reports from pinned versions of the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from pollhouse.reports import standard
from pollhouse.session import run_concurrently
from pollhouse.sinks.warehouse import Warehouse

PUBLICATION_TABLE = "published_reports"

# Maps each report name to its builder function and source tables.
REPORTS = {
    "crime_earnings": (standard.crime_earnings, ["crime_rows"]),
    "crimes_with_names": (
        standard.crimes_with_names,
        ["crime_rows", "faction_members", "item_catalog"],
    ),
    "member_activity": (standard.member_activity, ["crime_rows", "faction_members"]),
    "required_items": (standard.required_items, ["crime_rows", "item_catalog"]),
    "crime_overview": (standard.crime_overview, ["crime_rows"]),
}

_ACRONYMS = {"id": "ID", "oc": "OC", "url": "URL"}


def publish_reports(warehouse: Warehouse) -> DataFrame:
    """Write each report to ``report_<name>``, then publish all five atomically.

    Source versions are pinned first to isolate the reports from concurrent loads. Reports already
    built from those versions are skipped, so an interrupted refresh can resume. Returns the
    publication table, with one row per report.
    """
    sources = {
        source for _, report_sources in REPORTS.values() for source in report_sources
    }
    pinned_versions = {
        source: warehouse.table(source).state().version for source in sources
    }

    def write_report(name: str) -> int:
        build_report, report_sources = REPORTS[name]
        table = warehouse.table(f"report_{name}")
        source_versions = {
            source: str(pinned_versions[source]) for source in report_sources
        }
        if not table.exists() or table.state().properties != source_versions:
            inputs = [
                warehouse.table(source).read(pinned_versions[source])
                for source in report_sources
            ]
            table.overwrite(build_report(*inputs), source_versions)
        return table.state().version

    versions = dict(
        zip(
            REPORTS,
            map(str, run_concurrently(warehouse.spark, write_report, REPORTS)),
            strict=True,
        )
    )
    publication = warehouse.table(PUBLICATION_TABLE)
    if not publication.exists() or publication.state().properties != versions:
        summaries = [
            _summarize_report(warehouse, name, int(version))
            for name, version in versions.items()
        ]
        publication.overwrite(reduce(DataFrame.union, summaries), versions)
    return publication.read()


def _summarize_report(warehouse: Warehouse, name: str, version: int) -> DataFrame:
    table = warehouse.table(f"report_{name}")
    sources = ", ".join(
        f"{source}@{source_version}"
        for source, source_version in table.state(version).properties.items()
    )
    return table.read(version).selectExpr(
        f"'{name}' AS report",
        f"{version} AS version",
        f"'{sources}' AS source_versions",
        "count(*) AS row_count",
        "count(DISTINCT faction_id) AS factions",
    )


def read_published_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the latest complete set of published reports, keyed by name. Safe to call during a refresh."""
    versions = warehouse.table(PUBLICATION_TABLE).state().properties
    return {
        name: standard.in_report_order(
            warehouse.table(f"report_{name}").read(int(version)), name
        )
        for name, version in versions.items()
    }


def with_display_names(report: DataFrame) -> DataFrame:
    """Rename columns to human-readable headers, e.g. ``crime_id`` to ``Crime ID``."""
    headers = (
        " ".join(_ACRONYMS.get(word, word.capitalize()) for word in name.split("_"))
        for name in report.columns
    )
    return report.toDF(*headers)
