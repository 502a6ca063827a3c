"""Reference models for the jobs that load and profile multiple tables, computed one run at a time."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from datetime import timedelta
from tempfile import TemporaryDirectory

from pollhouse.duckdb_sql import get_statements
from tests.models import responses as r
from tests.models import values as v
from tests.models.values import as_dict, as_list, at
from tests.support import Dataset, append_to_tables

FEEDS = {
    "crimes": r.windowed_crimes,
    "crimes_paged": r.paged_crimes,
    "members": r.members,
    "items": r.items,
    "faction_basic": r.profiles,
    "faction_currency": r.balances,
    "prices": r.prices,
    "users": r.players,
    "legacy_crimes": r.legacy_crimes,
    "keyed_members": r.keyed_members,
}


def _count_rejected_records(feed: str, run: r.Run, loaded_count: int) -> int:
    body = run.body()
    if feed in ("crimes", "crimes_paged"):
        paged_crimes = [
            crime for page in run.pages() for crime in as_list(page.get("crimes"))
        ]
        source_crimes = (
            r.select_windowed_crimes(run)[0] if feed == "crimes" else paged_crimes
        )
        return sum(bool(r.read_crime(run, crime)[1]) for crime in source_crimes)
    if feed == "users":
        return (body is not None) - loaded_count
    if feed == "legacy_crimes":
        return (
            sum(isinstance(entry, dict) for entry in as_dict(body).values())
            - loaded_count
        )
    named_items = [
        item for item in as_dict(at(body, "items")).values() if v.text(at(item, "name"))
    ]
    source_records = {
        "members": as_list(at(body, "members")),
        "items": as_list(at(body, "items")),
        "faction_basic": [at(body, "basic")],
        "faction_currency": [body],
        "prices": [at(body, "points"), *named_items],
        "keyed_members": r.get_latest_by_id(
            [page.get("members") for page in run.pages()]
        ).values(),
    }
    return sum(bool(as_dict(record)) for record in source_records[feed]) - loaded_count


def load_run_log(tables: dict) -> Iterator[dict]:
    for feed, reader in FEEDS.items():
        for run in r.runs(tables, *r.SOURCES[reader]):
            rows = reader(run)
            null_counts = Counter(
                column for row in rows for column, value in row.items() if value is None
            )
            is_truncated = (
                feed == "crimes" and run.body(r.select_windowed_crimes(run)[1]) is None
            )
            errors = {
                "fetch_failed": run.body() is None,
                "incomplete": is_truncated
                or feed in ("crimes_paged", "keyed_members")
                and not run.pages(),
                "no_rows": not rows,
            }
            yield run.key | {
                "feed": feed,
                "row_count": len(rows),
                "rejected_count": _count_rejected_records(feed, run, len(rows)),
                "null_counts": sorted(
                    f"{column}={count}" for column, count in null_counts.items()
                ),
                "error": next(
                    (name for name, applies in errors.items() if applies), None
                ),
            }


def query_configured_tables(tables: dict) -> Iterator[dict]:
    routes = {
        (route["endpoint"], route["run_at"]): route
        for route in r.run_endpoints(tables)
        if route["row_count"]
    }
    loads = [
        (run, feed)
        for feed, reader in FEEDS.items()
        for run in r.runs(tables, *r.SOURCES[reader])
    ]
    targets = {}
    for run, feed in sorted(loads, key=lambda load: (load[0].run_at, load[0].endpoint)):
        if route := routes.get((run.endpoint, run.run_at)):
            table = route["table_name"], feed.removesuffix("_paged")
            targets[table] = (
                targets.get(table, []) if route["storage_mode"] == "append" else []
            ) + FEEDS[feed](run)
    for (table_name, layout), rows in targets.items():
        timestamps = [row.get("server_timestamp") or row["timestamp"] for row in rows]
        recent_cutoff = max(
            row["run_at"] for row in tables["api_responses"]
        ) - timedelta(hours=1)
        recent_count = sum(timestamp >= recent_cutoff for timestamp in timestamps)
        stats = {
            "snapshots": len(set(timestamps)),
            "latest_at": max(timestamps),
            "recent_rows": recent_count,
        }
        yield {
            "table_name": table_name,
            "layout": layout,
            "row_count": len(rows),
        } | stats

    layouts = {
        "crime_rows": "crimes",
        "faction_members": "members",
        "item_catalog": "items",
    }
    unioned = {
        name: [
            row
            for key in targets
            if key[1] == layouts.get(name)
            for row in targets[key]
        ]
        for name in tables
    }
    with TemporaryDirectory() as tmp_dir:
        dataset = Dataset(append_to_tables(tmp_dir, **unioned))
        for name, statement in get_statements().items():
            if name.startswith("report_"):
                summary = {
                    "table_name": name,
                    "layout": "report",
                    "row_count": len(dataset.sql(statement)),
                }
                yield summary | dict.fromkeys(["snapshots", "latest_at", "recent_rows"])


def load_keyed_lists(tables: dict) -> Iterator[dict]:
    page_limits = {
        config["collector_id"]: at(config, "defaults.max_pages")
        for config in tables["collector_configs"]
    }
    sources: dict[str, tuple[str, Callable]] = {
        "crimes": (
            r.CRIMES_ENDPOINT_PATTERN,
            lambda run, record: r.read_crime(run, record)[0],
        ),
        "members": (
            r.MEMBERS_ENDPOINT_PATTERN,
            lambda run, record: r.read_member(run, record)[0],
        ),
        "items": ("v2_world_items", lambda run, record: r.read_items(run, [record])),
    }
    for kind, (pattern, reader) in sources.items():
        for run in r.runs({"api_responses": tables["keyed_responses"]}, pattern):
            limit_seqs = [
                seq
                for seq, page in run.responses.items()
                if page_limits.get(page["collector_id"]) == seq
            ]
            pages = run.pages(min(limit_seqs, default=None))
            for record_id, record in r.get_latest_by_id(
                [page.get(kind, kind == "items" and page) for page in pages]
            ).items():
                if rows := as_dict(record) and reader(
                    run, record | {"id": v.Number(str(record_id))}
                ):
                    yield run.key | {
                        "kind": kind,
                        "id": record_id,
                        "name": rows[0]["name"],
                        "row_count": len(rows),
                    }


def load_any_endpoint(tables: dict) -> Iterator[dict]:
    rows_by_table = defaultdict(list)

    def add_row(family: str, path: str, record: object) -> None:
        def flatten(keys: list[str], value: object) -> dict:
            name = "_".join(keys) if keys else "value"
            if isinstance(value, list) or any(
                re.fullmatch("[0-9]+", key) for key in as_dict(value)
            ):
                for element in as_list(value) or as_dict(value).values():
                    add_row(family, f"{path}/{name}", element)
            elif isinstance(value, dict):
                return dict(
                    cell
                    for key, child in value.items()
                    for cell in flatten([*keys, key], child).items()
                )
            elif value is not None:
                return {name: value}
            return {}

        rows_by_table[family, path].append(flatten([], record))

    for run in r.runs(tables):
        for seq in run.responses:
            if run.body(seq) is not None:
                add_row(
                    re.sub("(?<![^_])[0-9]+(?![^_])", "N", run.endpoint),
                    "$",
                    run.body(seq),
                )

    type_rules = {
        "boolean": (lambda value: isinstance(value, bool), bool),
        "bigint": (
            lambda value: v.is_json_integer(value) and v.integer(value) is not None,
            v.integer,
        ),
        "double": (lambda value: isinstance(value, v.Number), v.double),
        "string": (lambda value: True, v.text),
    }
    for (family, path), rows in rows_by_table.items():
        for name in {name for row in rows for name in row}:
            values = [row[name] for row in rows if name in row]
            data_type = next(
                data_type
                for data_type, (matches, _) in type_rules.items()
                if all(map(matches, values))
            )
            yield {
                "family": family,
                "table_path": path,
                "column_name": name,
                "data_type": data_type,
                "table_rows": len(rows),
                "cells": len(values),
                "distinct_values": len(set(map(type_rules[data_type][1], values))),
            }


MODELS = {
    "load_run_log": load_run_log,
    "query_configured_tables": query_configured_tables,
    "load_keyed_lists": load_keyed_lists,
}
