"""Reference implementations of the jobs that parse text in collector configs and run logs."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from datetime import timedelta
from statistics import mean

from tests.models import values as v
from tests.models.values import coalesce


def _parse_frequency_seconds(frequency: str) -> int | None:
    match = re.fullmatch(
        r"P(\d+Y)?(\d+M)?(\d+D)?(?:T(\d+H)?(\d+M)?(\d+S)?)?", frequency, re.ASCII
    )
    seconds_per_unit = (365 * 86400, 30 * 86400, 86400, 3600, 60, 1)
    total_seconds = (
        sum(
            int(part[:-1]) * seconds
            for part, seconds in zip(match.groups(), seconds_per_unit, strict=True)
            if part
        )
        if match
        else 0
    )
    return v.int64_or_none(total_seconds) or None


def _build_cron_expression(minutes: int) -> str | None:
    special_cases = {0: None, 1440: "0 0 * * *", 60: "0 * * * *"}
    if minutes in special_cases:
        return special_cases[minutes]
    if minutes < 60:
        return f"*/{minutes} * * * *"
    return f"*/{minutes} * * *" if minutes % 60 else f"0 */{minutes // 60} * * *"


def endpoint_schedule(tables: dict) -> Iterator[dict]:
    for config in tables["collector_configs"]:
        for endpoint in v.deduplicate(config["endpoints"] or [], "name"):
            if endpoint["name"]:
                frequency = coalesce(endpoint["frequency"], "PT15M")
                yield {
                    "collector_id": config["collector_id"],
                    "endpoint": endpoint["name"],
                    "frequency": frequency,
                    "interval_seconds": _parse_frequency_seconds(frequency),
                    "cron": _build_cron_expression(
                        (_parse_frequency_seconds(frequency) or 0) // 60
                    ),
                }


def get_completion_logs(tables: dict) -> list[dict]:
    events = [
        event
        for event in v.deduplicate(tables["run_log"], "event_id")
        if event["event_type"] == "endpoint_completion"
    ]
    return sorted(events, key=lambda event: (event["logged_at"], event["event_id"]))


def get_finite_durations(events: list[dict]) -> list[float]:
    return [
        event["duration_seconds"]
        for event in events
        if math.isfinite(coalesce(event["duration_seconds"], math.nan))
    ]


def overdue_endpoints(tables: dict) -> Iterator[dict]:
    intervals = {
        (row["collector_id"], row["endpoint"]): row["interval_seconds"]
        for row in endpoint_schedule(tables)
    }
    last_runs = {
        (event["collector_id"], event["endpoint"]): event["logged_at"]
        for event in get_completion_logs(tables)
    }
    now = max((event["logged_at"] for event in tables["run_log"]), default=None)
    for key in intervals.keys() | last_runs.keys():
        next_run_at = None
        if key not in intervals:
            state = "not_configured"
        elif not intervals[key] or intervals[key] > 1000 * 365 * 86400:
            state = "invalid_frequency"
        elif key not in last_runs:
            state = "never_ran"
        else:
            next_run_at = last_runs[key] + timedelta(seconds=intervals[key])
            state = "overdue" if next_run_at < now else "on_time"
        yield {
            "collector_id": key[0],
            "endpoint": key[1],
            "last_run_at": last_runs.get(key),
            "next_run_at": next_run_at,
            "state": state,
        }


def mask_log_secrets(tables: dict) -> Iterator[dict]:
    key_names_by_collector = {
        config["collector_id"]: config["key_names"]
        for config in tables["collector_configs"]
    }
    for event in v.deduplicate(tables["run_log"], "event_id"):
        if event["error_text"] is not None:
            masked_text = re.sub("key=[^&]+", "key=***", event["error_text"])
            for key_name in filter(
                None, key_names_by_collector.get(event["collector_id"]) or []
            ):
                masked_text = masked_text.replace(key_name, "***")
            masked_text = re.sub("[A-Za-z0-9]{16}", "***", masked_text)
            yield {
                "event_id": event["event_id"],
                "masked_text": masked_text,
                "was_masked": masked_text != event["error_text"],
            }


def _has_duplicate_key(metrics_json: str, name: str) -> bool:
    """Return whether any object in the named field has a duplicate key, in which case its label uses sorted keys."""

    def contains_duplicates(value: object) -> bool:
        if isinstance(value, tuple):
            return len(dict(value)) < len(value) or contains_duplicates(
                list(dict(value).values())
            )
        return any(map(contains_duplicates, v.as_list(value)))

    return contains_duplicates(
        dict(json.loads(metrics_json, object_pairs_hook=tuple))[name]
    )


def run_metric_points(tables: dict) -> Iterator[dict]:
    for event in v.deduplicate(tables["run_log"], "event_id"):
        metrics = v.parse_object(event["metrics"]) or {}
        points = {
            name: value
            for name, value in metrics.items()
            if isinstance(value, bool | v.Number)
        }
        labels = {
            name: coalesce(
                v.text(value),
                v.compact(value, sort_keys=_has_duplicate_key(event["metrics"], name)),
            )
            for name, value in metrics.items()
            if name not in points
        }
        for name, value in points.items():
            yield {
                **{
                    column: event[column]
                    for column in ("event_id", "endpoint", "storage_mode")
                },
                "metric_name": name,
                "point_at": event["logged_at"].replace(microsecond=0),
                "double_value": v.double(value),
                "bool_value": value if isinstance(value, bool) else None,
                "labels": sorted(f"{label}={text}" for label, text in labels.items()),
            }


def run_success_report(tables: dict) -> Iterator[dict]:
    completions = [
        event | {"run_date": event["logged_at"].date()}
        for event in get_completion_logs(tables)
    ]
    for events in v.group_by_key(
        completions, "collector_id", "endpoint", "run_date"
    ).values():
        outcomes = [
            event["success"] for event in events if event["success"] is not None
        ]
        errors = [event["error_text"] for event in events if event["success"] is False]
        upload_sizes = [
            v.at(v.parse_object(event["metrics"]), "upload_size") for event in events
        ]
        yield {
            **{
                column: events[0][column]
                for column in ("collector_id", "endpoint", "run_date")
            },
            "runs": len(events),
            "failures": len(errors),
            "success_rate": sum(outcomes) / len(outcomes) if outcomes else None,
            "mean_seconds": (
                mean(get_finite_durations(events))
                if get_finite_durations(events)
                else None
            ),
            "max_seconds": max(get_finite_durations(events), default=None),
            "rows_uploaded": v.int64_or_none(
                sum(
                    v.integer(size) or 0
                    for size in upload_sizes
                    if v.is_json_integer(size)
                )
            ),
            "last_error": errors[-1] if errors else None,
        }


MODELS = {
    model.__name__: model
    for model in (
        endpoint_schedule,
        overdue_endpoints,
        mask_log_secrets,
        run_metric_points,
        run_success_report,
    )
}
