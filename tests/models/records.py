"""The jobs over staged records and declared schemas, one record or version at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

from tests.models import values as v
from tests.models.values import coalesce


def get_parsable_records(tables: dict, dataset: str | None = None) -> list[dict]:
    rows = [
        row | {"record": v.parse_object(row["record_json"])}
        for row in v.deduplicate(tables["staged_records"], "record_id")
    ]
    return [
        row
        for row in rows
        if row["record"] is not None and dataset in (None, row["dataset"])
    ]


def get_fields_by_version(tables: dict) -> dict[int, list[tuple[str | None, str, str]]]:
    return {
        version["version_id"]: [
            (
                field["name"],
                coalesce(field["type"], "STRING").upper(),
                coalesce(field["mode"], "NULLABLE").upper(),
            )
            for field in version["field_list"] or []
        ]
        for version in tables["schema_versions"]
    }


def _parse_integer_or_boolean(value: object) -> int | None:
    return int(value) if isinstance(value, bool) else v.integer(value)


def _any_time(value: object) -> object:
    return v.iso_time(value) or v.unix_time(value, positive=False)


def conform_fill_defaults(tables: dict) -> Iterator[dict]:
    for row in get_parsable_records(tables, "members"):
        get = row["record"].get
        yield {
            "record_id": row["record_id"],
            "server_timestamp": _any_time(get("server_timestamp")) or row["staged_at"],
            "last_action_timestamp": _any_time(get("last_action_timestamp")),
            "is_in_oc": v.flag(get("is_in_oc")),
            "life_current": _parse_integer_or_boolean(get("life_current")),
            **{
                key: _parse_integer_or_boolean(get(key)) or 0
                for key in ("id", "level", "days_in_faction")
            },
            **{key: v.text(get(key)) or "" for key in ("name", "position")},
        }


def strict_validation(tables: dict) -> Iterator[dict]:
    def whole(value: object) -> int | None:
        is_whole = isinstance(value, v.Number) and v.decimal(value) == int(
            v.decimal(value)
        )
        return v.integer(value) if is_whole or v.is_digit_string(value) else None

    required = {
        "server_timestamp": _any_time,
        "id": whole,
        "name": v.text,
        "difficulty": whole,
        "status": v.text,
        "created_at": _any_time,
    }
    optional = {
        "executed_at": _any_time,
        "slots_user_progress": lambda value: (
            float(value) if isinstance(value, bool) else v.double(value)
        ),
        "rewards_money": whole,
        "is_repeat": lambda value: None if v.text(value) is None else v.flag(value),
    }
    for row in get_parsable_records(tables, "crimes"):
        get = row["record"].get
        typed = {
            key: convert(get(key)) for key, convert in (required | optional).items()
        }
        bad = sorted(
            key
            for key in typed
            if typed[key] is None and (key in required or get(key) is not None)
        )
        yield {
            "record_id": row["record_id"],
            **typed,
            "bad_fields": bad,
            "is_valid": not bad,
        }


def template_fill(tables: dict) -> Iterator[dict]:
    template = {
        "id": (v.integer, None),
        "timestamp": (v.iso_time, None),
        "name": (v.text, ""),
        "value": (v.double, 0.0),
        "status": (v.text, "unknown"),
    }
    for row in get_parsable_records(tables, "readings"):
        filled = sorted(key for key in template if row["record"].get(key) is None)
        typed = {
            key: default if key in filled else read(row["record"][key])
            for key, (read, default) in template.items()
        }
        yield {"record_id": row["record_id"], **typed, "filled_fields": filled}


def conform_named_defaults(tables: dict) -> Iterator[dict]:
    defaults = {
        "server_timestamp": "staged_at",
        "created_at": "staged_at",
        "id": "0",
        "difficulty": "0",
        "name": "Unknown",
        "status": "Unknown",
    }
    fields = get_fields_by_version(tables)
    for (version_id,), batch in v.group_by_key(
        get_parsable_records(tables), "version_id"
    ).items():
        rows = []
        for name in {
            name
            for name, _, mode in fields.get(version_id, [])
            if name is not None and mode == "REQUIRED"
        }:
            nulls = sum(row["record"].get(name) is None for row in batch)
            action = "ok" if not nulls else "filled" if name in defaults else "error"
            action = (
                action
                if any(name in row["record"] for row in batch)
                else "missing_column"
            )
            fill = defaults[name] if action == "filled" else None
            rows.append(
                {
                    "field_name": name,
                    "null_count": nulls,
                    "action": action,
                    "fill_value": fill,
                }
            )
        passes = all(row["action"] in ("ok", "filled") for row in rows)
        yield from (
            row
            | {"version_id": version_id, "records": len(batch), "batch_passes": passes}
            for row in rows
        )


def _iter_declared_values(tables: dict) -> Iterator[tuple[dict, dict, str, str, str]]:
    fields = get_fields_by_version(tables)
    for row in get_parsable_records(tables):
        for name, field_type, mode in fields.get(row["version_id"], []):
            if name is not None:
                yield {"record_id": row["record_id"], "field_name": name}, row[
                    "record"
                ], name, field_type, mode


def record_type_check(tables: dict) -> list[dict]:
    def fits(value: object, field_type: str) -> bool:
        if field_type in v.TEMPORAL_VALIDATORS:
            return not isinstance(value, str) or v.TEMPORAL_VALIDATORS[field_type](
                value
            )
        by_type = {
            "INTEGER": isinstance(value, bool | v.Number) or v.is_digit_string(value),
            "FLOAT": isinstance(value, bool) or v.decimal(value) is not None,
            "BOOLEAN": isinstance(value, bool),
        }
        return by_type.get(field_type, True)

    rows = []
    for place, record, name, field_type, mode in _iter_declared_values(tables):
        if name in record and mode != "REPEATED":
            is_null = record[name] is None
            if mode == "REQUIRED" if is_null else not fits(record[name], field_type):
                rows.append(
                    place
                    | {
                        "field_type": field_type,
                        "rule": "required_null" if is_null else "bad_type",
                    }
                )
    return v.deduplicate(rows, "record_id", "field_name", "field_type", "rule")


def record_mode_check(tables: dict) -> list[dict]:
    rows = []
    for place, record, name, _, mode in _iter_declared_values(tables):
        rules = {
            "required_missing": mode == "REQUIRED" and name not in record,
            "required_null": mode == "REQUIRED" and record.get(name, "") is None,
            "not_a_list": mode == "REPEATED"
            and not isinstance(record.get(name), list | None),
            "null_element": mode == "REPEATED" and None in v.as_list(record.get(name)),
        }
        rows += [place | {"rule": rule} for rule, applies in rules.items() if applies]
    return v.deduplicate(rows, "record_id", "field_name", "rule")


def _explode_field_values(tables: dict) -> list[dict]:
    return [
        row | {"field_name": key, "value": value}
        for row in get_parsable_records(tables)
        for key, value in row["record"].items()
    ]


def temporal_format_census(tables: dict) -> Iterator[dict]:
    strings = [
        row for row in _explode_field_values(tables) if isinstance(row["value"], str)
    ]
    for (dataset, name), rows in v.group_by_key(
        strings, "dataset", "field_name"
    ).items():
        counts = {
            f"{form.lower()}s": sum(test(row["value"]) for row in rows)
            for form, test in v.TEMPORAL_VALIDATORS.items()
        }
        yield {"dataset": dataset, "field_name": name, "strings": len(rows), **counts}


def normalize_timestamps(tables: dict) -> Iterator[dict]:
    for row in _explode_field_values(tables):
        if "timestamp" in row["field_name"].lower():
            readings = {
                "iso": v.iso_time(row["value"]),
                "epoch": v.unix_time(row["value"]),
                "fallback": row["staged_at"],
            }
            source = next(source for source in readings if readings[source])
            yield {
                "record_id": row["record_id"],
                "field_name": row["field_name"],
                "converted_at": readings[source],
                "source": source,
            }


def safe_integers(tables: dict) -> Iterator[dict]:
    keys = (
        "id",
        "level",
        "days_in_faction",
        "life_current",
        "difficulty",
        "rewards_money",
        "currency_id",
        "circulation",
    )
    for row in _explode_field_values(tables):
        if row["field_name"] in keys:
            number = _parse_integer_or_boolean(row["value"])
            yield {
                "record_id": row["record_id"],
                "field_name": row["field_name"],
                "int_value": number or 0,
                "was_defaulted": number is None,
            }


def infer_record_schema(tables: dict) -> Iterator[dict]:
    def type_of(value: object) -> str:
        if isinstance(value, v.Number):
            return "INTEGER" if v.is_json_integer(value) else "FLOAT"
        return "BOOLEAN" if isinstance(value, bool) else "STRING"

    versioned = [
        row for row in get_parsable_records(tables) if row["version_id"] is not None
    ]
    for (version_id,), batch in v.group_by_key(versioned, "version_id").items():
        for name, first in min(batch, key=lambda row: row["record_id"])[
            "record"
        ].items():
            others = [row["record"].get(name) for row in batch]
            conflicts = sum(
                other is not None and type_of(other) != type_of(first)
                for other in others
            )
            yield {
                "version_id": version_id,
                "field_name": name,
                "field_type": type_of(first),
                "mode": "NULLABLE",
                "conflicts": conflicts,
            }


def _sort_versions(versions: list[dict]) -> list[dict]:
    return sorted(
        versions, key=lambda version: (version["proposed_at"], version["version_id"])
    )


def schema_revisions(tables: dict) -> Iterator[dict]:
    """The version log, with the ``shape`` itself in place of its fingerprint."""
    fields = get_fields_by_version(tables)
    for versions in v.group_by_key(tables["schema_versions"], "table_name").values():
        shapes = []
        for version in _sort_versions(versions):
            shape = frozenset(
                field for field in fields[version["version_id"]] if field[0] is not None
            )
            if shapes[-1:] != [shape]:
                names = {field[0] for field in shape}
                before = {field[0] for last in shapes[-1:] for field in last}
                yield {
                    **{
                        column: version[column]
                        for column in ("table_name", "version_id", "proposed_at")
                    },
                    "revision": len(shapes) + 1,
                    "added": sorted(names - before),
                    "removed": sorted(before - names),
                    "is_rollback": shape in shapes,
                    "shape": shape,
                }
                shapes.append(shape)


def table_lifecycle(tables: dict) -> Iterator[dict]:
    types = {
        "STRING": "string",
        "TIME": "string",
        "INTEGER": "bigint",
        "FLOAT": "double",
        "BOOLEAN": "boolean",
    }
    types |= {"TIMESTAMP": "timestamp", "DATETIME": "timestamp_ntz", "DATE": "date"}
    fields = get_fields_by_version(tables)

    def is_sound(version_id: int) -> bool:
        good = {
            name.lower()
            for name, field_type, mode in fields[version_id]
            if re.fullmatch(r"[A-Za-z_]\w*", name or "", re.ASCII)
            and field_type in types
            and mode in ("NULLABLE", "REQUIRED", "REPEATED")
        }
        return len(good) == len(fields[version_id]) > 0

    for (dataset,), rows in v.group_by_key(tables["staged_records"], "dataset").items():
        named = {row["version_id"] for row in rows}
        sound = [
            one
            for one in tables["schema_versions"]
            if one["version_id"] in named and is_sound(one["version_id"])
        ]
        for version in _sort_versions(sound)[-1:]:
            for position, (name, field_type, mode) in enumerate(
                fields[version["version_id"]]
            ):
                yield {
                    "dataset": dataset,
                    "column_no": position,
                    "version_id": version["version_id"],
                    "column_name": name,
                    "data_type": (
                        f"array<{types[field_type]}>"
                        if mode == "REPEATED"
                        else types[field_type]
                    ),
                    "is_required": mode == "REQUIRED",
                    "description": version["field_list"][position]["description"]
                    or None,
                }


MODELS = {
    model.__name__: model
    for model in (
        conform_fill_defaults,
        strict_validation,
        template_fill,
        conform_named_defaults,
        record_type_check,
        record_mode_check,
        temporal_format_census,
        normalize_timestamps,
        safe_integers,
        infer_record_schema,
        table_lifecycle,
    )
}
