"""Reference models for the loads and other jobs over raw API responses, computed one run at a time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import count

from tests.models import values as v
from tests.models.values import as_dict, as_list, at, coalesce

ID_PATTERN = "([1-9][0-9]{0,17})"
CRIMES_ENDPOINT_PATTERN = f"v2_faction_{ID_PATTERN}_crimes"
MEMBERS_ENDPOINT_PATTERN = f"v2_faction_{ID_PATTERN}_members"
ENDPOINT_TYPES = ("crimes", "members", "items", "basic", "currency", "user")


def parse_response_body(response: dict | None) -> dict | None:
    parsed = (
        v.parse_object(response["payload"])
        if response and response["http_status"] == 200
        else None
    )
    return None if parsed is None or "error" in parsed else parsed


@dataclass
class Run:
    endpoint: str
    run_at: datetime
    owner: int | None
    responses: dict[int, dict]

    def body(self, seq: int = 1) -> dict | None:
        payload = parse_response_body(self.responses.get(seq))
        return payload["data"] if isinstance(at(payload, "data"), dict) else payload

    def pages(self, max_pages: int | None = None) -> list[dict]:
        bodies = []
        for seq in count(1):
            if self.body(seq) is None:
                return []
            bodies.append(self.body(seq))
            next_link = at(parse_response_body(self.responses[seq]), "_metadata.next")
            if not (isinstance(next_link, str) and next_link) or seq == max_pages:
                return bodies

    def crimes(self, seq: int) -> list[tuple[int, dict]]:
        keyed_crimes = (
            (v.integer(at(crime, "id")), crime)
            for crime in as_list(at(self.body(seq), "crimes"))
        )
        return [
            (crime_id, crime)
            for crime_id, crime in keyed_crimes
            if crime_id is not None
        ]

    @property
    def key(self) -> dict:
        return {"endpoint": self.endpoint, "run_at": self.run_at}

    @property
    def stamp(self) -> dict:
        return {"faction_id": self.owner, "server_timestamp": self.run_at}


def runs(tables: dict, pattern: str = ".*", mode: str | None = None) -> Iterator[Run]:
    filtered_rows = [
        row for row in tables["api_responses"] if mode in (None, row["fetch_mode"])
    ]
    for (endpoint, run_at), rows in sorted(
        v.group_by_key(filtered_rows, "endpoint", "run_at").items()
    ):
        if match := re.fullmatch(pattern, endpoint):
            yield Run(
                endpoint,
                run_at,
                int(match[1]) if match.groups() else None,
                {row["seq"]: row for row in rows},
            )


class RowBuilder:
    """Builds a row from a record and tracks the numeric columns that fail to parse."""

    def __init__(self, record: object, prefix: str = "") -> None:
        self.record = record
        self.prefix = prefix
        self.row = {}
        self.bad = set()

    def take(
        self, convert: Callable, default: object, paths: str = "", **aliases: str
    ) -> RowBuilder:
        for column, path in (
            {path.replace(".", "_"): path for path in paths.split()} | aliases
        ).items():
            raw = at(self.record, path)
            if (
                convert in (v.integer, v.double)
                and raw is not None
                and convert(raw) is None
            ):
                self.bad.add(self.prefix + column)
            self.row[self.prefix + column] = coalesce(convert(raw), default)
        return self

    def rows(self, extra_columns: dict) -> list[dict]:
        return (
            [self.row | extra_columns] if as_dict(self.record) and not self.bad else []
        )


def read_crime(run: Run, record: object) -> tuple[list[dict], set[str]]:
    def parse_slot(raw_slot: dict | None) -> RowBuilder:
        default = None if raw_slot is None else 0
        builder = (
            RowBuilder(raw_slot, "slots_")
            .take(v.text, "", "position")
            .take(v.api_time, None, "user.joined_at")
        )
        builder.take(
            v.flag, False, "item_requirement.is_reusable item_requirement.is_available"
        )
        builder.take(v.integer, None, "item_requirement.id user.id").take(
            v.double, default, "user.progress"
        )
        return builder.take(
            v.integer, default, "success_chance", crime_pass_rate="checkpoint_pass_rate"
        )

    def parse_item(raw_item: dict | None) -> RowBuilder:
        return RowBuilder(raw_item, "rewards_items_").take(
            v.integer, None, "id quantity"
        )

    crime = (
        RowBuilder(record)
        .take(v.integer, 0, "id difficulty")
        .take(v.text, "Unknown", "name status")
    )
    crime.take(v.api_time, run.run_at, "created_at").take(
        v.text, "", "rewards.payout.type"
    )
    crime.take(
        v.api_time,
        None,
        "planning_at executed_at ready_at expired_at rewards.payout.paid_at",
    )
    crime.take(
        v.integer,
        None,
        "rewards.money rewards.respect rewards.payout.percentage rewards.payout.paid_by",
    )
    raw_slots = as_list(at(record, "slots"))
    raw_items = as_list(at(record, "rewards.items"))
    slots = [parse_slot(raw) for raw in raw_slots if isinstance(raw, dict)]
    items = [parse_item(raw) for raw in raw_items if isinstance(raw, dict)]
    crime.bad.update(*(child.bad for child in slots + items))
    pairs = [
        (slot, item)
        for slot in slots
        for item in (items if raw_items else [parse_item(None)])
    ]
    pairs = pairs if raw_slots else [(parse_slot(None), parse_item(None))]
    return [
        row
        for slot, item in pairs
        for row in crime.rows(slot.row | item.row | run.stamp)
    ], crime.bad


def read_member(run: Run, record: object) -> tuple[list[dict], set[str]]:
    member = RowBuilder(record).take(v.integer, 0, "id level days_in_faction")
    member.take(v.text, "Unknown", "name last_action.status").take(
        v.integer, None, "life.current life.maximum"
    )
    member.take(v.text, "", "revive_setting position last_action.relative")
    member.take(
        v.text, "", "status.description status.details status.state status.until"
    )
    member.take(v.flag, False, "is_revivable is_on_wall is_in_oc has_early_discharge")
    return (
        member.take(v.api_time, run.run_at, "last_action.timestamp").rows(run.stamp),
        member.bad,
    )


def select_windowed_crimes(run: Run) -> tuple[list[dict], int]:
    """Return the crimes deduplicated by ID and the seq where reading stopped: the first window with no new IDs."""
    crimes_by_id = {}
    for seq in count(1):
        new_crimes = {
            crime_id: crime
            for crime_id, crime in run.crimes(seq)
            if crime_id not in crimes_by_id
        }
        if not new_crimes:
            return list(crimes_by_id.values()), seq
        crimes_by_id |= new_crimes


def windowed_crimes(run: Run) -> list[dict]:
    return [
        row
        for crime in select_windowed_crimes(run)[0]
        for row in read_crime(run, crime)[0]
    ]


def paged_crimes(run: Run) -> list[dict]:
    return [
        row
        for page in run.pages()
        for crime in as_list(page.get("crimes"))
        for row in read_crime(run, crime)[0]
    ]


def members(run: Run) -> list[dict]:
    return [
        row
        for record in as_list(at(run.body(), "members"))
        for row in read_member(run, record)[0]
    ]


def get_latest_by_id(collections: list) -> dict[int, object]:
    latest_by_id = {}
    for collection in collections:
        latest_by_id |= {
            v.parse_id(key): record for key, record in as_dict(collection).items()
        }
        latest_by_id |= {
            v.integer(at(record, "id")): record for record in as_list(collection)
        }
    latest_by_id.pop(None, None)
    return latest_by_id


def keyed_members(run: Run) -> list[dict]:
    rows = []
    for member_id, record in get_latest_by_id(
        [page.get("members") for page in run.pages()]
    ).items():
        member = (
            RowBuilder(record)
            .take(v.text, "Unknown", "name")
            .take(v.integer, 0, "level days_in_faction")
        )
        member.take(v.text, "", "position", status="status.state")
        member.take(v.api_time, run.run_at, last_action="last_action.timestamp")
        rows += member.rows(run.stamp | {"member_id": member_id})
    return rows


def items(run: Run) -> list[dict]:
    return read_items(run, as_list(at(run.body(), "items")))


def read_items(run: Run, records: list) -> list[dict]:
    def with_list_unwrapping(convert: Callable) -> Callable:
        return lambda raw: convert(raw[0] if as_list(raw) else raw)

    rows = []
    for record in records:
        item = RowBuilder(record).take(with_list_unwrapping(v.integer), 0, "id")
        item.take(
            v.text,
            "",
            "name description effect requirement image type sub_type details.ammo.name",
        )
        item.take(
            v.text,
            "",
            "value.vendor_country value.vendor_name details.coverage_name details.category",
        )
        item.take(v.flag, False, "is_masked is_tradable is_found_in_city")
        item.take(
            with_list_unwrapping(v.double),
            None,
            "details.coverage_value details.stealth_level",
        )
        int_paths = """value.buy_price value.sell_price value.market_price circulation details.mods details.ammo.id
            details.base_stats.damage details.base_stats.accuracy details.base_stats.armor
            details.ammo.magazine_rounds details.ammo.rate_of_fire_minimum details.ammo.rate_of_fire_maximum"""
        rows += item.take(with_list_unwrapping(v.integer), None, int_paths).rows(
            {"server_timestamp": run.run_at}
        )
    return rows


def profiles(run: Run) -> list[dict]:
    profile = RowBuilder(at(run.body(), "basic")).take(
        v.text, "", "name tag tag_image rank.name"
    )
    profile.take(
        v.integer,
        0,
        "id leader_id respect days_old capacity members best_chain",
        co_leader_id="co-leader_id",
    )
    profile.take(v.integer, 0, "rank.level rank.division rank.position rank.wins").take(
        v.flag, False, "is_enlisted"
    )
    return profile.rows({"server_timestamp": run.run_at})


def balances(run: Run) -> list[dict]:
    return RowBuilder(run.body()).take(v.integer, 0, "points money").rows(run.stamp)


def prices(run: Run) -> list[dict]:
    def parse_quote(record: object) -> RowBuilder:
        return RowBuilder(record).take(
            lambda raw: v.iso_time(raw) or v.unix_time(raw),
            run.run_at,
            server_timestamp="timestamp",
        )

    points = parse_quote(at(run.body(), "points")).take(
        v.double, 0, buy_price="buy", sell_price="sell"
    )
    rows = points.take(v.integer, 0, circulation="total").rows(
        {"currency_id": 1, "name": "Points"}
    )
    for key, record in as_dict(at(run.body(), "items")).items():
        if v.parse_id(key) and v.text(at(record, "name")):
            item = (
                parse_quote(record)
                .take(v.text, "", "name")
                .take(v.double, 0, sell_price="value")
            )
            rows += item.rows(
                {"currency_id": int(key), "buy_price": 0, "circulation": 0}
            )
    return [
        row
        | {
            side: float(round(row[side] * 100)) / 100
            for side in ("buy_price", "sell_price")
        }
        for row in rows
    ]


def players(run: Run) -> list[dict]:
    body = run.body() or {}
    action_ts = at(body, "last_action.timestamp")
    if not all(
        map(
            v.is_json_integer, (body.get("player_id"), body.get("level", v.Number("0")))
        )
    ):
        return []
    if not isinstance(body.get("name"), str) or (
        isinstance(action_ts, str) and not re.fullmatch("[0-9]*", action_ts)
    ):
        return []
    player = RowBuilder(body).take(
        v.unix_time, run.run_at, last_action="last_action.timestamp"
    )
    player.take(
        v.integer,
        0,
        "player_id level energy max_energy nerve max_nerve happy max_happy life max_life",
    )
    player.take(
        v.integer,
        0,
        "money points",
        user_id="player_id",
        chain="chain.current",
        max_chain="chain.maximum",
    )
    player.take(
        v.integer, 0, company_id="job.company_id", faction_id="faction.faction_id"
    )
    player.take(
        v.text,
        "",
        "name gender status.state last_action.status",
        status="status.state",
        job="job.position",
    )
    player.take(
        v.text, "", company_name="job.company_name", faction_name="faction.faction_name"
    )
    unmapped_keys = body.keys() - player.row.keys() - {"timestamp", "extras"}
    extras = sorted(
        f"{key}={v.text(body[key])}"
        for key in unmapped_keys
        if v.text(body[key]) is not None
    )
    return player.rows({"timestamp": run.run_at, "extras": extras})


def legacy_crimes(run: Run) -> list[dict]:
    rows = []
    for key, record in as_dict(run.body()).items():
        crime = (
            RowBuilder(record)
            .take(v.text, "", name="crime_name")
            .take(v.integer, 0, "rewards_money")
        )
        crime.take(
            v.api_time, None, created_at="time_started", executed_at="time_completed"
        )
        participants = as_list(at(record, "participants"))
        if isinstance(record, dict) and v.parse_id(key) and not crime.bad:
            derived = {
                "id": int(key),
                "status": "completed" if v.flag(record.get("success")) else "failed",
                "participant_count": len(participants),
                "participant_ids": ",".join(
                    text for text in map(v.text, participants) if text is not None
                ),
            }
            rows.append(crime.row | run.stamp | derived)
    return rows


SOURCES = {
    windowed_crimes: (CRIMES_ENDPOINT_PATTERN, "window"),
    paged_crimes: (CRIMES_ENDPOINT_PATTERN, "page"),
    members: (MEMBERS_ENDPOINT_PATTERN,),
    keyed_members: (f"v1_faction_{ID_PATTERN}_members",),
    items: ("v2_world_items",),
    profiles: (f"v2_faction_{ID_PATTERN}_basic",),
    balances: (f"v2_faction_{ID_PATTERN}_currency",),
    prices: ("v2_world_currency",),
    players: (f"v2_user_{ID_PATTERN}",),
    legacy_crimes: (f"v1_faction_{ID_PATTERN}_crimes",),
}


def make_append_model(reader: Callable, table: str | None = None) -> Callable:
    return lambda tables: tables.get(table, []) + [
        row for run in runs(tables, *SOURCES[reader]) for row in reader(run)
    ]


def make_replace_model(reader: Callable, table: str | None = None) -> Callable:
    def model(tables: dict) -> list[dict]:
        latest_by_owner = {
            run.owner: rows
            for run in runs(tables, *SOURCES[reader])
            if (rows := reader(run))
        }
        retained_rows = [
            row
            for row in tables.get(table, [])
            if row.get("faction_id") not in latest_by_owner
        ]
        return retained_rows + [
            row for rows in latest_by_owner.values() for row in rows
        ]

    return model


def run_endpoints(tables: dict) -> Iterator[dict]:
    configs = {config["collector_id"]: config for config in tables["collector_configs"]}
    row_counts = {
        (run.endpoint, run.run_at): len(reader(run))
        for reader in SOURCES
        for run in runs(tables, *SOURCES[reader])
    }
    for run in runs(tables):
        if 1 not in run.responses:
            continue
        collector_id = run.responses[1]["collector_id"]
        config = configs.get(collector_id, {})
        entry = {entry["name"]: entry for entry in config.get("endpoints") or []}.get(
            run.endpoint, {}
        )
        tokens = run.endpoint.lower().split("_")
        preferred_tokens = (
            tokens[tokens.index("faction") + 2 :][:1] if "faction" in tokens else []
        )
        endpoint_type = next(
            (token for token in preferred_tokens + tokens if token in ENDPOINT_TYPES),
            None,
        )
        mode = coalesce(entry["storage_mode"], "append") if entry else None
        table_parts = (entry.get("table_name") or "").split(".")
        checks = {
            "not_configured": not entry,
            "no_processor": endpoint_type is None,
            "bad_storage_mode": mode not in ("append", "replace"),
            "missing_key": coalesce(entry.get("api_key"), "default")
            not in (config.get("key_names") or []),
            "missing_url": not entry.get("url"),
            "fetch_failed": run.body() is None,
            "bad_table": len(table_parts) != 3 or "" in table_parts,
        }
        outcome = next(
            (name for name, applies in checks.items() if applies), "dispatched"
        )
        yield run.key | {
            "collector_id": collector_id,
            "endpoint_type": endpoint_type,
            "storage_mode": mode,
            "table_name": entry.get("table_name"),
            "outcome": outcome,
            "row_count": (
                row_counts.get((run.endpoint, run.run_at), 0)
                if outcome == "dispatched"
                else 0
            ),
        }


def classify_responses(tables: dict) -> Iterator[dict]:
    for run in runs(tables):
        for seq, response in run.responses.items():
            payload = response["payload"]
            status = response["http_status"]
            parsed = v.parse_object(payload)
            checks = {
                "no_response": status is None,
                "http_error": status != 200,
                "malformed": parsed is None,
                "api_error": run.body(seq) is None,
                "empty": not run.body(seq),
            }
            outcome = next((name for name, applies in checks.items() if applies), "ok")
            error = parsed["error"] if outcome == "api_error" else None
            yield run.key | {
                "seq": seq,
                "outcome": outcome,
                "is_wrapped": isinstance(
                    at(parse_response_body(response), "data"), dict
                ),
                "error_code": (
                    v.integer(error["code"])
                    if v.is_json_integer(at(error, "code"))
                    else None
                ),
                "error_message": next(
                    (
                        msg
                        for msg in (at(error, "error"), error)
                        if isinstance(msg, str)
                    ),
                    None,
                ),
                "payload_bytes": None if payload is None else len(payload.encode()),
            }


def merge_pages(tables: dict) -> Iterator[dict]:
    page_limits = {
        config["collector_id"]: at(config, "defaults.max_pages")
        for config in tables["collector_configs"]
    }
    for run in runs(tables, mode="page"):
        merged, list_lengths = {}, Counter()
        for page, body in enumerate(
            run.pages(page_limits.get(at(run.responses.get(1), "collector_id"))),
            start=1,
        ):
            for key, value in body.items():
                for element in as_list(value):
                    merged[key, "list", str(list_lengths[key])] = page, element
                    list_lengths[key] += 1
                merged |= {
                    (key, "object", entry): (page, child)
                    for entry, child in as_dict(value).items()
                }
                if page == 1 and not isinstance(value, list | dict):
                    merged[key, "scalar", ""] = page, value
        for (key, kind, entry), (page, value) in merged.items():
            if key != "_metadata":
                yield run.key | {
                    "top_key": key,
                    "kind": kind,
                    "entry": entry,
                    "page": page,
                    "value_json": v.compact(value),
                }


def backfill_progress(tables: dict) -> Iterator[dict]:
    for run in runs(tables, mode="window"):
        seen_ids = set()
        for seq in count(1):
            ids = [crime_id for crime_id, _ in run.crimes(seq)]
            new_ids = set(ids) - seen_ids
            seen_ids |= new_ids
            stop_conditions = {
                "absent": seq not in run.responses,
                "unusable": run.body(seq) is None,
                "empty": not ids,
                "nothing_new": not new_ids,
            }
            yield run.key | {
                "seq": seq,
                "crimes": len(ids),
                "min_id": min(ids, default=None),
                "max_id": max(ids, default=None),
                "new_ids": len(new_ids),
                "total_ids": len(seen_ids),
                "stop_reason": next(
                    (name for name, applies in stop_conditions.items() if applies), None
                ),
            }
            if not new_ids:
                break


def backfill_refetch_list(tables: dict) -> Iterator[dict]:
    collectors = {
        (run.endpoint, run.run_at): run.responses[min(run.responses)]["collector_id"]
        for run in runs(tables)
    }
    urls = {
        (config["collector_id"], entry["name"]): entry["url"]
        for config in tables["collector_configs"]
        for entry in config["endpoints"] or []
    }
    for window in backfill_progress(tables):
        if window["stop_reason"] in ("absent", "unusable"):
            collector_id = collectors[window["endpoint"], window["run_at"]]
            window_end = window["run_at"].replace(microsecond=0) - timedelta(
                weeks=window["seq"] - 1
            )
            end_epoch = (window_end - datetime(1970, 1, 1)) // timedelta(seconds=1)
            url = urls.get((collector_id, window["endpoint"]))
            if url and "key=" not in url:
                url += "&key={API_KEY}" if "?" in url else "?key={API_KEY}"
            yield {
                column: window[column]
                for column in ("endpoint", "run_at", "seq", "stop_reason")
            } | {
                "collector_id": collector_id,
                "window_from": window_end - timedelta(weeks=1),
                "window_to": window_end,
                "request_url": (
                    f"{url}&cat=all&sort=DESC&from={end_epoch - 604800}&to={end_epoch}"
                    if url
                    else None
                ),
            }


def _iter_array_elements(
    tables: dict, pattern: str, key: str
) -> Iterator[tuple[Run, int, int, object]]:
    for run in runs(tables, pattern):
        for seq in run.responses:
            for position, element in enumerate(as_list(at(run.body(seq), key))):
                yield run, seq, position, element


def rejected_records(tables: dict) -> Iterator[dict]:
    for pattern, key, reader in (
        (CRIMES_ENDPOINT_PATTERN, "crimes", read_crime),
        (MEMBERS_ENDPOINT_PATTERN, "members", read_member),
    ):
        for run, seq, position, element in _iter_array_elements(tables, pattern, key):
            bad_columns = reader(run, element)[1]
            if bad_columns or not as_dict(element):
                reason = "unreadable_number" if bad_columns else "junk"
                rejection = {
                    "reason": reason,
                    "bad_columns": sorted(bad_columns),
                    "raw_json": v.compact(element),
                }
                yield run.key | {"seq": seq, "element_no": position} | rejection


def _iter_crime_children(
    tables: dict, path: str, index_column: str
) -> Iterator[tuple[dict, RowBuilder, RowBuilder]]:
    for run, seq, crime_no, crime in _iter_array_elements(
        tables, CRIMES_ENDPOINT_PATTERN, "crimes"
    ):
        for position, child in enumerate(as_list(at(crime, path))):
            if isinstance(child, dict):
                row_key = {
                    "faction_id": run.owner,
                    "run_at": run.run_at,
                    "seq": seq,
                    "crime_no": crime_no,
                    index_column: position,
                }
                parent = (
                    RowBuilder(crime)
                    .take(v.integer, None, crime_id="id")
                    .take(v.text, None, "name")
                )
                yield row_key, parent, RowBuilder(child)


def crime_slots_table(tables: dict) -> Iterator[dict]:
    for row_key, crime, slot in _iter_crime_children(tables, "slots", "slot_no"):
        slot.take(
            v.integer,
            None,
            item_id="item_requirement.id",
            user_id="user.id",
            pass_rate="checkpoint_pass_rate",
        )
        slot.take(v.api_time, None, joined_at="user.joined_at").take(
            v.double, None, progress="user.progress"
        )
        yield row_key | crime.take(v.text, None, "status").row | slot.take(
            v.text, None, "position"
        ).row


def crime_reward_items_table(tables: dict) -> Iterator[dict]:
    for row_key, crime, item in _iter_crime_children(
        tables, "rewards.items", "item_no"
    ):
        crime.take(v.integer, None, money="rewards.money")
        yield row_key | crime.row | item.take(
            v.integer, None, "quantity", item_id="id"
        ).row


def user_inventory(tables: dict) -> Iterator[dict]:
    priced_items = [
        item
        for item in tables["item_catalog"]
        if item["value_market_price"] is not None
    ]
    for run in {
        run.owner: run
        for run in runs(tables, f"v2_user_{ID_PATTERN}")
        if run.body() is not None
    }.values():
        for key, record in as_dict(at(run.body(), "inventory.items")).items():
            if isinstance(record, dict):
                inventory_item = (
                    RowBuilder(record)
                    .take(v.text, "", "name")
                    .take(v.integer, 0, "quantity")
                )
                row = inventory_item.take(v.flag, False, "equipped").row
                price = max(
                    (
                        item["value_market_price"]
                        for item in priced_items
                        if item["id"] == v.parse_id(key)
                    ),
                    default=None,
                )
                market_value = (
                    None if price is None else v.int64_or_none(price * row["quantity"])
                )
                yield row | {
                    "user_id": run.owner,
                    "item_key": f"item_{key}",
                    "run_at": run.run_at,
                    "market_value": market_value,
                }


def payload_shape_drift(tables: dict) -> Iterator[dict]:
    json_types = {
        dict: "object",
        list: "list",
        str: "string",
        v.Number: "number",
        bool: "boolean",
        type(None): "null",
    }

    def iter_path_types(value: object, path: str) -> Iterator[tuple[str, str]]:
        children = [("[]", child) for child in as_list(value)]
        children += [
            (".*" if re.fullmatch("[0-9]+", key) else f".{key}", child)
            for key, child in as_dict(value).items()
        ]
        for segment, child in children:
            yield path + segment, json_types[type(child)]
            yield from iter_path_types(child, path + segment)

    observations_by_shape = {}
    for run in runs(tables):
        family = "_".join(
            "N" if re.fullmatch("[0-9]+", token) else token
            for token in run.endpoint.split("_")
        )
        for seq in run.responses:
            for shape, occurrences in Counter(
                iter_path_types(run.body(seq), "$")
            ).items():
                observations_by_shape.setdefault((family, *shape), []).append(
                    (run.run_at, occurrences)
                )
    for shape, observations in observations_by_shape.items():
        timestamps, counts = zip(*observations, strict=True)
        stats = {
            "occurrences": sum(counts),
            "responses": len(counts),
            "first_seen": min(timestamps),
            "last_seen": max(timestamps),
        }
        yield dict(zip(("family", "path", "json_type"), shape, strict=True)) | stats


def _iter_crime_snapshots(
    tables: dict,
) -> Iterator[tuple[Run, dict[int, tuple[int, dict]]]]:
    """Yield each endpoint's runs, oldest first, with a map of crime ID to (lowest seq, state at that seq)."""
    for run in runs(tables, CRIMES_ENDPOINT_PATTERN):
        snapshot = {}
        for seq in sorted(run.responses, reverse=True):
            for crime_id, crime in run.crimes(seq):
                state = RowBuilder(crime).take(v.text, "Unknown", "name status").row
                snapshot[crime_id] = seq, state | {
                    "faction_id": run.owner,
                    "crime_id": crime_id,
                }
        yield run, snapshot


def stream_dedup_crimes(tables: dict) -> list[dict]:
    first_seen = {}
    for run, snapshot in _iter_crime_snapshots(tables):
        for crime_id, (seq, state) in snapshot.items():
            first_seen.setdefault(
                (run.owner, crime_id),
                state | {"first_run_at": run.run_at, "first_seq": seq},
            )
    return list(first_seen.values())


def upsert_crime_status(tables: dict) -> list[dict]:
    target = {}
    for row in sorted(
        tables["crime_rows"],
        key=lambda row: (row["server_timestamp"], row["status"], row["name"]),
    ):
        state = {
            "faction_id": row["faction_id"],
            "crime_id": row["id"],
            "name": row["name"],
            "status": row["status"],
        }
        target[row["faction_id"], row["id"]] = state | {
            "seen_at": row["server_timestamp"],
            "action": "kept",
        }
    merged = dict(target)
    for run, snapshot in _iter_crime_snapshots(tables):
        for crime_id, (_, state) in snapshot.items():
            stored = target.get((run.owner, crime_id))
            if stored is None or run.run_at > stored["seen_at"]:
                action = (
                    "inserted"
                    if stored is None
                    else "confirmed" if state.items() <= stored.items() else "updated"
                )
                merged[run.owner, crime_id] = state | {
                    "seen_at": run.run_at,
                    "action": action,
                }
    return list(merged.values())


MODELS = {
    "load_crimes": make_replace_model(windowed_crimes, "crime_rows"),
    "load_crimes_paged": make_append_model(paged_crimes),
    "load_members": make_replace_model(members, "faction_members"),
    "load_keyed_members": make_append_model(keyed_members, "member_history"),
    "load_items": make_replace_model(items, "item_catalog"),
    "load_faction_basic": make_append_model(profiles, "faction_basic"),
    "load_faction_currency": make_append_model(balances, "faction_currency"),
    "load_prices": make_append_model(prices),
    "load_users": make_append_model(players),
    "load_legacy_crimes": make_append_model(legacy_crimes),
    "stream_append_currency": make_append_model(balances),
    "stream_replace_members": make_replace_model(members),
    "run_endpoints": run_endpoints,
    "merge_pages": merge_pages,
    "backfill_progress": backfill_progress,
    "backfill_refetch_list": backfill_refetch_list,
    "rejected_records": rejected_records,
    "crime_slots_table": crime_slots_table,
    "crime_reward_items_table": crime_reward_items_table,
    "user_inventory": user_inventory,
    "payload_shape_drift": payload_shape_drift,
    "stream_dedup_crimes": stream_dedup_crimes,
    "upsert_crime_status": upsert_crime_status,
}
