"""Traverse arbitrarily nested response bodies, which Spark expressions cannot do. Runs on executors."""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterator
from json.scanner import py_make_scanner

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numbers keep their original text, stored as bytes to distinguish them from strings.
_JSON_TYPES = {
    dict: "object",
    list: "list",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}


def parse_valid_body(payload: str) -> dict | None:
    """Return the body if the payload is a single JSON object with no ``error`` key, otherwise None."""
    try:
        document = _parse_json(payload)
    except ValueError:
        return None
    if type(document) is not dict or "error" in document:
        return None
    return document["data"] if type(document.get("data")) is dict else document


def _parse_json(text: str) -> object:
    # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=int,
        object_pairs_hook=_deduplicate_keys,
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # Fall back to the pure-Python scanner: unlike the C scanner, it honors a raised recursion limit.
        decoder.scan_once, original_limit = (
            py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
        sys.setrecursionlimit(original_limit + 2 * len(text))
        try:
            return decoder.decode(text)
        finally:
            sys.setrecursionlimit(original_limit)


def _deduplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    """Build a dict that keeps the value and position of each key's last occurrence."""
    members = dict(pairs)
    if len(members) == len(pairs):
        return members
    return {key: members[key] for key in reversed(dict(reversed(pairs)))}


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, as Spark does. JSON allows them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _is_id(key: str) -> bool:
    return key.isdigit() and key.isascii()


def count_paths(body: dict) -> list[tuple[str, str, int]]:
    """Count the values in ``body`` by path and JSON type. Digit-only keys are normalized to ``*``."""
    counts, stack = defaultdict(int), [("$", [body])]
    while stack:
        parent_path, containers = stack.pop()
        children = defaultdict(list)
        for container in containers:
            if type(container) is list:
                children[None] += container
            elif type(container) is dict:
                for key, value in container.items():
                    children["*" if _is_id(key) else key].append(value)
        for key, values in children.items():
            path = (
                f"{parent_path}[]"
                if key is None
                else f"{parent_path}.{_replace_lone_surrogates(key)}"
            )
            types = list(map(type, values))
            for value_type in set(types):
                counts[path, _JSON_TYPES[value_type]] += types.count(value_type)
            if dict in types or list in types:
                stack.append((path, values))
    return [(*path_and_type, count) for path_and_type, count in counts.items()]


def table_rows(body: dict) -> Iterator[tuple]:
    """Flatten a body into rows of (table path, row number, parent row number, list position, map key, cells).

    Nested objects become columns named after their keys. Each element of a list or id-keyed map becomes
    a row in a child table. Each cell is (column name, narrowest compatible type, value as a string).
    """
    rows = [("$", None, None, None, body)]
    for row_no, (path, parent_no, position, map_key, content) in enumerate(rows):
        cells, stack = {}, [(None, content)]
        while stack:
            key_path, value = stack.pop()
            name = "value" if key_path is None else _replace_lone_surrogates(key_path)
            if type(value) is list:
                rows += [
                    (f"{path}/{name}", row_no, index, None, child)
                    for index, child in enumerate(value)
                ]
            elif type(value) is dict and any(map(_is_id, value)):
                rows += [
                    (
                        f"{path}/{name}",
                        row_no,
                        None,
                        _replace_lone_surrogates(key),
                        child,
                    )
                    for key, child in value.items()
                ]
            elif type(value) is dict:
                stack += [
                    (key if key_path is None else f"{key_path}_{key}", value[key])
                    for key in reversed(value)
                ]
            elif value is not None:
                cells[name] = (name, *_infer_scalar_type(value))
        yield path, row_no, parent_no, position, map_key, list(cells.values())


def _infer_scalar_type(value: str | bytes | bool) -> tuple[str, str]:
    if type(value) is str:
        return "string", _replace_lone_surrogates(value)
    if type(value) is bool:
        return "boolean", str(value).lower()
    is_bigint = (
        len(value) <= 20
        and value.lstrip(b"-").isdigit()
        and -(2**63) <= int(value) < 2**63
    )
    return "bigint" if is_bigint else "double", value.decode()
