"""SQL expressions for parsing endpoint names, validating table names and building request URLs."""

from __future__ import annotations

import re

from pollhouse.functions.numbers import ID_PATTERN
from pollhouse.functions.sql import bind, literal, literals, matches_fully

ENDPOINT_TYPES = ("crimes", "members", "items", "basic", "currency", "user")

KEY_PLACEHOLDER = "key={API_KEY}"

_ID_PLACEHOLDER = "<id>"


def _pattern(template: str) -> str:
    return f"({ID_PATTERN})".join(map(re.escape, template.split(_ID_PLACEHOLDER)))


def matches_template(endpoint: str, template: str) -> str:
    """Check whether the endpoint name matches a template such as ``v2_faction_<id>_crimes``.

    The prefix and suffix predicates are redundant, but unlike the regex they are pushed down to the scan.
    """
    parts = template.split(_ID_PLACEHOLDER)
    return f"""(startswith({endpoint}, {literal(parts[0])}) AND endswith({endpoint}, {literal(parts[-1])})
        AND {matches_fully(endpoint, _pattern(template))})"""


def extract_endpoint_id(endpoint: str, template: str) -> str:
    """Extract the ``<id>`` value from an endpoint name that matches the template."""
    return f"try_cast(regexp_extract({endpoint}, {literal(_pattern(template))}, 1) AS bigint)"


def endpoint_type(endpoint: str, known_types: tuple[str, ...] = ENDPOINT_TYPES) -> str:
    """Return the known type following ``faction_<id>_``, falling back to the first known type in the name."""
    position = "array_position(_pieces, 'faction')"
    after_faction = f"if({position} > 0, get(_pieces, int({position}) + 1), NULL)"
    matched_types = f"filter(array_prepend(_pieces, {after_faction}), _piece -> _piece IN ({literals(known_types)}))"
    return bind("_pieces", f"split(lower({endpoint}), '_')", f"get({matched_types}, 0)")


def is_qualified_table(table_name: str) -> str:
    """Check whether the name has the form ``project.dataset.table``."""
    return f"coalesce({matches_fully(table_name, '[^.]+[.][^.]+[.][^.]+')}, false)"


def add_query_parameters(url: str, parameters: str) -> str:
    """Append ``parameters`` to the query string of ``url``."""
    return f"concat({url}, if(contains({url}, '?'), '&', '?'), {parameters})"


def request_url(url: str) -> str:
    """Add an API key placeholder to ``url`` unless it already has a key; null if the URL is empty."""
    url_with_key = add_query_parameters(url, literal(KEY_PLACEHOLDER))
    return f"CASE WHEN contains({url}, 'key=') THEN {url} WHEN {url} != '' THEN {url_with_key} END"
