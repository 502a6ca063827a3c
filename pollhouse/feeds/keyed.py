"""Paginated feeds for crimes, members and items that arrive as id-keyed maps or as lists.

They produce the same rows as their base feeds. A run is loaded once complete and deduplicated by id,
keeping the last element in full, so a later page can correct a record or remove it with a junk element.
"""

from __future__ import annotations

from dataclasses import replace

from pollhouse.feeds.crimes import CRIME_FIELDS, PAGED_CRIMES
from pollhouse.feeds.feed import Feed
from pollhouse.feeds.items import ITEM_FIELDS, ITEMS
from pollhouse.feeds.members import KEYED_MEMBERS, MEMBER_FIELDS, MEMBERS
from pollhouse.functions.json_values import Json
from pollhouse.operators.flatten import Layout, read_collection
from pollhouse.sources.responses import BODY


def _make_keyed_feed(base_feed: Feed, collection: Json, layout: Layout) -> Feed:
    return replace(
        KEYED_MEMBERS,
        name=f"{base_feed.endpoint_type}_by_id",
        endpoint_type=base_feed.endpoint_type,
        endpoint=base_feed.endpoint,
        table=f"{base_feed.endpoint_type}_by_id",
        schema=base_feed.schema,
        to_records=lambda envelopes: read_collection(envelopes, collection, layout),
        to_rows=base_feed.to_rows,
        same_rows_as=base_feed.layout,
    )


KEYED_FEEDS = (
    _make_keyed_feed(PAGED_CRIMES, BODY["crimes"], CRIME_FIELDS),
    _make_keyed_feed(MEMBERS, BODY["members"], MEMBER_FIELDS),
    # If there is no "items" key, treat the whole body as the map.
    _make_keyed_feed(
        ITEMS, Json(f"coalesce({BODY['items'].variant}, {BODY.variant})"), ITEM_FIELDS
    ),
)
