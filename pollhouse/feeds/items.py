"""Feed for the game's item catalog. Unparseable numbers are treated as missing instead of rejecting the item."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pollhouse import schemas
from pollhouse.feeds.feed import Feed
from pollhouse.functions.json_escapes import unescape_number
from pollhouse.functions.json_values import Json
from pollhouse.functions.numbers import to_double, to_integer
from pollhouse.functions.sql import bind
from pollhouse.operators import flatten
from pollhouse.operators.flatten import BOOLEAN, TEXT, Field, FieldType
from pollhouse.sources.responses import BODY, RUN_KEYS


def _make_lenient_kind(convert: Callable[[str], str]) -> FieldType:
    """Build a numeric field type that takes the first element when the API sends a list instead of a number."""

    def parse_number(leaf: str) -> str:
        text = unescape_number(
            f"coalesce({Json(leaf)[0].cast('string')}, {Json(leaf).cast('string')})"
        )
        return bind("_number", text, convert("_number"))

    return FieldType("variant", parse_number)


_INTEGER = _make_lenient_kind(to_integer)
_DOUBLE = _make_lenient_kind(to_double)

ITEM_FIELDS = (
    Field("id", _INTEGER, "0"),
    Field("name", TEXT),
    Field("description", TEXT),
    Field("effect", TEXT),
    Field("requirement", TEXT),
    Field("image", TEXT),
    Field("type", TEXT),
    Field("sub_type", TEXT),
    Field("is_masked", BOOLEAN),
    Field("is_tradable", BOOLEAN),
    Field("is_found_in_city", BOOLEAN),
    Field("value.vendor_country", TEXT),
    Field("value.vendor_name", TEXT),
    Field("value.buy_price", _INTEGER),
    Field("value.sell_price", _INTEGER),
    Field("value.market_price", _INTEGER),
    Field("circulation", _INTEGER),
    Field("details.coverage_name", TEXT),
    Field("details.coverage_value", _DOUBLE),
    Field("details.category", TEXT),
    Field("details.stealth_level", _DOUBLE),
    Field("details.base_stats.damage", _INTEGER),
    Field("details.base_stats.accuracy", _INTEGER),
    Field("details.base_stats.armor", _INTEGER),
    Field("details.ammo.id", _INTEGER),
    Field("details.ammo.name", TEXT),
    Field("details.ammo.magazine_rounds", _INTEGER),
    Field("details.ammo.rate_of_fire_minimum", _INTEGER),
    Field("details.ammo.rate_of_fire_maximum", _INTEGER),
    Field("details.mods", _INTEGER),
)


def _parse_records(opened: DataFrame) -> DataFrame:
    return flatten.with_rejections(
        flatten.read_records(opened, flatten.array_entries(BODY["items"]), ITEM_FIELDS),
        flatten.REJECT_NO_MEMBERS,
    )


def _build_rows(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        *RUN_KEYS,
        "run_at AS server_timestamp",
        *flatten.with_defaults("record", ITEM_FIELDS),
    )


ITEMS = Feed(
    "items",
    "items",
    "v2_world_items",
    "item_catalog",
    schemas.ITEM_CATALOG,
    _parse_records,
    _build_rows,
    replace_by=(),
)
