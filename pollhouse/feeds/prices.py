"""Feed for market prices: the points quote and each item's value, loaded into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollhouse import schemas
from pollhouse.feeds.feed import Feed
from pollhouse.functions import tokens
from pollhouse.functions.numbers import to_id
from pollhouse.operators import flatten
from pollhouse.operators.flatten import DOUBLE, INTEGER, TEXT, Field, FieldType
from pollhouse.sources.responses import BODY, RUN_KEYS

# The id and name that represent points in the price table.
POINTS_ID = 1
POINTS_NAME = "Points"

_QUOTE_TIME = FieldType(
    "variant",
    flatten.wrap_token_converter(
        lambda token: f"coalesce({tokens.iso_time(token)}, {tokens.positive_unix_time(token)})"
    ),
)

# The points quote has buy, sell and total; an item has name and value.
QUOTE_FIELDS = (
    Field("timestamp", _QUOTE_TIME, "run_at", name="server_timestamp"),
    Field("buy", DOUBLE, "0"),
    Field("sell", DOUBLE, "0"),
    Field("total", INTEGER, "0"),
    Field("name", TEXT),
    Field("value", DOUBLE, "0"),
)

_IS_POINTS = "key IS NULL"


def _parse_records(opened: DataFrame) -> DataFrame:
    entries = f"concat({flatten.single_entry(BODY['points'])}, coalesce({flatten.object_entries(BODY['items'])}, array()))"
    records = flatten.read_records(opened, entries, QUOTE_FIELDS)
    numeric_columns = f"if({_IS_POINTS}, array('buy', 'sell', 'total'), array('value'))"
    return flatten.with_rejections(
        records.selectExpr(
            "*", f"if({_IS_POINTS}, {POINTS_ID}, {to_id('key')}) AS record_id"
        ),
        {
            **flatten.REJECT_NO_MEMBERS,
            "no_name": f"NOT ({_IS_POINTS}) AND coalesce(record.name, '') = ''",
            **flatten.REJECT_MISSING_ID,
            "unreadable_number": f"arrays_overlap(record.bad_columns, {numeric_columns})",
        },
    )


def _round_to_cents(price: str) -> str:
    return f"rint({price} * 100) / 100"


def _build_rows(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        *RUN_KEYS, "key", "record_id", *flatten.with_defaults("record", QUOTE_FIELDS)
    ).selectExpr(
        *RUN_KEYS,
        "server_timestamp",
        "record_id AS currency_id",
        f"if({_IS_POINTS}, '{POINTS_NAME}', name) AS name",
        f"{_round_to_cents(f'if({_IS_POINTS}, buy, 0)')} AS buy_price",
        f"{_round_to_cents(f'if({_IS_POINTS}, sell, value)')} AS sell_price",
        f"if({_IS_POINTS}, total, 0) AS circulation",
    )


PRICES = Feed(
    "prices",
    "currency",
    "v2_world_currency",
    "prices",
    schemas.PRICES,
    _parse_records,
    _build_rows,
    ignored=("junk", "no_name"),
)
