"""Member earnings and market valuations of crimes, required items and inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.numbers import exact_sum, widen_to_decimal
from pollhouse.functions.sql import struct
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import with_rank
from pollhouse.reports.standard import IS_PAID, IS_SPLIT, IS_SUCCESSFUL, MEMBER_KEYS

CRIME_KEYS = ["faction_id", "crime_id"]


def with_prices(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_name`` and ``unit_price`` by ``item_id``, taking the maximum of each for duplicate catalog IDs."""
    prices = items.groupBy(F.col("id").alias("item_id")).agg(
        F.max("name").alias("item_name"),
        F.max("value_market_price").alias("unit_price"),
    )
    return lookup(rows, prices, ["item_id"], "left")


def compute_member_earnings(crimes: DataFrame, members: DataFrame) -> DataFrame:
    """Sum each member's equal shares of crew payouts from paid crimes and rank members within their faction."""
    crew_payout = f"if({IS_SPLIT}, {widen_to_decimal('rewards_money')} * rewards_payout_percentage DIV 100, rewards_money)"
    participants = (
        crimes.filter(IS_PAID)
        .groupBy(
            "faction_id",
            F.col("id").alias("crime_id"),
            F.col("slots_user_id").alias("member_id"),
        )
        .agg(F.expr(f"max({crew_payout}) AS pot"))
    )
    shares = participants.groupBy(*CRIME_KEYS).agg(
        F.expr("coalesce(max(pot), 0) DIV nullif(count(member_id), 0) AS share")
    )
    earnings = (
        lookup(participants.filter("member_id IS NOT NULL"), shares, CRIME_KEYS)
        .groupBy(*MEMBER_KEYS)
        .agg(F.expr("count(*) AS crimes"), F.try_sum("share").alias("earned"))
    )
    ranked = with_rank(earnings, ["faction_id"], "earned", "earnings_rank")
    names = members.groupBy("faction_id", F.col("id").alias("member_id")).agg(
        F.max("name").alias("member_name")
    )
    return ranked.join(names, MEMBER_KEYS, "left").select(
        *MEMBER_KEYS, "member_name", "crimes", "earned", "earnings_rank"
    )


def compute_crime_net_values(crimes: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each successful crime's net value: money plus loot minus consumed items, at market prices.

    The source rows are denormalized and repeat all three for every slot and reward item, so each
    row is exploded into ledger entries that are deduplicated before pricing. Arithmetic is exact,
    and a column is null only if its own value overflows 64 bits.
    """

    def build_entry(
        account: str,
        amount: str,
        item: str = "NULL",
        position: str = "NULL",
        member: str = "NULL",
    ) -> str:
        return struct(
            {
                "account": f"'{account}'",
                "item_id": item,
                "position": position,
                "member": member,
                "amount": amount,
            }
        )

    money = build_entry("money", "rewards_money")
    loot = build_entry("loot_value", "rewards_items_quantity", "rewards_items_id")
    consumed = build_entry(
        "consumed_cost",
        "1L",
        "slots_item_requirement_id",
        "slots_position",
        "slots_user_id",
    )
    entries = f"""array({money}, if(rewards_items_id IS NOT NULL, {loot}, NULL),
        if(slots_item_requirement_id IS NOT NULL AND NOT slots_item_requirement_is_reusable, {consumed}, NULL))"""
    amount = widen_to_decimal("zeroifnull(amount)")
    price = "if(account = 'money', 1, zeroifnull(unit_price))"
    amount_exprs = {
        name: f"if(account = '{name}', {amount}, 0)"
        for name in ("money", "loot_value", "consumed_cost")
    }
    amount_exprs["net_value"] = f"if(account = 'consumed_cost', -{amount}, {amount})"
    return (
        crimes.filter(IS_SUCCESSFUL)
        .selectExpr("faction_id", "id AS crime_id", f"inline({entries})")
        .filter("account IS NOT NULL")
        .groupBy(*CRIME_KEYS, "account", "item_id", "position", "member")
        .agg(F.max("amount").alias("amount"))
        .transform(with_prices, items)
        .groupBy(*CRIME_KEYS)
        .agg(
            *(
                F.expr(exact_sum(f"{expr} * {price}")).alias(name)
                for name, expr in amount_exprs.items()
            )
        )
    )


def find_missing_items(crimes: DataFrame, items: DataFrame) -> DataFrame:
    """Return the required items missing from each faction's open crimes, with slot counts and total cost."""
    slots_missing_items = crimes.filter(
        """status IN ('Recruiting', 'Planning')
        AND slots_item_requirement_id IS NOT NULL AND NOT slots_item_requirement_is_available"""
    )
    return (
        slots_missing_items.withColumnRenamed("slots_item_requirement_id", "item_id")
        .groupBy("faction_id", "item_id", "id")
        .agg(
            F.expr("count(DISTINCT struct(slots_position, slots_user_id)) AS slots"),
            F.min("ready_at").alias("ready_at"),
        )
        .groupBy("faction_id", "item_id")
        .agg(
            F.sum("slots").alias("slots"),
            F.expr("count(*) AS crimes"),
            F.min("ready_at").alias("needed_by"),
        )
        .transform(with_prices, items)
        .select(
            "faction_id",
            "item_id",
            "item_name",
            "slots",
            "crimes",
            "needed_by",
            "unit_price",
        )
        .withColumn("total_cost", F.try_multiply("slots", "unit_price"))
    )


def compute_inventory_values(inventories: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the market value of each row returned by ``feeds.users.get_latest_inventories``."""
    return (
        with_prices(inventories, items)
        .withColumn("market_value", F.try_multiply("quantity", "unit_price"))
        .select(
            "user_id",
            "item_key",
            "run_at",
            "name",
            "quantity",
            "equipped",
            "market_value",
        )
    )
