"""Jobs that inspect landed responses or derive additional tables from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollhouse.feeds import crime_states, crimes, inspection, shapes, users
from pollhouse.feeds.feed import Step
from pollhouse.reports.earnings import compute_inventory_values
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.responses import RESPONSE_KEYS
from pollhouse.sources.tables import read_table, read_tables

_CRIMES_RESPONSE_KEYS = ["faction_id", "run_at", "seq"]


def merge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pages of each complete paginated run into one document."""
    return inspection.merged_pages(
        *read_tables(spark, data_dir, "api_responses", "collector_configs")
    )


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each backfill window returned and why the backfill stopped."""
    return inspection.build_backfill_log(read_table(spark, data_dir, "api_responses"))


def backfill_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests needed to resume backfills interrupted by a missing or failed window."""
    responses, configs = read_tables(
        spark, data_dir, "api_responses", "collector_configs"
    )
    return inspection.find_windows_to_refetch(
        inspection.build_backfill_log(responses), responses, configs
    )


def payload_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every JSON path and type in the response bodies to detect API schema drift."""
    return shapes.profile_json_paths(read_table(spark, data_dir, "api_responses"))


def user_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player's inventory as of their latest poll, valued at market prices."""
    responses, items = read_tables(spark, data_dir, "api_responses", "item_catalog")
    return compute_inventory_values(users.get_latest_inventories(responses), items)


def _append_incrementally(
    warehouse: Warehouse,
    name: str,
    responses: DataFrame,
    keys: list[str],
    transform: Step,
) -> DataFrame:
    """Parse only the responses not yet recorded in ``<name>_sources`` and append the derived rows.

    The sources table is written last, so after an interrupted run the target's own ``keys`` prevent duplicates.
    """
    table = warehouse.table(name)
    sources = warehouse.table(f"{name}_sources")
    pending_responses = (
        sources.not_yet_stored(responses, RESPONSE_KEYS)
        if table.exists()
        else responses
    )
    table.write(transform(table.not_yet_stored(pending_responses, keys)))
    sources.append_new(responses.select(*RESPONSE_KEYS).distinct(), RESPONSE_KEYS)
    return table.read()


def _read_crimes_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return crimes.filter_crime_responses(read_table(spark, data_dir, "api_responses"))


def rejected_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine every crime or member element that cannot be loaded, with its location and rejection reason."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    responses = read_table(spark, data_dir, "api_responses")
    return _append_incrementally(
        warehouse,
        "rejected_records",
        responses,
        RESPONSE_KEYS,
        inspection.rejected_elements,
    )


def crime_slots_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the slots of all landed crimes to a separate child table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    responses = _read_crimes_responses(spark, data_dir)
    return _append_incrementally(
        warehouse, "crime_slots", responses, _CRIMES_RESPONSE_KEYS, crimes.slot_rows
    )


def crime_reward_items_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the reward items of all landed crimes to a separate child table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    responses = _read_crimes_responses(spark, data_dir)
    return _append_incrementally(
        warehouse,
        "crime_reward_items",
        responses,
        _CRIMES_RESPONSE_KEYS,
        crimes.reward_item_rows,
    )


def upsert_crime_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest landed state of each crime into a status table seeded from the stored crimes."""
    table = Warehouse.open(spark, warehouse_dir).table("crime_status")
    if not table.exists():
        table.replace_keys(
            crime_states.get_latest_stored_states(
                read_table(spark, data_dir, "crime_rows")
            ),
            crime_states.CRIME_KEY,
        )
    crime_states.merge_latest_states(
        table, read_table(spark, data_dir, "api_responses")
    )
    return table.read()
