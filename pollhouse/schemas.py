"""Schema definitions for the input and stored tables. All timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

API_RESPONSES = """
    endpoint string NOT NULL, run_at timestamp_ntz NOT NULL, seq int NOT NULL,
    fetch_mode string NOT NULL, collector_id bigint NOT NULL, key_name string,
    requested_at timestamp_ntz NOT NULL, http_status int, payload string
"""

CRIME_ROWS = """
    faction_id bigint NOT NULL, server_timestamp timestamp_ntz NOT NULL, id bigint NOT NULL,
    name string NOT NULL, difficulty bigint NOT NULL, status string NOT NULL,
    created_at timestamp_ntz NOT NULL, planning_at timestamp_ntz, executed_at timestamp_ntz,
    ready_at timestamp_ntz, expired_at timestamp_ntz,
    slots_position string, slots_item_requirement_id bigint,
    slots_item_requirement_is_reusable boolean, slots_item_requirement_is_available boolean,
    slots_user_id bigint, slots_user_joined_at timestamp_ntz, slots_user_progress double,
    slots_success_chance bigint, slots_crime_pass_rate bigint,
    rewards_money bigint, rewards_items_id bigint, rewards_items_quantity bigint, rewards_respect bigint,
    rewards_payout_type string, rewards_payout_percentage bigint, rewards_payout_paid_by bigint,
    rewards_payout_paid_at timestamp_ntz
"""

FACTION_MEMBERS = """
    faction_id bigint NOT NULL, server_timestamp timestamp_ntz NOT NULL, id bigint NOT NULL,
    name string NOT NULL, level bigint NOT NULL, days_in_faction bigint NOT NULL,
    revive_setting string, position string,
    is_revivable boolean, is_on_wall boolean, is_in_oc boolean, has_early_discharge boolean,
    last_action_status string, last_action_timestamp timestamp_ntz, last_action_relative string,
    status_description string, status_details string, status_state string, status_until string,
    life_current bigint, life_maximum bigint
"""

MEMBER_HISTORY = """
    faction_id bigint NOT NULL, server_timestamp timestamp_ntz NOT NULL, member_id bigint NOT NULL,
    name string NOT NULL, level bigint, days_in_faction bigint, last_action timestamp_ntz,
    status string, position string
"""

FACTION_BASIC = """
    id bigint NOT NULL, server_timestamp timestamp_ntz NOT NULL,
    name string NOT NULL, tag string NOT NULL, tag_image string NOT NULL,
    leader_id bigint NOT NULL, co_leader_id bigint NOT NULL, respect bigint NOT NULL,
    days_old bigint NOT NULL, capacity bigint NOT NULL, members bigint NOT NULL,
    is_enlisted boolean NOT NULL, rank_level bigint NOT NULL, rank_name string NOT NULL,
    rank_division bigint NOT NULL, rank_position bigint NOT NULL, rank_wins bigint NOT NULL,
    best_chain bigint NOT NULL
"""

FACTION_CURRENCY = """
    faction_id bigint NOT NULL, server_timestamp timestamp_ntz NOT NULL,
    points bigint NOT NULL, money bigint NOT NULL
"""

ITEM_CATALOG = """
    id bigint NOT NULL, server_timestamp timestamp_ntz NOT NULL, name string NOT NULL,
    description string, effect string, requirement string, image string, type string, sub_type string,
    is_masked boolean, is_tradable boolean, is_found_in_city boolean,
    value_vendor_country string, value_vendor_name string,
    value_buy_price bigint, value_sell_price bigint, value_market_price bigint, circulation bigint,
    details_coverage_name string, details_coverage_value double,
    details_category string, details_stealth_level double,
    details_base_stats_damage bigint, details_base_stats_accuracy bigint, details_base_stats_armor bigint,
    details_ammo_id bigint, details_ammo_name string, details_ammo_magazine_rounds bigint,
    details_ammo_rate_of_fire_minimum bigint, details_ammo_rate_of_fire_maximum bigint, details_mods bigint
"""

PRICES = """
    server_timestamp timestamp_ntz NOT NULL, currency_id bigint NOT NULL, name string NOT NULL,
    buy_price double, sell_price double, circulation bigint
"""

USERS = """
    user_id bigint NOT NULL, player_id bigint NOT NULL, name string NOT NULL, level bigint NOT NULL,
    gender string NOT NULL, status string, status_state string,
    last_action timestamp_ntz, last_action_status string,
    energy bigint, max_energy bigint, nerve bigint, max_nerve bigint, happy bigint, max_happy bigint,
    life bigint, max_life bigint, chain bigint, max_chain bigint, money bigint, points bigint,
    job string, company_id bigint, company_name string, faction_id bigint, faction_name string,
    timestamp timestamp_ntz NOT NULL, extras array<string>
"""

LEGACY_CRIMES = """
    faction_id bigint NOT NULL, server_timestamp timestamp_ntz NOT NULL, id bigint NOT NULL,
    name string NOT NULL, status string NOT NULL, created_at timestamp_ntz, executed_at timestamp_ntz,
    rewards_money bigint, participant_count bigint, participant_ids string
"""

COLLECTOR_CONFIGS = """
    collector_id bigint NOT NULL, key_names array<string>,
    defaults struct<max_retries int, retry_delay int, rate_limit int, timeout int, max_pages int>,
    endpoints array<struct<
        name string, url string, table_name string, frequency string, storage_mode string,
        api_key string, max_retries int, retry_delay int, use_time_windows boolean>>
"""

RUN_LOG = """
    event_id bigint NOT NULL, logged_at timestamp_ntz NOT NULL, collector_id bigint NOT NULL,
    endpoint string NOT NULL, event_type string NOT NULL, storage_mode string, success boolean,
    duration_seconds double, error_text string, metrics string
"""

SCHEMA_VERSIONS = """
    version_id bigint NOT NULL, table_name string NOT NULL, proposed_at timestamp_ntz NOT NULL,
    table_rows bigint, field_list array<struct<name string, type string, mode string, description string>>
"""

STAGED_RECORDS = """
    record_id bigint NOT NULL, row_id string, dataset string NOT NULL, version_id bigint,
    staged_at timestamp_ntz NOT NULL, record_json string
"""

BACKUP_OBJECTS = """
    object_path string NOT NULL, table_name string, created_at timestamp_ntz NOT NULL,
    size_bytes bigint NOT NULL
"""

TABLE_SCHEMAS = {
    "api_responses": API_RESPONSES,
    "backup_objects": BACKUP_OBJECTS,
    "collector_configs": COLLECTOR_CONFIGS,
    "crime_history": CRIME_ROWS,
    "crime_rows": CRIME_ROWS,
    "faction_basic": FACTION_BASIC,
    "faction_currency": FACTION_CURRENCY,
    "faction_members": FACTION_MEMBERS,
    "item_catalog": ITEM_CATALOG,
    "keyed_responses": API_RESPONSES,
    "legacy_crimes": LEGACY_CRIMES,
    "member_history": MEMBER_HISTORY,
    "prices": PRICES,
    "run_log": RUN_LOG,
    "schema_versions": SCHEMA_VERSIONS,
    "staged_records": STAGED_RECORDS,
    "users": USERS,
}


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string into a schema. Non-nullable columns are treated as required."""
    return StructType.fromDDL(ddl)


def get_table_schema(table_name: str) -> StructType:
    return parse_schema(TABLE_SCHEMAS[table_name])
