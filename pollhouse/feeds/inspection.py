"""Inspect landed responses without loading them: merged pages, backfill logs, rejected elements and JSON structure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.feeds.crimes import CRIME_FIELDS, PAGED_CRIMES, read_crimes
from pollhouse.feeds.loading import REJECTED_COLUMNS, read_feed
from pollhouse.feeds.members import MEMBERS
from pollhouse.functions import times
from pollhouse.functions.endpoints import (
    matches_template,
    request_url,
    add_query_parameters,
)
from pollhouse.functions.json_values import Json
from pollhouse.functions.sql import first_matching_label
from pollhouse.operators import flatten, walks
from pollhouse.operators.joins import lookup
from pollhouse.operators.sequences import max_row_per_key, with_position
from pollhouse.session import materialize
from pollhouse.sources.configs import get_effective_entries
from pollhouse.sources.responses import BODY, RESPONSE_KEYS, RUN_KEYS, parse_envelopes

_SEQ_SECTION = "seq DIV 10000"

# Query parameters sent with every window request besides its time range: crimes in any state, newest first.
_WINDOW_PARAMETERS = "cat=all&sort=DESC"


def rejected_elements(responses: DataFrame) -> DataFrame:
    """Return the junk and unparseable elements of all usable crimes and members responses, even those a load skips."""
    crimes, members = (
        read_feed(feed, responses.filter(matches_template("endpoint", feed.endpoint)))
        .filter("reason IS NOT NULL")
        .select(*REJECTED_COLUMNS)
        for feed in (PAGED_CRIMES, MEMBERS)
    )
    return crimes.union(members)


def merged_pages(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Merge each complete paginated run into one document, returned as one row per top-level element.

    Lists are concatenated in page order, objects are upserted by key, and scalars keep the first page's value.
    A run is truncated at the ``max_pages`` of the collector that started it.
    """
    page_entries = materialize(
        _explode_page_keys(responses.filter("fetch_mode = 'page'")), "pages"
    )
    pages = page_entries.filter("coalesce(part_no, 0) = 0")
    page_limits = (
        pages.filter("seq = 1")
        .join(configs.filter("defaults.max_pages > 0"), "collector_id")
        .select(*RUN_KEYS, "defaults.max_pages")
    )
    limited_pages = lookup(pages, page_limits, RUN_KEYS, "left").withColumn(
        "has_next", F.expr("has_next AND NOT seq <=> max_pages")
    )
    pagination_stops = materialize(
        walks.follow_pages(limited_pages).drop("failure"), "ends"
    )
    included_entries = lookup(page_entries, pagination_stops, RUN_KEYS).filter(
        "seq BETWEEN 1 AND last_seq AND top_key != '_metadata'"
    )

    document_key = [*RUN_KEYS, "top_key", "kind"]
    lists = with_position(
        included_entries.filter("kind = 'list'"),
        document_key,
        ["seq"],
        _SEQ_SECTION,
        "start",
        "length",
    )
    list_rows = lists.selectExpr(
        "*", "posexplode(elements) AS (place, element)"
    ).selectExpr(
        *document_key,
        "string(start - 1 + place) AS entry",
        "seq AS page",
        "element.value_json",
    )
    keyed_rows = included_entries.filter(
        "kind = 'object' OR (kind = 'scalar' AND seq = 1)"
    ).selectExpr(*document_key, "seq AS page", "inline(elements)")
    return list_rows.unionByName(
        max_row_per_key(keyed_rows, [*document_key, "entry"], "page")
    )


def _explode_page_keys(responses: DataFrame) -> DataFrame:
    """Return one row per page and top-level key, with its elements as JSON strings. A page without keys yields one row."""
    value = Json("value")
    entries = f"coalesce({flatten.object_entries(value)}, {flatten.array_entries(value)}, {flatten.single_entry(value)})"
    element = f"named_struct('entry', coalesce(_part.key, ''), 'value_json', {Json('_part.value').json})"
    return (
        parse_envelopes(responses)
        .selectExpr(
            "*", f"posexplode_outer({BODY.members}) AS (part_no, top_key, value)"
        )
        .selectExpr(
            *RESPONSE_KEYS,
            "collector_id",
            "failure",
            "has_next",
            "part_no",
            "top_key",
            f"{first_matching_label({'object': value.is_object, 'list': value.is_list}, otherwise='scalar')} AS kind",
            f"transform({entries}, _part -> {element}) AS elements",
        )
        .selectExpr("*", "size(elements) AS length")
    )


def build_backfill_log(responses: DataFrame) -> DataFrame:
    """Return one row per traversed backfill window, with its crime count, id range, new id count and any stop reason."""
    envelopes = parse_envelopes(responses.filter("fetch_mode = 'window'"))
    crimes = read_crimes(envelopes, flatten.prune_layout(CRIME_FIELDS, "id"))
    records = materialize(
        crimes.select(*RESPONSE_KEYS, "failure", "record_id"), "windows"
    )
    new_ids = walks.find_first_occurrences(records).selectExpr(
        *RESPONSE_KEYS, "record_id AS new_id"
    )
    windows = (
        records.unionByName(new_ids, allowMissingColumns=True)
        .groupBy(*RESPONSE_KEYS)
        .agg(
            F.count("record_id").alias("crimes"),
            F.min("record_id").alias("min_id"),
            F.max("record_id").alias("max_id"),
            F.count("new_id").alias("new_ids"),
            F.max("failure").alias("failure"),
        )
    )
    windows = materialize(windows, "windows")
    pagination_stops = walks.find_pagination_stop(
        windows.selectExpr("*", "new_ids > 0 AS goes_on")
    )
    traversed_windows = (
        pagination_stops.selectExpr(
            *RUN_KEYS, "stop_seq", "explode(sequence(1, int(stop_seq))) AS seq"
        )
        .join(windows, RESPONSE_KEYS, "left")
        .withColumn("new_ids", F.zeroifnull("new_ids"))
    )
    stop_reason = first_matching_label(
        {
            walks.ABSENT: "crimes IS NULL",
            "unusable": "failure IS NOT NULL",
            "empty": "crimes = 0",
        },
        "nothing_new",
    )
    return with_position(
        traversed_windows,
        RUN_KEYS,
        ["seq"],
        _SEQ_SECTION,
        "first_new",
        weight="new_ids",
    ).selectExpr(
        *RESPONSE_KEYS,
        "coalesce(crimes, 0) AS crimes",
        "min_id",
        "max_id",
        "new_ids",
        "first_new - 1 + new_ids AS total_ids",
        f"if(seq = stop_seq, {stop_reason}, NULL) AS stop_reason",
    )


def find_windows_to_refetch(
    backfill_log: DataFrame, responses: DataFrame, configs: DataFrame
) -> DataFrame:
    """Return the request needed to resume each backfill in ``backfill_log`` that stopped at a missing or failed window.

    The URL comes from the collector of the run's earliest response; it is null if there is no config entry.
    """
    windows = responses.filter("fetch_mode = 'window'")
    collectors = windows.groupBy(*RUN_KEYS).agg(
        F.min_by("collector_id", "seq").alias("collector_id")
    )
    anchor = times.period_start("run_at", 1)
    epoch_bounds = [
        f"unix_seconds({times.to_instant(bound)})"
        for bound in ("window_from", "window_to")
    ]
    query_params = f"concat('{_WINDOW_PARAMETERS}&from=', {epoch_bounds[0]}, '&to=', {epoch_bounds[1]})"
    return (
        backfill_log.filter(F.col("stop_reason").isin(walks.ABSENT, "unusable"))
        .join(collectors, RUN_KEYS)
        .join(get_effective_entries(configs), ["collector_id", "endpoint"], "left")
        .withColumn(
            "window_from", F.expr(times.add_seconds(anchor, f"-seq * {times.WEEK}L"))
        )
        .withColumn("window_to", F.expr(times.add_seconds("window_from", times.WEEK)))
        .withColumn(
            "request_url",
            F.expr(add_query_parameters(request_url("url"), query_params)),
        )
        .select(
            *RESPONSE_KEYS,
            "collector_id",
            "stop_reason",
            "window_from",
            "window_to",
            "request_url",
        )
    )
