"""Parse landed API responses into records. Each paginated scan is accepted or rejected as a whole.

A scan follows offsets 0, 50, 100 and so on until the first empty page. It is aborted if it first hits a missing
page, an HTTP error or a body that is not a JSON array. Responses are deduplicated by offset, keeping the latest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    try_add,
    when,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.json import FRACTIONAL_TIME, TEXT
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import earliest, latest
from tallyhouse.operators.payloads import PayloadField, parse_record_array
from tallyhouse.runtime import checkpoint, spread
from tallyhouse.sources.landing import API_PAGES, Landing
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

PAGE_SIZE = 50
FIRST_ERROR_STATUS = 400
SCAN_KEY = ("endpoint", "scan_id")

_ABORTED_SCAN_SCHEMA = (
    "endpoint string, scan_id bigint, stopped_at bigint, cause string, http_status int"
)
ABORTED_LIST_SCANS = Table.of(
    "stg", "aborted_list_scans", _ABORTED_SCAN_SCHEMA, *SCAN_KEY
)
ABORTED_DELIVERY_SCANS = Table.of(
    "stg", "aborted_delivery_scans", _ABORTED_SCAN_SCHEMA, *SCAN_KEY
)

_LIST_ENTRY_FIELDS = (
    PayloadField("object_id", TEXT, "_id"),
    PayloadField("name", TEXT),
)
_DELIVERY_KEY_FIELDS = (
    PayloadField("delivery_id", TEXT),
    PayloadField("delivery_ts", FRACTIONAL_TIME),
    PayloadField("order_id", TEXT),
    PayloadField("courier_id", TEXT),
)


def parse_pages(
    responses: DataFrame, records_expr: Column, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest response per scan and valid page offset, replacing `body` with the parsed `records`.

    `records_expr` parses the body into an array of structs, or null if the body is not a JSON array.
    """
    offset = col("page_offset")
    aligned_responses = responses.where((offset >= 0) & (offset % page_size == 0))
    parsed = spread(aligned_responses).withColumn("records", records_expr).drop("body")
    return latest(parsed, [*SCAN_KEY, "page_offset"], ["response_id"])


def compute_scan_outcomes(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each scan's final offset (`stopped_at`) and, if it was aborted, the `cause`.

    Each page yields three expected offsets: zero, its own and the next. The scan stops at the lowest expected
    offset with no records. This takes two aggregations and avoids iterating over the pages.
    """
    page_status = (
        when(col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(isnull("records"), "not_an_array")
        .when(size("records") == 0, "end")
        .otherwise("records")
    )
    expected_offsets = array(
        lit(0), "page_offset", try_add("page_offset", lit(page_size))
    )
    is_current_page = col("page_offset") == col("stopped_at")
    offset_statuses = (
        pages.withColumn("stopped_at", explode(expected_offsets))
        .groupBy(*SCAN_KEY, "stopped_at")
        .agg(
            coalesce(
                F.max(when(is_current_page, page_status)), lit("missing_page")
            ).alias("cause"),
            F.max(when(is_current_page, col("http_status"))).alias("http_status"),
        )
    )
    outcomes = earliest(
        offset_statuses.where("cause != 'records'"), SCAN_KEY, ["stopped_at"]
    )
    return outcomes.withColumn("cause", nullif("cause", lit("end")))


def find_shifted_scans(pages: DataFrame, key: str, overlap: int) -> DataFrame:
    """Return scans with pagination drift, where a full page shares no record `key` with the next despite `overlap`.

    This means the source data shifted by more than the overlap between requests, so records may have been skipped.
    """
    page_keys = pages.select(
        *SCAN_KEY, "page_offset", col("records")[key].alias("keys")
    )
    next_page_keys = page_keys.selectExpr(
        *SCAN_KEY,
        f"page_offset - {PAGE_SIZE - overlap} AS page_offset",
        "keys AS next_keys",
    )
    adjacent_pages = page_keys.where(size("keys") >= PAGE_SIZE).join(
        next_page_keys, [*SCAN_KEY, "page_offset"]
    )
    return (
        adjacent_pages.where(lit(overlap > 0) & ~arrays_overlap("keys", "next_keys"))
        .select(*SCAN_KEY)
        .distinct()
    )


def explode_page_records(
    pages: DataFrame, records_col: ColumnOrName = "records"
) -> DataFrame:
    """Explode each page's `records_col` into one row per record, with a zero-based `item_no`."""
    exploded = pages.select("*", posexplode(records_col).alias("item_no", "record"))
    return exploded.select("*", "record.*").drop("body", "records", "record")


def get_completed_scan_records(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the records of completed scans, ignoring pages after the first empty page."""
    completed = outcomes.where("cause IS NULL").select(*SCAN_KEY, "stopped_at")
    return explode_page_records(
        lookup(pages, completed, SCAN_KEY).where("page_offset < stopped_at")
    )


def scan_paged_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all entries from completed courier and restaurant list scans, with their position in the scan."""
    responses = (
        Landing(spark, source_dir)
        .read(API_PAGES)
        .where(col("endpoint").isin("couriers", "restaurants"))
    )
    entries = _read_completed_scans(
        responses,
        _LIST_ENTRY_FIELDS,
        Warehouse(spark, warehouse_dir),
        ABORTED_LIST_SCANS,
    )
    return entries.select(*SCAN_KEY, "page_offset", "item_no", "object_id", "name")


def scan_paged_since(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the last-fetched record per delivery from completed scans, ignoring records before a scan's `from_ts`."""
    responses = (
        Landing(spark, source_dir).read(API_PAGES).where("endpoint = 'deliveries'")
    )
    deliveries = _read_completed_scans(
        responses,
        _DELIVERY_KEY_FIELDS,
        Warehouse(spark, warehouse_dir),
        ABORTED_DELIVERY_SCANS,
    )
    valid_deliveries = deliveries.where(
        "delivery_id IS NOT NULL AND delivery_ts >= coalesce(from_ts, delivery_ts)"
    ).select(
        "delivery_id", "response_id", "item_no", "delivery_ts", "order_id", "courier_id"
    )
    return latest(valid_deliveries, ["delivery_id"], ["response_id", "item_no"]).drop(
        "item_no"
    )


def aborted_scans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return aborted scans for all endpoints, with the failing offset and cause, so that they can be retried."""
    pages = parse_pages(
        Landing(spark, source_dir).read(API_PAGES),
        parse_record_array("body", _LIST_ENTRY_FIELDS[:1]),
    )
    return compute_scan_outcomes(pages).where("cause IS NOT NULL")


def _read_completed_scans(
    responses: DataFrame,
    fields: Sequence[PayloadField],
    warehouse: Warehouse,
    aborted_table: Table,
) -> DataFrame:
    """Return the records of completed scans, and write aborted scans with their causes to `aborted_table`."""
    pages = checkpoint(parse_pages(responses, parse_record_array("body", fields)))
    outcomes = compute_scan_outcomes(pages)
    warehouse.store(aborted_table, outcomes.where("cause IS NOT NULL"))
    return get_completed_scan_records(pages, outcomes)
