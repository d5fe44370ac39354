"""Extraction: poll the live sources and ingest their records into the `raw` layer exactly once.

`read_raw_landing` exposes the raw tables as feeds, so the downstream pipeline runs on them unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from enum import Enum
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    get_json_object,
    isnull,
    lit,
    md5,
    octet_length,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.json import split_json_array
from tallyhouse.functions.keys import fingerprint
from tallyhouse.functions.times import lookback_start, timestamp
from tallyhouse.model.records import INITIAL_CURSOR_ID, INITIAL_CURSOR_TIME
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import (
    find_new_rows,
    additions,
    earliest,
    latest,
    matching,
    union_all,
)
from tallyhouse.operators.ordered import number_rows
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources import pages
from tallyhouse.sources.documents import DocumentStore
from tallyhouse.sources.jdbc import Database, read_since
from tallyhouse.sources.landing import (
    API_COURIERS,
    API_DELIVERIES,
    API_PAGES,
    API_RESTAURANTS,
    BONUS_OUTBOX,
    BONUS_RANKS,
    BONUS_USERS,
    FEEDS,
    ORDER_DOCS,
    RESTAURANT_DOCS,
    USER_DOCS,
    Feed,
    Landing,
)
from tallyhouse.sources.rest import SCAN_SCHEMA, SORT_FIELDS, Transport, fetch_pages
from tallyhouse.store.probes import build_key_filter
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

# Source collection, table and endpoint names mapped to their feeds.
COLLECTIONS = {"restaurants": RESTAURANT_DOCS, "users": USER_DOCS, "orders": ORDER_DOCS}
LOYALTY_TABLES = {"ranks": BONUS_RANKS, "users": BONUS_USERS, "outbox": BONUS_OUTBOX}
ENDPOINTS = {
    "couriers": API_COURIERS,
    "restaurants": API_RESTAURANTS,
    "deliveries": API_DELIVERIES,
}

_RESPONSE_ORDER = ("response_id", "item_no")

# Documents are stored with their update day so later polls can skip old files. API records are stored with a key and
# a digest so later scans can detect unchanged records.
RAW_TABLES = {
    feed: Table.of("raw", feed.name, feed.schema, feed.position[0]) for feed in FEEDS
}
RAW_TABLES |= {
    feed: replace(RAW_TABLES[feed], schema=f"{feed.schema}, update_day date")
    for feed in COLLECTIONS.values()
}
RAW_TABLES |= {
    feed: replace(
        RAW_TABLES[feed],
        schema=f"{feed.schema}, key string, digest binary",
        clustered_by="key",
    )
    for feed in ENDPOINTS.values()
}


class PollDepth(Enum):
    """Lookback depth of a poll. Each value lists the cursors to update when a poll of that depth succeeds."""

    RECENT = ()
    DEEP = ("last_deep_poll",)
    SWEEP = ("last_deep_poll", "last_sweep")


@dataclass(frozen=True)
class PollingConfig:
    """Lookback, pagination and retry settings for polling the sources.

    Records and corrections can arrive long after their event time, so every poll looks back `overlap_hours` from its
    cursor. A deep poll runs every `deep_every_hours` and looks back `deep_days`. A sweep runs every `sweep_every_days`
    and rescans everything since the first load. These settings only affect how soon a late record is ingested.

    Each API endpoint is read by `readers` tasks, in pages that overlap by `page_overlap` records. If offsets shift by
    more than that during a scan, the scan is retried, for at most `attempts` attempts per poll.
    """

    overlap_hours: float = 2
    deep_days: float = 14
    deep_every_hours: float = 24
    sweep_every_days: float = 7
    readers: int = 4
    page_overlap: int = 5
    attempts: int = 3

    def depth(self, cursors: Mapping[str, str], now: datetime) -> PollDepth:
        """Return the greatest poll depth that is due. A workflow's first poll is a sweep."""
        for depth, interval_hours in (
            (PollDepth.SWEEP, 24 * self.sweep_every_days),
            (PollDepth.DEEP, self.deep_every_hours),
        ):
            last_polled_at = cursors.get(depth.value[-1])
            if last_polled_at is None or now - datetime.fromisoformat(
                last_polled_at
            ) >= timedelta(hours=interval_hours):
                return depth
        return PollDepth.RECENT

    def reach(self, depth: PollDepth) -> timedelta:
        """Return the lookback window of a recent or deep poll, relative to its cursor."""
        return (
            timedelta(days=self.deep_days)
            if depth == PollDepth.DEEP
            else timedelta(hours=self.overlap_hours)
        )


DEFAULT_POLLING_CONFIG = PollingConfig()


@dataclass(frozen=True)
class LiveSources:
    """Connections to the three source systems. Sources set to None are not polled."""

    order_system: DocumentStore | None = None
    loyalty_database: Database | None = None
    courier_service: Transport | None = None


def extract(
    warehouse: Warehouse,
    sources: LiveSources,
    now: datetime,
    polling: PollingConfig = DEFAULT_POLLING_CONFIG,
) -> None:
    """Poll every feed of `sources` once. A failing source does not block the others."""

    def poll_collection(name: str) -> None:
        poll_documents(
            warehouse,
            COLLECTIONS[name],
            sources.order_system.read(warehouse.spark, name),
            now,
            polling,
        )

    jobs = []
    if sources.order_system:
        jobs += [partial(poll_collection, name) for name in COLLECTIONS]
    if database := sources.loyalty_database:
        jobs += [
            partial(poll_table, warehouse, feed, database, name)
            for name, feed in LOYALTY_TABLES.items()
        ]
    if transport := sources.courier_service:
        jobs.append(partial(poll_courier_service, warehouse, transport, now, polling))
    run_concurrently(warehouse.spark, *jobs)


def read_raw_landing(warehouse: Warehouse, as_of: date | None = None) -> Landing:
    """Return a landing zone that exposes the raw tables as feeds for `run_warehouse`."""
    feed_dfs = {feed: warehouse.read(table) for feed, table in RAW_TABLES.items()}
    return Landing(warehouse.spark, warehouse.root, as_of, elsewhere=feed_dfs)


def poll_documents(
    warehouse: Warehouse,
    feed: Feed,
    source_df: DataFrame,
    now: datetime,
    polling: PollingConfig = DEFAULT_POLLING_CONFIG,
) -> None:
    """Ingest new document versions within the lookback window from `source_df` (object_id, update_ts, payload).

    The time predicate is pushed down to the source. A deep poll compares keys and timestamps first, then fetches only
    new or recent payloads. A sweep compares every payload, so it also finds documents that have no timestamp or changed
    without updating it. Clock skew in the source cannot advance the cursor past `now`.
    """
    with warehouse.load(RAW_TABLES[feed]) as load:
        cursor = datetime.fromisoformat(
            load.cursors.get("update_ts", str(INITIAL_CURSOR_TIME))
        )
        depth, existing_df = polling.depth(load.cursors, now), warehouse.read(
            load.table
        )
        if depth != PollDepth.SWEEP:
            since = cursor - polling.reach(depth)
            source_df = source_df.where(col("update_ts") > timestamp(since))
            existing_df = existing_df.where(col("update_day") >= since.date())
        if depth == PollDepth.DEEP:
            before_overlap_df = existing_df.where(
                col("update_ts") <= timestamp(cursor - polling.reach(PollDepth.RECENT))
            )
            keys_to_fetch_df = find_new_rows(
                before_overlap_df,
                source_df.select("object_id", "update_ts"),
                ["object_id", "update_ts"],
            )
            key_filter = build_key_filter(load.materialize(keys_to_fetch_df))
            source_df, existing_df = key_filter(source_df), key_filter(existing_df)

        version_hash = fingerprint(
            expr("to_json(array(object_id, string(update_ts), sha2(payload, 256)))")
        )
        deduplicated_df = source_df.withColumn("version", version_hash).dropDuplicates(
            ["version"]
        )
        new_df = load.materialize(
            find_new_rows(
                existing_df.withColumn("version", version_hash),
                deduplicated_df,
                ["version"],
            )
        )
        timestamped_df = new_df.withColumns(
            {"fetched_at": timestamp(now), "update_day": to_date("update_ts")}
        )
        _append_raw_rows(load, timestamped_df, ["update_ts", "object_id", "version"])
        load.cursors.update(dict.fromkeys(depth.value, str(now)))
        if load.written:
            [(max_update_ts,)] = new_df.agg(F.max("update_ts")).collect()
            load.cursors["update_ts"] = str(
                max(cursor, min(max_update_ts or cursor, now))
            )


def poll_table(
    warehouse: Warehouse, feed: Feed, database: Database, table: str
) -> None:
    """Ingest the rows of a relational table whose id is greater than the cursor."""
    with warehouse.load(RAW_TABLES[feed]) as load:
        new_df = read_since(
            warehouse.spark,
            database,
            table,
            list(load.table.columns),
            load.cursors.get("id", INITIAL_CURSOR_ID),
        )
        max_id_observation = Observation()
        load.write(
            additions(new_df.observe(max_id_observation, F.max("id").alias("id")))
        )
        if load.written:
            load.cursors["id"] = max_id_observation.get["id"]


def poll_courier_service(
    warehouse: Warehouse,
    transport: Transport,
    now: datetime,
    polling: PollingConfig = DEFAULT_POLLING_CONFIG,
) -> None:
    """Fetch couriers and restaurants in full, and deliveries with a lookback from their last completed scan.

    The first poll starts from midnight seven days earlier, and every later sweep reuses that lower bound.
    """
    deliveries_table = RAW_TABLES[API_DELIVERIES]
    with warehouse.load(deliveries_table) as load:
        since = datetime.fromisoformat(
            load.cursors.setdefault("reaches_back_to", str(lookback_start(now.date())))
        )
    depth = polling.depth(load.cursors, now)
    if depth != PollDepth.SWEEP:
        since = max(
            since,
            datetime.fromisoformat(load.cursors["last_read"]) - polling.reach(depth),
        )

    endpoints, first_scan_id = (
        list(ENDPOINTS),
        warehouse.progress(RAW_TABLES[API_PAGES]).load + 1,
    )
    for scan_id in range(first_scan_id, first_scan_id + polling.attempts):
        scans = [
            (scan_id, name, since if ENDPOINTS[name] == API_DELIVERIES else None)
            for name in endpoints
        ]
        poll_api(
            warehouse,
            warehouse.spark.createDataFrame(scans, SCAN_SCHEMA),
            transport,
            now,
            polling,
        )
        unpack_jobs = (
            partial(unpack_pages, warehouse, name, polling) for name in endpoints
        )
        needs_retry = run_concurrently(warehouse.spark, *unpack_jobs)
        if not (endpoints := list(compress(endpoints, needs_retry))):
            break
    with warehouse.load(deliveries_table) as load:
        if load.cursors.get("last_scan", 0) >= first_scan_id:
            load.cursors.update(dict.fromkeys(depth.value, str(now)))


def poll_api(
    warehouse: Warehouse,
    scans_df: DataFrame,
    transport: Transport,
    now: datetime,
    polling: PollingConfig = DEFAULT_POLLING_CONFIG,
) -> None:
    """Run the scans in `scans_df` (scan_id, endpoint, from_ts) that are not yet ingested, and store each response."""
    with warehouse.load(RAW_TABLES[API_PAGES]) as load:
        pending_df = find_new_rows(
            warehouse.read(
                load.table, only=build_key_filter(scans_df.select("scan_id"))
            ),
            scans_df,
            pages.SCAN_KEY,
        )
        fetched_df = fetch_pages(
            pending_df,
            transport,
            pages.PAGE_SIZE,
            polling.readers,
            polling.page_overlap,
        )
        responses_df = load.materialize(fetched_df)
        _append_raw_rows(
            load,
            responses_df.withColumn("fetched_at", timestamp(now)),
            ["scan_id", "endpoint", "page_offset"],
        )


def unpack_pages(
    warehouse: Warehouse, endpoint: str, polling: PollingConfig = DEFAULT_POLLING_CONFIG
) -> bool:
    """Ingest new and changed records from an endpoint's newly completed scans, in response order.

    Return whether offsets shifted during any scan. A shifted scan is still ingested but does not advance the cursor.
    Aborted scans yield no records and are logged.
    """
    with warehouse.load(RAW_TABLES[ENDPOINTS[endpoint]]) as load:
        responses_df = load.arrivals(RAW_TABLES[API_PAGES]).where(
            col("endpoint") == endpoint
        )
        if not load.has_input:
            return False

        def build_record_struct(payload: Column) -> Column:
            key = coalesce(
                get_json_object(payload, f"$.{SORT_FIELDS[endpoint]}"), md5(payload)
            )
            return struct(
                payload.alias("payload"),
                key.alias("key"),
                fingerprint(payload).alias("digest"),
            )

        stride = pages.PAGE_SIZE - polling.page_overlap
        parsed_df = load.materialize(
            pages.parse_pages(
                responses_df,
                transform(split_json_array("body"), build_record_struct),
                stride,
            )
        )
        outcomes_df = load.materialize(pages.compute_scan_outcomes(parsed_df, stride))
        if aborted_scans := outcomes_df.where("cause IS NOT NULL").take(3):
            log.warning(
                "Some reads were aborted and give no records, for example %s",
                aborted_scans,
            )
        records_df = load.materialize(
            pages.get_completed_scan_records(parsed_df, outcomes_df)
        )
        _append_raw_rows(
            load,
            _filter_changed_records(
                load, records_df, latest if endpoint == "deliveries" else earliest
            ),
            _RESPONSE_ORDER,
        )

        shifted_df = pages.find_shifted_scans(
            parsed_df, "key", polling.page_overlap
        ).withColumn("shifted", lit(True))
        scans_df = lookup(
            parsed_df.where("page_offset = 0"),
            outcomes_df.where("cause IS NULL").select(*pages.SCAN_KEY),
            pages.SCAN_KEY,
        )
        latest_unshifted = F.max(
            when(isnull("shifted"), struct("fetched_at", "scan_id"))
        )
        [(last_scan, any_shifted)] = (
            lookup(scans_df, shifted_df, pages.SCAN_KEY, "left")
            .agg(latest_unshifted, count("shifted") > 0)
            .collect()
        )
        if last_scan:
            load.cursors.update(
                last_read=str(last_scan.fetched_at), last_scan=last_scan.scan_id
            )
        if any_shifted:
            log.warning(
                "The %s changed during a read, which has to be repeated", endpoint
            )
        return any_shifted


def build_landing_log(warehouse: Warehouse) -> DataFrame:
    """Return the feed, id, fetch time, subject and size of each ingested document version, API response and API record."""
    response_subject = format_string(
        "%s read %d offset %d status %d",
        "endpoint",
        "scan_id",
        "page_offset",
        "http_status",
    )
    subject_by_feed = {
        **dict.fromkeys(
            COLLECTIONS.values(), concat_ws(" at ", "object_id", "update_ts")
        ),
        **dict.fromkeys(ENDPOINTS.values(), col("key")),
        API_PAGES: response_subject,
    }
    return union_all(
        warehouse.read(RAW_TABLES[feed]).select(
            lit(feed.name).alias("feed"),
            col(feed.position[0]).alias("landed_id"),
            "fetched_at",
            subject.alias("subject"),
            zeroifnull(octet_length(feed.text)).alias("text_bytes"),
        )
        for feed, subject in subject_by_feed.items()
    )


def _filter_changed_records(
    load: Load, records_df: DataFrame, deduplicate: Callable[..., DataFrame]
) -> DataFrame:
    """Return the distinct records of each key that is new or has a record differing from its latest stored version."""
    existing_df = latest(
        load.candidates(load.table, records_df.select("key")).drop("payload"),
        ["key"],
        ["arrival_id"],
    )
    changed_df = lookup(records_df, existing_df, ["key", "digest"], "left_anti")
    return load.materialize(
        deduplicate(
            matching(records_df, changed_df, ["key"]),
            ["key", "digest"],
            _RESPONSE_ORDER,
        )
    )


def _append_raw_rows(load: Load, df: DataFrame, order_by: Sequence[str]) -> None:
    """Append `df`, continuing the table's id sequence in `order_by` order. Missing columns are filled with nulls."""
    existing_count = load.cursors.get("rows_landed", 0)
    numbered_df = number_rows(df, order_by, load.table.key[0], existing_count + 1)
    missing_cols = {
        name: lit(None)
        for name in load.table.columns
        if name not in numbered_df.columns
    }
    load.write(additions(numbered_df.withColumns(missing_cols)))
    if load.written:
        load.cursors["rows_landed"] = (
            existing_count + load.counts[f"{load.table.name}.added"]
        )
