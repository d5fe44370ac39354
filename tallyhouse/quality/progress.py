"""Ingestion progress checks: backlogs, high-water marks, and updates missed by cursors or first-write-wins rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.times import timestamp
from tallyhouse.model.records import (
    COURIER,
    INITIAL_CURSOR_ID,
    INITIAL_CURSOR_TIME,
    UPDATED_SINCE_START,
)
from tallyhouse.operators.cursors import (
    plan_batches,
    read_batch_by_id,
    read_batch_by_time,
)
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import union_all
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.snapshot import Snapshot
from tallyhouse.sources.landing import (
    BONUS_OUTBOX,
    ORDER_DOCS,
    RESTAURANT_DOCS,
    USER_DOCS,
    Landing,
)

BATCH_SIZE = 1000
# Candidate lookback windows, from one hour to one month.
OVERLAP_HOURS = (1, 6, 24, 72, 168, 336, 720)
# A cursor in the middle of a bulk update, where many users share the same update timestamp.
BULK_UPDATE_CURSOR = (datetime(2024, 1, 16, 3), "63")


def plan_backlog_batches_by_id(
    spark: SparkSession,
    source_dir: str,
    after: int = INITIAL_CURSOR_ID,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Split the outbox backlog into batches by id, with the start and end cursor of each."""
    events = (
        Landing(spark, source_dir)
        .read(BONUS_OUTBOX)
        .groupBy("id")
        .agg(F.max("event_ts").alias("event_ts"))
    )
    return plan_batches(
        events, "id", after, size, F.max("event_ts").alias("latest_event_ts")
    )


def get_next_batch_by_id(
    spark: SparkSession,
    source_dir: str,
    after: int = INITIAL_CURSOR_ID,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the next `size` outbox events after an id cursor, deduplicated and in commit order."""
    return read_batch_by_id(
        Landing(spark, source_dir).read(BONUS_OUTBOX), "id", after, size
    )


def get_next_batch_by_time(
    spark: SparkSession,
    source_dir: str,
    after: tuple[datetime, str] = BULK_UPDATE_CURSOR,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the next `size` user updates after a (timestamp, key) cursor, without skipping timestamp ties."""
    documents = Landing(spark, source_dir).read(USER_DOCS)
    updates = documents.groupBy("update_ts", "object_id").agg(
        F.max("arrival_id").alias("arrival_id")
    )
    return read_batch_by_time(updates, "update_ts", "object_id", after, size)


def compute_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the order feed's row count, late row count and running high-water mark per shard and day.

    A row is late if it was fetched over an hour after its update. The window runs over daily aggregates, so even
    the largest shard's partition has at most one row per day.
    """
    documents = Landing(spark, source_dir).read(ORDER_DOCS).fillna("", "shard_key")
    update_cursor = struct(
        col("update_ts").alias("last_ts"), col("object_id").alias("last_key")
    )
    daily_stats = documents.groupBy(
        "shard_key", to_date("fetched_at").alias("fetch_date")
    ).agg(
        count("*").alias("row_count"),
        count_if(_arrival_delay_exceeds(hours=1)).alias("late_rows"),
        F.max(when(isnotnull("update_ts"), update_cursor)).alias("newest"),
    )
    high_water_mark = F.max("newest").over(
        Window.partitionBy("shard_key").orderBy("fetch_date")
    )
    return daily_stats.withColumn("newest", high_water_mark).select(
        "shard_key", "fetch_date", "row_count", "late_rows", "newest.*"
    )


def find_rows_behind_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find late-arriving order updates that a strict timestamp cursor would skip, having already passed them."""
    documents = (
        Landing(spark, source_dir).read(ORDER_DOCS).where("update_ts IS NOT NULL")
    )
    max_update_ts = F.max("update_ts").alias("newest")
    polls = OrderedGroups.of(
        documents.groupBy("fetched_at").agg(max_update_ts), [], ["fetched_at"]
    )
    cursor_ts = greatest("reached", timestamp(INITIAL_CURSOR_TIME)).alias("cursor_ts")
    cursors = polls.before("reached", "max", "newest").rows.select(
        "fetched_at", cursor_ts
    )
    updates = documents.groupBy("object_id", "update_ts").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    late_updates = lookup(updates, cursors, "fetched_at").where(
        "update_ts <= cursor_ts"
    )
    return lookup(
        late_updates, documents.groupBy("object_id").agg(max_update_ts), "object_id"
    ).selectExpr(
        "object_id",
        "update_ts",
        "fetched_at",
        "cursor_ts",
        "update_ts = newest AS is_newest",
    )


def count_late_arrivals(
    spark: SparkSession, source_dir: str, overlaps: Sequence[int] = OVERLAP_HOURS
) -> DataFrame:
    """Count the updates per document feed whose arrival delay exceeds each of `overlaps`, in hours.

    A poll with that lookback window could miss these updates, so use the counts to choose an overlap.
    """
    landing = Landing(spark, source_dir)
    arrivals = union_all(
        landing.read(feed)
        .where(UPDATED_SINCE_START)
        .withColumn("source_table", lit(feed.name))
        for feed in (USER_DOCS, RESTAURANT_DOCS, ORDER_DOCS)
    )
    updates = arrivals.groupBy("source_table", "object_id", "update_ts").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    overlap_counts = (
        struct(
            lit(hours).alias("overlap_hours"),
            count("*").alias("update_count"),
            count_if(_arrival_delay_exceeds(hours)).alias("later_count"),
        )
        for hours in overlaps
    )
    counts_by_feed = updates.groupBy("source_table").agg(
        array(*overlap_counts).alias("counts")
    )
    return counts_by_feed.select("source_table", inline("counts"))


def find_ignored_courier_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find couriers whose stored name is stale because the courier dimension is first-write-wins."""
    courier_records = Snapshot(spark, source_dir).parse_once(COURIER).valid(COURIER)
    name_history = OrderedGroups.of(
        courier_records, ["courier_id"], ["arrival_id"]
    ).previous("name_before", "courier_name")
    return (
        name_history.rows.where("courier_name != name_before")
        .groupBy("courier_id")
        .agg(
            min_by("name_before", "arrival_id").alias("stored_name"),
            max_by("courier_name", "arrival_id").alias("latest_name"),
            count("*").alias("name_changes"),
            max_by("fetched_at", "arrival_id").alias("changed_at"),
        )
        .where("stored_name != latest_name")
    )


def _arrival_delay_exceeds(hours: int) -> Column:
    return col("fetched_at") - make_dt_interval(hours=lit(hours)) > col("update_ts")
