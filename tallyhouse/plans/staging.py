"""Staging: replicate the latest state of each source table, one row per key, and store its valid records."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import timestamp
from tallyhouse.model import envelopes
from tallyhouse.model.records import (
    API_VERSION,
    DOCUMENT_VERSION,
    INITIAL_CURSOR_ID,
    INITIAL_CURSOR_TIME,
)
from tallyhouse.operators.constraints import first_failed_check
from tallyhouse.operators.merges import earliest, latest, union_all
from tallyhouse.operators.payloads import conform
from tallyhouse.plans import tables
from tallyhouse.plans.tables import FEED_BY_TABLE, VALIDATED
from tallyhouse.plans.validation import (
    FIRST_RUN_DATE,
    get_envelope_type,
    parse_once,
    store_validated_records,
)
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.landing import POLLED_FEEDS, Landing
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Load, Warehouse

RANK_CHECKS = {
    "negative_percent": "bonus_percent >= 0",
    "name_too_long": "length(name) <= 2048",
}

# Cursor holding the (update time, key) high-water mark of the staged rows, from which polling resumes.
TIME_CURSOR = "newest_update"


def stage(
    warehouse: Warehouse,
    landing: Landing,
    targets: Iterable[Table] = tables.STAGING,
    run_date: date = FIRST_RUN_DATE,
) -> None:
    """Incrementally load staging tables from their feeds, each from its own cursor.

    Cursors track arrival order rather than event time, so late-arriving records are never skipped.
    Tables at the same cursor position in a feed share a single scan, which parses each payload once.
    """
    table_groups = defaultdict(list)
    for table in targets:
        feed = FEED_BY_TABLE[table]
        table_groups[
            feed, str(warehouse.progress(table).cursors.get(feed.name))
        ].append(table)
    jobs = (
        partial(_ingest_table_group, warehouse, landing, group, run_date)
        for group in table_groups.values()
    )
    run_concurrently(warehouse.spark, *jobs)


def _ingest_table_group(
    warehouse: Warehouse, landing: Landing, group: Sequence[Table], run_date: date
) -> None:
    feed = FEED_BY_TABLE[group[0]]
    record_type = next(
        (VALIDATED[table] for table in group if table in VALIDATED), None
    )
    with ExitStack() as stack:
        primary_load, *other_loads = (
            stack.enter_context(warehouse.load(table)) for table in group
        )

        def parse_payloads(rows: DataFrame) -> DataFrame:
            if feed not in POLLED_FEEDS:
                return rows
            # Feed size does not predict the size of an incremental batch, which is often too small to justify a shuffle.
            in_place = bool(other_loads) and not primary_load.is_first
            return conform(
                rows,
                feed.text,
                (record_type or get_envelope_type(primary_load, run_date)).fields,
                in_place,
            )

        initial_cursor = {"id": INITIAL_CURSOR_ID} if feed.position == ("id",) else None
        batch_df = primary_load.take(
            landing,
            feed,
            initial_cursor,
            copy_as=parse_payloads if other_loads else None,
        )
        if not primary_load.has_input:
            return
        envelope_type, rows = get_envelope_type(primary_load, run_date), (
            batch_df if other_loads else parse_payloads(batch_df)
        )
        for load in other_loads:
            load.take_same(primary_load, feed)
        if other_loads and record_type.arrives_twice:
            rows = primary_load.mark_copies(rows, feed.position[0], shared=True)

        def write_table(load: Load) -> None:
            if load.table in VALIDATED:
                parsed_df = (
                    rows
                    if envelope_type
                    else parse_once(load, rows, in_place=bool(other_loads))
                )
                store_validated_records(load, batch_df, parsed_df, run_date)
            else:
                _merge(load, envelope_type.wrap(rows) if envelope_type else rows)

        run_concurrently(
            warehouse.spark,
            *(partial(write_table, load) for load in (primary_load, *other_loads)),
        )


def _merge(load: Load, rows: DataFrame) -> None:
    """Idempotently merge source rows or their envelopes into a staging table, using that table's merge strategy."""
    match load.table:
        case tables.STG_BONUS_RANKS:
            ranks_df = rows.withColumn("reason", first_failed_check(RANK_CHECKS))
            load.replace(
                load.warehouse.read_all(
                    load.table, only=load.among(ranks_df.select("id"))
                ),
                ranks_df,
            )
        case tables.STG_BONUS_USERS | tables.STG_BONUS_EVENTS:
            last_id = load.before.cursors.get(FEED_BY_TABLE[load.table].name, {}).get(
                "id", INITIAL_CURSOR_ID
            )
            load.insert_absent(load.without_copies(rows, "id"), beyond={"id": last_id})
        case tables.STG_API_COURIERS | tables.STG_API_RESTAURANTS:
            deduplicated_df, observation = _deduplicate_envelopes(
                load, rows, earliest, API_VERSION
            )
            load.insert_absent(deduplicated_df)
            _record_ingest_counts(load, observation.get)
        case tables.STG_API_DELIVERIES:
            _upsert_envelopes(load, rows, API_VERSION)
        case _:
            _upsert_envelopes(load, rows, DOCUMENT_VERSION)


def _upsert_envelopes(
    load: Load, envelopes_df: DataFrame, version_cols: Sequence[str]
) -> None:
    deduplicated_df, observation = _deduplicate_envelopes(
        load, envelopes_df, latest, version_cols
    )
    load.upsert(deduplicated_df, version_cols, bulky=["object_value"])
    metrics = observation.get
    _record_ingest_counts(load, metrics)
    if metrics["rows_taken"]:
        high_water_mark = [metrics["last_ts"], metrics["last_key"]]
        load.cursors[TIME_CURSOR] = max(
            high_water_mark, load.cursors.get(TIME_CURSOR, high_water_mark)
        )


def _deduplicate_envelopes(
    load: Load,
    envelopes_df: DataFrame,
    deduplicate: Callable[..., DataFrame],
    version_cols: Sequence[str],
) -> tuple[DataFrame, Observation]:
    """Return one canonicalized envelope per key plus all rejects, and an observation that is populated on write."""
    # Rejected rows may have duplicate or null keys, so group them by arrival id to preserve each one.
    is_accepted = isnull("reason")
    keyed_df = envelopes_df.withColumn(
        "reject_id", when(~is_accepted, col("arrival_id"))
    )
    agg_exprs = count("*").alias("versions"), F.max("update_ts").alias("newest")
    deduplicated_df = deduplicate(
        keyed_df, ["object_id", "reject_id"], version_cols, *agg_exprs
    )
    last_update = F.max(when(is_accepted, struct("newest", "object_id")))
    observation = Observation()
    metric_exprs = (
        zeroifnull(F.sum(when(is_accepted, col("versions")))).alias("rows_taken"),
        count_if(is_accepted).alias("keys_taken"),
        last_update["newest"].cast("string").alias("last_ts"),
        last_update["object_id"].alias("last_key"),
    )
    canonical_df = envelopes.canonicalize_payloads(
        deduplicated_df.observe(observation, *metric_exprs)
    )
    return (
        canonical_df
        if load.is_first or load.in_one_task
        else load.materialize(canonical_df)
    ), observation


def _record_ingest_counts(load: Load, metrics: Mapping[str, int]) -> None:
    load.counts.update({name: metrics[name] for name in ("rows_taken", "keys_taken")})


def get_staging_status(
    warehouse: Warehouse, tables_by_label: dict[str, Table]
) -> DataFrame:
    """Return each staging table's cumulative read, accepted and rejected counts, current row count and cursors."""

    def get_table_status(label: str, table: Table) -> DataFrame:
        loads = warehouse.history(table)
        cursors = loads[-1].cursors if loads else {}
        last_ts, last_key = cursors.get(TIME_CURSOR, (None, None))
        total_counts = sum((Counter(load.counts) for load in loads), Counter())
        return warehouse.read(table).agg(
            lit(label).alias("label"),
            lit(total_counts["rows_read"]).cast("bigint").alias("rows_read"),
            lit(total_counts["rows_taken"]).cast("bigint").alias("rows_taken"),
            lit(total_counts[f"{table.name}_rejects.added"])
            .cast("bigint")
            .alias("rows_rejected"),
            count("*").alias("rows_staged"),
            lit(cursors.get(FEED_BY_TABLE[table].name, {}).get("id", INITIAL_CURSOR_ID))
            .cast("bigint")
            .alias("last_id"),
            lit(last_ts).cast("timestamp_ntz").alias("last_ts"),
            lit(last_key).cast("string").alias("last_key"),
        )

    return union_all(
        get_table_status(label, table) for label, table in tables_by_label.items()
    )


def stage_order_system(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the document store's three collections and return the load status of each."""
    collections = {
        "restaurants": tables.STG_RESTAURANTS,
        "users": tables.STG_USERS,
        "orders": tables.STG_ORDERS,
    }
    warehouse = Warehouse(spark, warehouse_dir)
    stage(warehouse, Landing(spark, source_dir), collections.values())
    return get_staging_status(warehouse, collections).select(
        col("label").alias("collection"),
        "rows_read",
        (col("rows_read") - col("rows_taken") - col("rows_rejected")).alias(
            "rows_skipped"
        ),
        "rows_rejected",
        "rows_staged",
        coalesce("last_ts", timestamp(INITIAL_CURSOR_TIME)).alias("last_ts"),
        "last_key",
    )


def stage_bonus_system(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the loyalty database's three tables by id cursor and return the load status of each."""
    sources = {
        "ranks": tables.STG_BONUS_RANKS,
        "users": tables.STG_BONUS_USERS,
        "outbox": tables.STG_BONUS_EVENTS,
    }
    warehouse = Warehouse(spark, warehouse_dir)
    stage(warehouse, Landing(spark, source_dir), sources.values())
    return get_staging_status(warehouse, sources).selectExpr(
        "label AS source_table", "rows_read", "rows_rejected", "rows_staged", "last_id"
    )


def stage_courier_api(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Stage the courier API's three endpoints and return the load status of each.

    The first run loads deliveries from midnight seven days before its `run_date`; later runs reuse that lower bound.
    """
    endpoints = {
        "couriers": tables.STG_API_COURIERS,
        "restaurants": tables.STG_API_RESTAURANTS,
        "deliveries": tables.STG_API_DELIVERIES,
    }
    warehouse = Warehouse(spark, warehouse_dir)
    stage(warehouse, Landing(spark, source_dir), endpoints.values(), run_date)
    return get_staging_status(warehouse, endpoints).selectExpr(
        "label AS endpoint",
        "rows_read",
        "rows_read - rows_taken AS rows_refused",
        "rows_staged",
        "last_ts",
    )


def stg_bonus_ranks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replicate the loyalty ranks, rejecting those with a negative percent or a name over the length limit."""
    return _load_staging_table(tables.STG_BONUS_RANKS, spark, source_dir, warehouse_dir)


def stg_bonus_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replicate the mapping from loyalty accounts to users. Existing accounts are never overwritten."""
    return _load_staging_table(tables.STG_BONUS_USERS, spark, source_dir, warehouse_dir)


def stg_bonus_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replicate the loyalty outbox, deduplicating events and leaving their payloads unparsed."""
    return _load_staging_table(
        tables.STG_BONUS_EVENTS, spark, source_dir, warehouse_dir
    )


def stg_restaurants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest parseable version of each restaurant document, including its menu."""
    return _load_staging_table(tables.STG_RESTAURANTS, spark, source_dir, warehouse_dir)


def stg_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest parseable version of each user document."""
    return _load_staging_table(tables.STG_USERS, spark, source_dir, warehouse_dir)


def stg_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest parseable version of each order document."""
    return _load_staging_table(tables.STG_ORDERS, spark, source_dir, warehouse_dir)


def stg_api_couriers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage couriers from the API, keeping the earliest record for each courier."""
    return _load_staging_table(
        tables.STG_API_COURIERS, spark, source_dir, warehouse_dir
    )


def stg_api_restaurants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage restaurants from the API, keeping the earliest record for each restaurant."""
    return _load_staging_table(
        tables.STG_API_RESTAURANTS, spark, source_dir, warehouse_dir
    )


def stg_api_deliveries(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Stage the latest record of each delivery, starting from midnight seven days before the first `run_date`."""
    return _load_staging_table(
        tables.STG_API_DELIVERIES, spark, source_dir, warehouse_dir, run_date
    )


def _load_staging_table(
    table: Table,
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    stage(warehouse, Landing(spark, source_dir), [table], run_date)
    return warehouse.read(table)
