"""Streaming queries that incrementally update the warehouse tables.

Each stream reads all upstream feeds of its target tables, so a late-arriving user, restaurant or courier triggers a
refresh just as a new order does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model.records import INITIAL_CURSOR_ID
from tallyhouse.plans import tables
from tallyhouse.plans.detail import load_detail, with_ancestors
from tallyhouse.plans.marts import FACTS, refresh_marts
from tallyhouse.sources.landing import BONUS_OUTBOX, Feed, Landing
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    CATCH_UP_TRIGGER,
    FeedBatch,
    Pace,
    start_feed_stream,
    start_validated_stream,
)


def follow_outbox(
    warehouse: Warehouse, inbox: Landing, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Stage each outbox event exactly once, even with duplicate events or stream restarts."""

    def stage_events(batches: Mapping[Feed, FeedBatch]) -> None:
        events_df, row_count = batches[BONUS_OUTBOX]
        with warehouse.load(tables.STG_BONUS_EVENTS) as load:
            load.receive(row_count)
            load.insert_absent(
                events_df.where(col("id") > INITIAL_CURSOR_ID).dropDuplicates(["id"])
            )

    return start_feed_stream(
        tables.STG_BONUS_EVENTS.name,
        warehouse,
        inbox,
        [BONUS_OUTBOX],
        stage_events,
        pace,
    )


def follow_sales(
    warehouse: Warehouse, inbox: Landing, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Stream updates to the sales fact table; orders, payments and their parent records may arrive in any order."""
    return _follow(warehouse, inbox, pace, tables.FCT_PRODUCT_SALES)


def follow_settlements(
    warehouse: Warehouse, inbox: Landing, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Stream updates to the daily restaurant settlements as payments, cancellations and order changes arrive."""
    return _follow(warehouse, inbox, pace, tables.SETTLEMENT_REPORT)


def follow_ledger(
    warehouse: Warehouse, inbox: Landing, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Stream updates to the courier ledger as deliveries and their corrections arrive."""
    return _follow(warehouse, inbox, pace, tables.COURIER_LEDGER)


def follow_marts(
    warehouse: Warehouse, inbox: Landing, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Stream updates from all six feeds to both marts through a shared detail layer."""
    return _follow(warehouse, inbox, pace, *tables.MARTS)


def _follow(
    warehouse: Warehouse, inbox: Landing, pace: Pace, *targets: Table
) -> StreamingQuery:
    fact_tables = [FACTS.get(target, target) for target in targets]
    upstream_tables = [
        table for table in tables.VALIDATED if table in with_ancestors(fact_tables)
    ]

    def refresh_targets() -> None:
        load_detail(warehouse, None, fact_tables)
        refresh_marts(warehouse, [target for target in targets if target in FACTS])

    return start_validated_stream(
        "-".join(target.name for target in targets),
        warehouse,
        inbox,
        upstream_tables,
        refresh_targets,
        pace,
    )
