"""Streaming queries that maintain small operational tables: order states, payment totals and unpaid deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import sum_line_amounts, sum_amount
from tallyhouse.functions.times import interval_start
from tallyhouse.model import facts
from tallyhouse.model.records import API_VERSION, DOCUMENT_VERSION
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import union_all
from tallyhouse.plans.tables import VALID_DELIVERIES, VALID_ORDERS, VALID_PAYMENTS
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.landing import Landing
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse
from tallyhouse.streaming.runner import CATCH_UP_TRIGGER, Pace, start_validated_stream

INTERVAL_MINUTES = 15

CURRENT_ORDERS = Table.of(
    "live",
    "current_orders",
    "order_key string, arrival_id bigint, update_ts timestamp_ntz, order_status string, order_ts timestamp_ntz, "
    "restaurant_id string, user_id string",
    "order_key",
)
PAYMENT_TOTALS = Table.of(
    "live",
    "payment_totals",
    "window_start timestamp_ntz, payment_count bigint, total_sum decimal(20,2), bonus_payment_sum decimal(20,2), "
    "bonus_grant_sum decimal(20,2)",
    "window_start",
)
_DELIVERY_SCHEMA = "delivery_id string, order_id string, courier_id string, delivery_ts timestamp_ntz, sum decimal(14,2)"
CURRENT_DELIVERIES = Table.of(
    "live",
    "current_deliveries",
    f"{_DELIVERY_SCHEMA}, arrival_id bigint",
    "delivery_id",
)
PAID_ORDERS = Table.of("live", "paid_orders", "order_id string", "order_id")
UNPAID_DELIVERIES = Table.of(
    "live",
    "unpaid_deliveries",
    _DELIVERY_SCHEMA,
    "delivery_id",
    clustered_by="order_id",
)


def update_current_orders(warehouse: Warehouse) -> None:
    """Upsert newly validated order versions; an older version never overwrites a newer one."""
    with warehouse.load(CURRENT_ORDERS) as load:
        versions_df = load.arrivals(VALID_ORDERS)
        if load.has_input:
            load.upsert(facts.current_orders(versions_df), DOCUMENT_VERSION)


def update_payment_totals(warehouse: Warehouse) -> None:
    """Add newly validated payments to the totals of their 15-minute windows.

    Validation deduplicates by event ID, and the totals are committed together with the cursor, so no payment
    is double-counted.
    """
    with warehouse.load(PAYMENT_TOTALS) as load:
        payments_df = load.arrivals(VALID_PAYMENTS).select(
            interval_start("event_ts", INTERVAL_MINUTES).alias("window_start"),
            lit(1).alias("payment_count"),
            sum_line_amounts("lines", "product_cost").alias("total_sum"),
            sum_line_amounts("lines", "bonus_payment").alias("bonus_payment_sum"),
            sum_line_amounts("lines", "bonus_grant").alias("bonus_grant_sum"),
        )
        if load.has_input:
            existing_df = load.with_keys_of(PAYMENT_TOTALS, payments_df)
            agg_exprs = (
                sum_amount(measure).alias(measure)
                for measure in payments_df.columns[1:]
            )
            load.replace(
                existing_df,
                payments_df.unionByName(existing_df)
                .groupBy("window_start")
                .agg(*agg_exprs),
            )


def update_current_deliveries(warehouse: Warehouse) -> None:
    """Upsert newly validated deliveries, keeping the record most recently returned by the API."""
    with warehouse.load(CURRENT_DELIVERIES) as load:
        deliveries_df = facts.current_deliveries(
            load.arrivals(VALID_DELIVERIES).drop("address")
        )
        if load.has_input:
            renamed_df = deliveries_df.withColumnsRenamed(
                {"delivery_key": "delivery_id", "order_key": "order_id"}
            )
            load.upsert(renamed_df, API_VERSION)


def update_paid_orders(warehouse: Warehouse) -> None:
    """Insert the order IDs of newly validated payments, skipping those already stored."""
    with warehouse.load(PAID_ORDERS) as load:
        payments_df = load.arrivals(VALID_PAYMENTS)
        if load.has_input:
            load.insert_absent(
                payments_df.selectExpr("order_key AS order_id").distinct()
            )


def update_unpaid_deliveries(warehouse: Warehouse) -> None:
    """Recompute unpaid deliveries for orders that were paid or had a delivery added or removed.

    Each of the three tables is clustered by its lookup key, which avoids scanning the full history.
    """
    run_concurrently(
        warehouse.spark,
        partial(update_current_deliveries, warehouse),
        partial(update_paid_orders, warehouse),
    )
    with warehouse.load(UNPAID_DELIVERIES) as load:
        changed_df = load.changes(CURRENT_DELIVERIES)
        newly_paid_df = load.arrivals(PAID_ORDERS)
        if load.has_input:
            existing_df = load.pin(
                load.matching(
                    UNPAID_DELIVERIES,
                    changed_df.select("order_id").union(newly_paid_df),
                )
            )
            current_df = load.pin(
                load.matching(
                    CURRENT_DELIVERIES,
                    union_all([changed_df, existing_df]).select("delivery_id"),
                )
            )
            load.replace(
                existing_df,
                lookup(
                    current_df,
                    load.with_keys_of(PAID_ORDERS, current_df),
                    "order_id",
                    "left_anti",
                ),
            )


def follow_current_orders(
    warehouse: Warehouse, inbox: Landing, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Maintain the latest valid state of each order, even if its user or restaurant is unknown."""
    refresh = partial(update_current_orders, warehouse)
    return start_validated_stream(
        CURRENT_ORDERS.name, warehouse, inbox, [VALID_ORDERS], refresh, pace
    )


def follow_payment_totals(
    warehouse: Warehouse, inbox: Landing, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Maintain payment totals per 15-minute event-time window, including late payments and excluding duplicates."""
    refresh = partial(update_payment_totals, warehouse)
    return start_validated_stream(
        PAYMENT_TOTALS.name, warehouse, inbox, [VALID_PAYMENTS], refresh, pace
    )


def follow_unpaid_deliveries(
    warehouse: Warehouse, inbox: Landing, pace: Pace = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Track deliveries whose order has no payment, removing each when its payment arrives."""
    refresh = partial(update_unpaid_deliveries, warehouse)
    return start_validated_stream(
        UNPAID_DELIVERIES.name,
        warehouse,
        inbox,
        [VALID_DELIVERIES, VALID_PAYMENTS],
        refresh,
        pace,
    )
