"""Key integrity checks: duplicate keys, orphaned foreign keys and records blocked by a missing parent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, inline, lit, min_by, when

from tallyhouse.functions.money import sum_amount
from tallyhouse.model import facts
from tallyhouse.model.records import COURIER, DELIVERY, ORDER, PAYMENT, RESTAURANT, USER
from tallyhouse.operators.constraints import find_orphaned_keys, find_duplicate_keys
from tallyhouse.operators.lookups import ParentTable, flag_missing_parents
from tallyhouse.operators.merges import union_all
from tallyhouse.plans.detail import load_detail
from tallyhouse.plans.snapshot import Snapshot
from tallyhouse.plans.tables import DM_DELIVERIES, DM_ORDERS
from tallyhouse.sources.landing import (
    BONUS_OUTBOX,
    ORDER_DOCS,
    RESTAURANT_DOCS,
    USER_DOCS,
    Landing,
)
from tallyhouse.store.warehouse import Warehouse


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate business keys in each feed. One distinct payload means exact duplicates; more mean conflicts."""
    landing = Landing(spark, source_dir)
    keyed_feeds = [
        *(
            (feed, landing.read(feed), "object_id")
            for feed in (USER_DOCS, RESTAURANT_DOCS, ORDER_DOCS)
        ),
        (BONUS_OUTBOX, landing.read(BONUS_OUTBOX), col("id").cast("string")),
        (
            COURIER.feed,
            COURIER.readable(landing.read(COURIER.feed), "courier_id"),
            "courier_id",
        ),
        (
            DELIVERY.feed,
            DELIVERY.readable(landing.read(DELIVERY.feed), "delivery_key"),
            "delivery_key",
        ),
    ]
    keyed_payloads = union_all(
        df.select(lit(feed.name), key, feed.text).toDF(
            "source_table", "key_value", "text"
        )
        for feed, df, key in keyed_feeds
    )
    duplicates = find_duplicate_keys(
        keyed_payloads.where("key_value IS NOT NULL"),
        ["source_table", "key_value"],
        "text",
    )
    return duplicates.withColumnRenamed("variants", "distinct_payloads")


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned foreign keys across the three sources, with the number of child rows referencing each."""
    snapshot = Snapshot(spark, source_dir).parse_once(
        USER, RESTAURANT, ORDER, PAYMENT, DELIVERY
    )
    payments = snapshot.valid(PAYMENT)
    accounts = snapshot.accounts.selectExpr(
        "id AS account_id", "order_user_id AS user_id"
    )
    relations = {
        "order_user": (snapshot.current_orders, snapshot.valid(USER), "user_id"),
        "order_restaurant": (
            snapshot.current_orders,
            snapshot.valid(RESTAURANT),
            "restaurant_id",
        ),
        "payment_order": (payments, snapshot.valid(ORDER), "order_key"),
        "payment_product": (
            payments.select(inline("lines")),
            snapshot.known_products,
            "product_id",
        ),
        "payment_account": (payments, accounts, "account_id"),
        "delivery_courier": (
            snapshot.current_deliveries,
            snapshot.valid(COURIER),
            "courier_id",
        ),
        "delivery_order": (
            snapshot.current_deliveries,
            snapshot.valid(ORDER),
            "order_key",
        ),
        "account_user": (accounts, snapshot.valid(USER), "user_id"),
    }
    return union_all(
        find_orphaned_keys(children, parents, key).select(
            lit(name).alias("relation"),
            col(key).cast("string").alias("missing_key"),
            "child_count",
        )
        for name, (children, parents, key) in relations.items()
    )


def get_pending_records(warehouse: Warehouse) -> DataFrame:
    """Return the stored pending orders and deliveries, each with its first missing parent."""
    return union_all(
        warehouse.read(table.aside)
        .withColumnsRenamed({table.key[0]: "record_key", "reason": "missing_parent"})
        .select(
            lit(kind).alias("kind"),
            "record_key",
            "missing_parent",
            "missing_key",
            "fetched_at",
        )
        for kind, table in {"order": DM_ORDERS, "delivery": DM_DELIVERIES}.items()
    )


def split_unresolved(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load orders and deliveries, route those with missing parents to pending tables, and return the pending rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_detail(warehouse, Landing(spark, source_dir), [DM_DELIVERIES])
    return get_pending_records(warehouse)


def find_blocked_payments(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each payment blocked by a missing order or product, with the amount excluded from the fact table."""
    is_unknown_product = col("lacks_product")
    payments = (
        flag_missing_parents(lines, ParentTable("product", products, "product_id"))
        .groupBy("event_id", "order_key")
        .agg(
            count("line_no").cast("int").alias("line_count"),
            count_if(is_unknown_product).cast("int").alias("unknown_lines"),
            min_by("product_id", when(is_unknown_product, col("line_no"))).alias(
                "first_unknown_product"
            ),
            sum_amount("total_sum").alias("held_sum"),
        )
    )
    blocked = flag_missing_parents(
        payments, ParentTable("order", orders, "order_key")
    ).where("lacks_order OR unknown_lines > 0")
    reason = when(col("lacks_order"), "order").otherwise("product")
    return blocked.select(
        "event_id",
        col("order_key").alias("order_id"),
        reason.alias("reason"),
        *payments.columns[2:],
    )


def report_blocked_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report valid payments that are blocked in full because their order or one of their products is missing."""
    snapshot = Snapshot(spark, source_dir)
    return find_blocked_payments(
        facts.explode_payment_lines(snapshot.valid(PAYMENT), keep_empty=True),
        snapshot.orders,
        snapshot.known_products,
    )
