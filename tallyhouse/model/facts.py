"""Orders, deliveries and sale lines, with referential integrity checks against their parent tables.

A row whose parents all exist has a null `reason` and can be loaded. Otherwise, `reason` names the first missing
parent and the row is deferred. Surrogate keys are derived from business keys, so the joins are only existence
checks and need only key columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, posexplode, posexplode_outer, when

from tallyhouse.functions.money import MONEY
from tallyhouse.functions.times import month_start
from tallyhouse.model.dimensions import build_surrogate_keys
from tallyhouse.model.records import API_VERSION, DOCUMENT_VERSION
from tallyhouse.operators.lookups import (
    ParentTable,
    ParentFilter,
    flag_missing_parents,
    lookup,
    resolve_parents,
)
from tallyhouse.operators.merges import latest

IS_CLOSED = "order_status = 'CLOSED'"


def filter_resolved(df: DataFrame) -> DataFrame:
    """Return the rows with no missing parents."""
    return df.where("reason IS NULL").drop("reason", "missing_key")


def current_orders(versions: DataFrame) -> DataFrame:
    """Return the latest valid version of each order."""
    return latest(versions, ["order_key"], DOCUMENT_VERSION)


def current_deliveries(records: DataFrame) -> DataFrame:
    """Return the latest valid record of each delivery, by arrival order."""
    return latest(records, ["delivery_key"], API_VERSION)


def explode_payment_lines(payments: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per payment line. With `keep_empty`, a payment with no lines gets a row with a null `line_no`."""
    explode = posexplode_outer if keep_empty else posexplode
    return payments.select("*", explode("lines").alias("line_no", "line")).selectExpr(
        "event_id",
        "line_no",
        "order_key",
        "line.product_id",
        "line.quantity AS count",
        "line.price",
        "line.product_cost AS total_sum",
        "line.bonus_payment",
        "line.bonus_grant",
    )


def resolve_orders(
    orders: DataFrame,
    restaurants: DataFrame,
    users: DataFrame,
    parent_filter: ParentFilter,
) -> DataFrame:
    """Check current orders against restaurants, then users. The time dimension always has every order timestamp."""
    parents = ParentTable("restaurant", restaurants, "restaurant_id"), ParentTable(
        "user", users, "user_id"
    )
    surrogate_keys = build_surrogate_keys(
        order="order_key",
        restaurant="restaurant_id",
        timestamp="order_ts",
        user="user_id",
    )
    return resolve_parents(orders, *map(parent_filter, parents)).withColumns(
        surrogate_keys | {"order_month": month_start("order_ts")}
    )


def resolve_deliveries(
    deliveries: DataFrame,
    couriers: DataFrame,
    orders: DataFrame,
    parent_filter: ParentFilter,
) -> DataFrame:
    """Check current deliveries against couriers, then loaded orders. Resolved rows are paid in their `order_month`."""
    parents = ParentTable("courier", couriers, "courier_id"), ParentTable(
        "order", orders, "order_key", ("order_month",)
    )
    surrogate_keys = build_surrogate_keys(
        delivery="delivery_key", courier="courier_id", order="order_key"
    )
    column_updates = {
        "rate": col("rate").cast(MONEY),
        "order_month": when(isnull("reason"), col("order_month")),
    }
    return resolve_parents(deliveries, *map(parent_filter, parents)).withColumns(
        surrogate_keys | column_updates
    )


def resolve_sales(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    parent_filter: ParentFilter,
    prepare_for_join: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Check stored payment lines against loaded orders, then products. All lines of a payment are deferred together.

    The few payments with an unknown product are found using only two columns, then passed through `prepare_for_join`.
    """
    order, product = map(
        parent_filter,
        (
            ParentTable("order", orders, "order_key"),
            ParentTable("product", products, "product_id"),
        ),
    )
    unmatched_lines = flag_missing_parents(
        lines.select("event_id", "product_id"), product
    ).where(product.flag)
    unresolved_payments = prepare_for_join(
        unmatched_lines.select("event_id").distinct()
    ).withColumn(product.flag, lit(True))
    flagged = lookup(
        flag_missing_parents(lines, order), unresolved_payments, "event_id", "left"
    )
    reason = (
        when(col("lacks_order"), "order")
        .when(col("lacks_product"), "product")
        .alias("reason")
    )
    return flagged.select(*lines.columns, reason).withColumns(
        build_surrogate_keys(order="order_key", product="product_id")
    )
