"""Customer behaviour reports: cohort retention and market basket analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    months_between,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.money import sum_amount
from tallyhouse.functions.times import month_start
from tallyhouse.model.facts import IS_CLOSED
from tallyhouse.operators.lookups import lookup
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.runtime import materialize

# Approximate block size for pair generation. Splitting baskets into blocks distributes large ones across tasks.
PRODUCTS_PER_BLOCK = 64

_AMOUNTS = {
    "sales_sum": "total_sum",
    "bonus_payment_sum": "bonus_payment",
    "bonus_grant_sum": "bonus_grant",
}
_BASKET_KEY = ["restaurant_id", "order_key"]


def compute_cohort_activity(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate active customers, orders and amounts by cohort month and months elapsed since it.

    A customer's cohort is the month of their first closed order. Orders are pre-aggregated by customer and month,
    so each partition of either window holds at most one row per calendar month.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _AMOUNTS]
    order_totals = (
        sales.withColumnsRenamed({old: new for new, old in _AMOUNTS.items()})
        .groupBy("order_key")
        .agg(*sum_exprs)
    )
    customer_months = (
        lookup(orders.where(IS_CLOSED), order_totals, "order_key", "left")
        .groupBy("user_id", month_start("order_ts").alias("month"))
        .agg(count("*").alias("order_count"), *sum_exprs)
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = customer_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        F.sum("order_count").alias("order_count"),
        *(sum_amount(name).alias(name) for name in _AMOUNTS),
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return activity.select(
        *activity.columns[:2], cohort_size.alias("cohort_size"), *activity.columns[2:]
    )


def find_frequent_product_pairs(
    orders: DataFrame, sales: DataFrame, least_orders: int
) -> DataFrame:
    """Return each restaurant's product pairs that co-occur in at least `least_orders` closed orders, with their lift.

    Products below this minimum support cannot be in a frequent pair, so they are pruned before pair generation.
    """
    closed_orders = orders.where(IS_CLOSED).select(*_BASKET_KEY)
    items = materialize(
        lookup(sales, closed_orders, "order_key")
        .select(*_BASKET_KEY, "product_id")
        .distinct()
    )
    frequent_products = materialize(
        items.groupBy("restaurant_id", "product_id")
        .count()
        .where(col("count") >= least_orders)
    )
    pairs = (
        _generate_basket_pairs(
            lookup(items, frequent_products, ["restaurant_id", "product_id"])
        )
        .groupBy("restaurant_id", "product_a", "product_b")
        .agg(count("*").alias("pair_orders"))
        .where(col("pair_orders") >= least_orders)
    )
    pair_stats = pairs
    for side in "ab":
        join_keys = ["restaurant_id", f"product_{side}"]
        pair_stats = lookup(
            pair_stats, frequent_products.toDF(*join_keys, f"{side}_orders"), join_keys
        )
    order_counts = items.groupBy("restaurant_id").agg(
        count_distinct("order_key").alias("all_orders")
    )
    lift = expr(
        "double(pair_orders) * all_orders / (double(a_orders) * b_orders)"
    ).alias("lift")
    return lookup(pair_stats, order_counts, "restaurant_id").select(
        *pairs.columns, "a_orders", "b_orders", "all_orders", lift
    )


def report_customer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Report retention, spending and bonuses for each monthly customer cohort."""
    snapshot = get_snapshot(spark, source)
    return compute_cohort_activity(snapshot.orders, snapshot.paid_lines)


def report_products_bought_together(
    spark: SparkSession, source: Source, least_orders: int = 2
) -> DataFrame:
    """Report the product pairs frequently ordered together at each restaurant, with their lift."""
    snapshot = get_snapshot(spark, source)
    return find_frequent_product_pairs(
        snapshot.orders, snapshot.paid_lines, least_orders
    )


def _generate_basket_pairs(items: DataFrame) -> DataFrame:
    block_counts = items.groupBy(*_BASKET_KEY).agg(
        ceil(count("*") / PRODUCTS_PER_BLOCK).alias("blocks")
    )
    block_items = lookup(items, block_counts, _BASKET_KEY).withColumn(
        "block", pmod(xxhash64("product_id"), "blocks")
    )
    replicated_items = block_items.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )

    def collect_products(condition: str) -> Column:
        return collect_list(when(expr(condition), col("product_id")))

    pair_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
    block_pairs = (
        replicated_items.withColumns(pair_cols)
        .repartition(*_BASKET_KEY, *pair_cols)
        .groupBy(*_BASKET_KEY, *pair_cols)
    )
    product_lists = block_pairs.agg(
        collect_products("block <= other").alias("left"),
        collect_products("block >= other").alias("right"),
    )
    pairs = product_lists.withColumn("one", explode("left")).withColumn(
        "two", explode("right")
    )
    pairs = pairs.where("low < high OR one < two")
    return pairs.selectExpr(
        "restaurant_id",
        "least(one, two) AS product_a",
        "greatest(one, two) AS product_b",
    )
