"""Approximate aggregations using mergeable sketches, built per task and fixed in size regardless of group size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.functions.times import month_label, seconds_between
from tallyhouse.model.facts import IS_CLOSED
from tallyhouse.model.records import PAYMENT
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8%.
CUSTOMER_SKETCH_BITS = 14
# A quantile's rank error is at most 1/500 of the group size.
QUANTILE_ACCURACY = 500
PERCENTILES = (50, 90, 99)
# Frequent-item sketches are pre-merged in groups of this size, so no single task receives one from every partition.
SKETCHES_PER_MERGE = 256

CUSTOMER_SKETCHES = Table.of(
    "insights",
    "customer_sketches",
    "restaurant_id string, order_month string, order_count bigint, customers binary",
    "restaurant_id",
    "order_month",
)


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Count closed orders and build a HyperLogLog sketch of their customers per restaurant and month.

    User ids are hashed first because the sketch ignores empty strings.
    """
    sketch = hll_sketch_agg(xxhash64("user_id"), CUSTOMER_SKETCH_BITS)
    return (
        orders.where(IS_CLOSED)
        .groupBy("restaurant_id", month_label("order_ts").alias("order_month"))
        .agg(count("*").alias("order_count"), sketch.alias("customers"))
    )


def estimate_customer_counts(sketches: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per restaurant and month, per restaurant, per month and in total."""
    merged = sketches.cube("restaurant_id", "order_month").agg(
        lit(["restaurant_month", "restaurant", "month", "total"])[
            grouping_id().cast("int")
        ].alias("grain"),
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
    )
    return merged.select(
        "grain", "restaurant_id", "order_month", "order_count", "customers"
    ).fillna("")


def delivery_time_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order-to-delivery time in seconds for each restaurant."""
    durations = deliveries.withColumn(
        "seconds", seconds_between("order_ts", "delivery_ts")
    ).where("seconds >= 0")
    quantiles = percentile_approx(
        "seconds", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    columns = (
        quantiles[index].alias(f"p{percent}_seconds")
        for index, percent in enumerate(PERCENTILES)
    )
    return durations.groupBy("restaurant_id").agg(
        count("*").alias("delivery_count"), *columns
    )


def find_frequent_products(lines: DataFrame, share: float) -> DataFrame:
    """Return every product that appears on at least `share` of all lines, and none below half that share.

    A frequent-items sketch with k counters has an error of at most 3.5/k of the total line count. The sketch is sized
    for an error of `share` / 4, and the reporting threshold is 0.75 * `share`.
    """
    max_results = ceil(2 / share)
    n_counters = ceil(14 / share)
    sketch = call_function(
        "approx_top_k_accumulate", col("product_id"), lit(n_counters)
    )
    grouped = lines.withColumn(
        "merge", floor(spark_partition_id() / SKETCHES_PER_MERGE)
    ).groupBy("merge")
    top_products = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {max_results})"
    )
    return (
        grouped.agg(sketch.alias("sketch"), count("*").alias("lines"))
        # In a global aggregation, a task with no input would emit an empty sketch, which Spark cannot serialise.
        .groupBy(lit(True))
        .agg(top_products.alias("top"), F.sum("lines").alias("total_lines"))
        .select(inline("top").alias("product_id", "line_estimate"), "total_lines")
        .where(col("line_estimate") >= col("total_lines") * (0.75 * share))
    )


def approx_customers(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a customer sketch per restaurant and month, and estimate distinct customers at every grain from them."""
    sketches = customer_sketches(get_snapshot(spark, source).current_orders)
    return estimate_customer_counts(
        Warehouse(spark, warehouse_dir).store(CUSTOMER_SKETCHES, sketches)
    )


def approx_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail percentiles of each restaurant's order-to-delivery time."""
    return delivery_time_quantiles(get_snapshot(spark, source).deliveries_with_orders)


def approx_frequent_products(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Find the products that appear on the most payment lines across the platform."""
    return find_frequent_products(
        get_snapshot(spark, source).valid(PAYMENT).select(inline("lines")), share
    )
