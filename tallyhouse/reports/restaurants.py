"""Restaurant reports: settlement order detail, statements, trends and top products.

Window functions run over daily or monthly aggregates, so partition size depends on the date range, not order volume.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    month,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import (
    TOTAL,
    cast_measures_to_money,
    as_total,
    sum_amount,
)
from tallyhouse.functions.times import month_start
from tallyhouse.model.facts import IS_CLOSED
from tallyhouse.model.marts import RESTAURANT_DAY_KEY, filter_closed_orders
from tallyhouse.model.records import RESTAURANT
from tallyhouse.operators.lookups import lookup
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.runtime import checkpoint, new_scratch_path
from tallyhouse.store.monthly import write_monthly_partitions, read_monthly_partitions


def get_settled_orders(
    sales: DataFrame, orders: DataFrame, restaurants: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per closed order that has sale lines, with its restaurant, customer and totals."""
    order_totals = sales.groupBy("order_key").agg(
        count_if(col("line_no") == 0).alias("payment_count"),
        F.sum("count").alias("units"),
        sum_amount("total_sum").alias("total_sum"),
        sum_amount("bonus_payment").alias("bonus_payment_sum"),
        sum_amount("bonus_grant").alias("bonus_grant_sum"),
    )
    settled_orders = filter_closed_orders(orders).join(order_totals, "order_key")
    enriched = lookup(
        settled_orders,
        restaurants.select("restaurant_id", "restaurant_name"),
        "restaurant_id",
    )
    detail_cols = (
        "order_key",
        "restaurant_id",
        "restaurant_name",
        "settlement_date",
        "order_ts",
        "user_login",
    )
    return lookup(enriched, users.select("user_id", "user_login"), "user_id").select(
        *detail_cols, *order_totals.columns[1:]
    )


def build_monthly_statements(settlements: DataFrame) -> DataFrame:
    """Build monthly totals per restaurant, with the month-over-month reward change and year-to-date reward."""
    monthly_totals = settlements.groupBy(
        "restaurant_id", month_start("settlement_date").alias("month_start")
    ).agg(
        count("*").alias("trading_days"),
        sum_amount("orders_total_sum").alias("total_sum"),
        sum_amount("order_processing_fee").alias("fee_sum"),
        sum_amount("restaurant_reward_sum").alias("reward_sum"),
    )
    reward = col("reward_sum")
    year = F.year("month_start")
    prev_month_window = (
        Window.partitionBy("restaurant_id")
        .orderBy(year * 12 + month("month_start"))
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("restaurant_id", year).orderBy("month_start")
    return monthly_totals.select(
        "*",
        (reward - F.max(reward).over(prev_month_window))
        .cast(TOTAL)
        .alias("reward_change"),
        as_total(F.sum(reward).over(ytd_window)).alias("reward_year_to_date"),
    )


def compute_daily_trend(settlements: DataFrame) -> DataFrame:
    """Compute each restaurant's daily reward with a rolling seven-day sum and a running total.

    Missing dates between the first and last settlement are filled with a reward of zero.
    """
    daily_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    gap_days = zeroifnull(
        datediff(lead("settlement_date").over(daily_window), "settlement_date") - 1
    )
    reward = when(col("days_since_sale") == 0, col("restaurant_reward_sum")).otherwise(
        0
    )
    daily_rewards = (
        settlements.withColumn("idle_days", gap_days)
        .withColumn("days_since_sale", explode(sequence(lit(0), "idle_days")))
        .withColumns(
            {
                "settlement_date": date_add("settlement_date", "days_since_sale"),
                "reward": reward,
            }
        )
    )
    return daily_rewards.select(
        *RESTAURANT_DAY_KEY,
        "reward",
        as_total(F.sum("reward").over(daily_window.rowsBetween(-6, 0))).alias(
            "reward_7_days"
        ),
        as_total(F.sum("reward").over(daily_window)).alias("reward_to_date"),
        "days_since_sale",
    )


def compute_net_transfers(settlements: DataFrame) -> DataFrame:
    """Compute each settlement's net `transfer` and the `debt` carried forward to the next settlement.

    When bonuses exceed the restaurant's share, the negative reward is offset against later settlements. Transfers
    are never clawed back, so the total transferred is the running maximum of the cumulative reward, floored at zero.
    """
    daily_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    earned_to_date = col("earned")
    paid_to_date = col("paid")
    return (
        settlements.withColumnRenamed("restaurant_reward_sum", "reward")
        .withColumn("earned", F.sum("reward").over(daily_window))
        .withColumn("paid", greatest(F.max(earned_to_date).over(daily_window), lit(0)))
        .select(
            *RESTAURANT_DAY_KEY,
            "reward",
            as_total(
                paid_to_date - zeroifnull(lag(paid_to_date).over(daily_window))
            ).alias("transfer"),
            as_total(paid_to_date - earned_to_date).alias("debt"),
        )
    )


def rank_products_by_revenue(
    sales: DataFrame, orders: DataFrame, products: DataFrame, places: int
) -> DataFrame:
    """Return the top `places` products by revenue per restaurant and month, with that month's total revenue.

    Monthly revenue is aggregated separately so that Spark can limit each group to `places` rows before the shuffle.
    """
    group_cols = ["restaurant_id", "month_start"]
    closed_orders = orders.where(IS_CLOSED).select(
        "order_key", "restaurant_id", month_start("order_ts").alias("month_start")
    )
    product_sales = checkpoint(
        lookup(sales, closed_orders, "order_key")
        .groupBy(*group_cols, "product_id")
        .agg(F.sum("count").alias("units"), sum_amount("total_sum").alias("revenue"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("revenue"), "product_id")
    top_products = product_sales.withColumn(
        "place", row_number().over(rank_window)
    ).where(col("place") <= places)
    monthly_revenue = product_sales.groupBy(*group_cols).agg(
        sum_amount("revenue").alias("month_revenue")
    )
    enriched = lookup(
        top_products.join(monthly_revenue, group_cols),
        products.select("product_id", "product_name"),
        "product_id",
    )
    return enriched.select(
        *group_cols,
        "place",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "month_revenue",
    )


def export_settlement_order_detail(
    spark: SparkSession,
    source: Source,
    export_dir: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Export order-level settlement detail partitioned by month; `months` limits which partitions are overwritten."""
    snapshot = get_snapshot(spark, source)
    export_dir = export_dir or new_scratch_path(spark, "order-detail")
    orders = get_settled_orders(
        snapshot.paid_lines,
        snapshot.current_orders,
        snapshot.restaurants,
        snapshot.users,
    )
    write_monthly_partitions(orders, "settlement_date", export_dir, months)
    return read_monthly_partitions(spark, export_dir)


def restaurant_statements(
    spark: SparkSession,
    source: Source,
    export_dir: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Export restaurant statements partitioned by month; `months` limits which partitions are overwritten."""
    export_dir = export_dir or new_scratch_path(spark, "statements")
    write_monthly_partitions(
        build_monthly_statements(get_snapshot(spark, source).settlements),
        "month_start",
        export_dir,
        months,
    )
    return read_monthly_partitions(spark, export_dir)


def settlement_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report gap-filled daily settlements per restaurant, with a rolling seven-day sum and a running total."""
    return cast_measures_to_money(
        compute_daily_trend(get_snapshot(spark, source).settlements)
    )


def restaurant_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily net transfers per restaurant, offsetting negative settlements against later ones."""
    return cast_measures_to_money(
        compute_net_transfers(get_snapshot(spark, source).settlements)
    )


def report_top_products(
    spark: SparkSession, source: Source, places: int = 5
) -> DataFrame:
    """Report each restaurant's top products by monthly revenue."""
    snapshot = get_snapshot(spark, source).parse_once(RESTAURANT)
    return rank_products_by_revenue(
        snapshot.paid_lines, snapshot.orders, snapshot.products, places
    )
