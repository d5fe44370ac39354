"""Finance reports: platform margin and reconciliation of amounts across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tallyhouse.functions.keys import fingerprint
from tallyhouse.functions.money import (
    STANDARD_TARIFF,
    Tariff,
    as_total,
    sum_line_amounts,
    sum_amount,
)
from tallyhouse.functions.times import month_start
from tallyhouse.model.facts import IS_CLOSED
from tallyhouse.model.records import PAYMENT, RESTAURANT
from tallyhouse.operators.lookups import with_canonical_id, lookup
from tallyhouse.operators.merges import latest, union_all
from tallyhouse.operators.ordered import as_of_join
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.reports.couriers import compute_delivery_payouts
from tallyhouse.runtime import checkpoint


def compute_monthly_margin(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute monthly receipts, payables and margin (restaurant fees plus tips minus courier rewards).

    The ledger's processing fee is the same commission as the restaurant fee, and is excluded to avoid double counting.
    """
    restaurant_amounts = settlements.selectExpr(
        "year(settlement_date) AS settlement_year",
        "month(settlement_date) AS settlement_month",
        "orders_total_sum AS sales_sum",
        "order_processing_fee AS restaurant_fees",
        "restaurant_reward_sum AS restaurant_rewards",
    )
    courier_amounts = ledger.selectExpr(
        "settlement_year",
        "settlement_month",
        "courier_tips_sum AS tips_sum",
        "courier_reward_sum AS courier_rewards",
    )
    amount_cols = (
        "sales_sum",
        "restaurant_fees",
        "restaurant_rewards",
        "tips_sum",
        "courier_rewards",
    )
    margin = col("restaurant_fees") + col("tips_sum") - col("courier_rewards")
    return (
        union_all([restaurant_amounts, courier_amounts])
        .groupBy("settlement_year", "settlement_month")
        .agg(*(sum_amount(name).alias(name) for name in amount_cols))
        .withColumn("margin", as_total(margin))
    )


def reconcile_orders(
    orders: DataFrame, payments: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the payment totals, delivery totals and reconciliation status of each closed order.

    The inputs are unioned and aggregated to avoid join fan-out on orders with multiple payments and deliveries.
    """
    unioned = union_all(
        [
            orders.where(IS_CLOSED).selectExpr("order_key", "true AS is_closed"),
            payments.select(
                "order_key", sum_line_amounts("lines", "product_cost").alias("paid")
            ),
            deliveries.selectExpr("order_key", "sum AS delivered"),
        ]
    )
    totals = unioned.groupBy("order_key").agg(
        bool_or("is_closed").alias("is_closed"),
        count("paid").alias("payment_count"),
        sum_amount("paid").alias("paid_sum"),
        count("delivered").alias("delivery_count"),
        sum_amount("delivered").alias("delivered_sum"),
    )
    is_unpaid = col("payment_count") == 0
    is_undelivered = col("delivery_count") == 0
    match_status = (
        when(is_unpaid & is_undelivered, "neither")
        .when(is_unpaid, "no_payment")
        .when(is_undelivered, "no_delivery")
        .when(col("paid_sum") != col("delivered_sum"), "amount_differs")
        .otherwise("matched")
    )
    return (
        totals.where("is_closed").drop("is_closed").withColumn("verdict", match_status)
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return payments that duplicate the order key and lines of one with a lower event ID, ignoring line order."""
    lines = transform(
        "lines",
        lambda line: struct(line["product_id"], line["quantity"], line["product_cost"]),
    )
    fingerprinted = payments.where("size(lines) > 0").select(
        "event_id",
        col("order_key").alias("order_id"),
        sum_line_amounts("lines", "product_cost").alias("duplicated_sum"),
        fingerprint(to_json(struct("order_key", sort_array(lines)))).alias("content"),
    )
    with_original_id = with_canonical_id(
        checkpoint(fingerprinted), "content", "event_id", "original_event_id"
    )
    duplicates = with_original_id.where("event_id > original_event_id")
    return duplicates.select(
        "event_id", "original_event_id", "order_id", "duplicated_sum"
    )


def find_price_deviations(payments: DataFrame, listings: DataFrame) -> DataFrame:
    """Return payment lines whose price differs from the product's latest menu price as of the order time."""
    line_key = ["event_id", "line_no"]
    tie_breakers = ["arrival_id", "menu_position"]
    lines = payments.select(
        "*", posexplode("lines").alias("line_no", "line")
    ).selectExpr(
        *line_key,
        "order_date",
        "line.product_id",
        "line.price AS paid_price",
        "line.quantity",
    )
    menu_prices = listings.selectExpr(
        "product_id", "update_ts", "product_price AS menu_price", *tie_breakers
    )
    price_history = latest(menu_prices, ["product_id", "update_ts"], tie_breakers).drop(
        *tie_breakers
    )
    priced_lines = as_of_join(
        lines,
        price_history,
        ["product_id"],
        at="order_date",
        since="update_ts",
        probe_id=line_key,
    )
    overcharge = (col("paid_price") - col("menu_price")) * col("quantity")
    return priced_lines.where("paid_price IS DISTINCT FROM menu_price").select(
        *line_key,
        "product_id",
        "paid_price",
        "menu_price",
        overcharge.cast("decimal(26,2)").alias("overcharge"),
    )


def find_misattributed_sales(
    sales: DataFrame, orders: DataFrame, listings: DataFrame, products: DataFrame
) -> DataFrame:
    """Return settled sales by restaurant and product, for products that never appeared on that restaurant's menu.

    `listed_by` is the restaurant that most recently listed the product, and may therefore be the correct payee.
    """
    listing_key = ["restaurant_id", "product_id"]
    product_sales = (
        lookup(
            sales,
            orders.where(IS_CLOSED).select("order_key", "restaurant_id"),
            "order_key",
        )
        .groupBy(*listing_key)
        .agg(count("*").alias("line_count"), sum_amount("total_sum").alias("total_sum"))
    )
    unmatched_sales = product_sales.join(
        listings.select(*listing_key).distinct(), listing_key, "left_anti"
    )
    product_owners = products.selectExpr("product_id", "restaurant_id AS listed_by")
    return lookup(unmatched_sales, product_owners, "product_id").select(
        *listing_key, "listed_by", "line_count", "total_sum"
    )


def compute_unclosed_order_costs(
    orders: DataFrame,
    sales: DataFrame,
    deliveries: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Aggregate order counts, customer payments and courier payouts by month and status, excluding CLOSED orders.

    Restaurants are settled for closed orders only, while couriers are paid for every delivery.
    """
    month = month_start("order_ts").alias("month_start")
    unclosed = orders.where(~expr(IS_CLOSED)).select("order_key", month, "order_status")
    amounts = union_all(
        [
            sales.select("order_key", "total_sum"),
            compute_delivery_payouts(deliveries, tariff),
        ]
    )
    unioned = union_all(
        [
            unclosed.withColumn("is_order", lit(True)),
            lookup(amounts, unclosed, "order_key"),
        ]
    )
    return unioned.groupBy("month_start", "order_status").agg(
        count("is_order").alias("order_count"),
        sum_amount("total_sum").alias("unsettled_sales"),
        count("payout").alias("delivery_count"),
        sum_amount("payout").alias("courier_payouts"),
    )


def platform_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Report the platform's monthly margin from the restaurant settlement and courier ledger marts."""
    snapshot = get_snapshot(spark, source).share_orders()
    return compute_monthly_margin(snapshot.settlements, snapshot.ledger)


def reconcile_order_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile closed orders with their payments and deliveries to explain discrepancies between the two marts."""
    snapshot = get_snapshot(spark, source)
    return reconcile_orders(
        snapshot.current_orders, snapshot.valid(PAYMENT), snapshot.delivery_figures
    )


def report_duplicate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Report payments resent under a new event ID, which would cause a restaurant to be paid twice."""
    return find_duplicate_payments(get_snapshot(spark, source).valid(PAYMENT))


def audit_sale_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Report sale lines not charged at the menu price in effect at order time, with the overcharge."""
    snapshot = get_snapshot(spark, source)
    return find_price_deviations(snapshot.valid(PAYMENT), snapshot.listings)


def report_misattributed_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Report sales settled to a restaurant for products that only other restaurants have listed."""
    snapshot = get_snapshot(spark, source).parse_once(RESTAURANT)
    return find_misattributed_sales(
        snapshot.paid_lines, snapshot.orders, snapshot.listings, snapshot.products
    )


def report_unclosed_order_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Report unsettled customer payments and courier costs for cancelled and stuck orders."""
    snapshot = get_snapshot(spark, source).share_orders()
    return compute_unclosed_order_costs(
        snapshot.orders,
        snapshot.paid_lines,
        snapshot.monthly_deliveries,
        snapshot.tariff,
    )
