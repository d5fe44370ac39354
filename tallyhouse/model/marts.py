"""Data marts for daily restaurant settlements and monthly courier payouts.

Measures keep their full values and are never clamped. Rows that are ineligible for payout have a `reason`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    make_date,
    month,
    to_date,
    try_divide,
    year,
)

from tallyhouse.functions.money import (
    MONEY,
    STANDARD_TARIFF,
    Tariff,
    cast_measures_to_money,
    round_money,
)
from tallyhouse.model.facts import IS_CLOSED
from tallyhouse.operators.constraints import first_failed_check
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import union_all

_FITS_MONEY_TEMPLATE = f"try_cast({{}} AS {MONEY}) IS NOT NULL"

RESTAURANT_DAY_KEY = ("restaurant_id", "settlement_date")
SETTLEMENT_MEASURES = (
    "orders_count",
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)
SETTLEMENT_CHECKS = {
    "amount_too_large": " AND ".join(
        map(_FITS_MONEY_TEMPLATE.format, SETTLEMENT_MEASURES[1:])
    ),
    "negative_reward": "restaurant_reward_sum >= 0",
}

COURIER_MONTH_KEY = ("courier_id", "settlement_year", "settlement_month")
LEDGER_MEASURES = (
    "orders_count",
    "orders_total_sum",
    "rate_avg",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)
LEDGER_CHECKS = {
    "amount_too_large": " AND ".join(
        map(_FITS_MONEY_TEMPLATE.format, LEDGER_MEASURES[1:])
    ),
    "negative_measure": " AND ".join(f"{measure} >= 0" for measure in LEDGER_MEASURES),
}


def filter_closed_orders(orders: DataFrame) -> DataFrame:
    """Return the closed orders, which qualify for restaurant settlement, with their `settlement_date`."""
    return orders.where(IS_CLOSED).withColumn("settlement_date", to_date("order_ts"))


def settle_restaurants(
    sales: DataFrame,
    orders: DataFrame,
    restaurants: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Aggregate the sale lines of closed orders into one settlement per restaurant and day.

    `orders_count` counts units sold. Lines are partially aggregated before the shuffle, and names are joined
    after aggregation, so a restaurant with most of the sales does not cause task skew.
    """
    sales_total = F.sum("total_sum")
    bonus_payment_total = F.sum("bonus_payment")
    daily_totals = (
        lookup(
            sales,
            filter_closed_orders(orders).select("order_key", *RESTAURANT_DAY_KEY),
            "order_key",
        )
        .groupBy(*RESTAURANT_DAY_KEY)
        .agg(
            F.sum("count").alias("orders_count"),
            round_money(sales_total).alias("orders_total_sum"),
            round_money(bonus_payment_total).alias("orders_bonus_payment_sum"),
            round_money(F.sum("bonus_grant")).alias("orders_bonus_granted_sum"),
            tariff.processing_fee(sales_total).alias("order_processing_fee"),
            tariff.restaurant_reward(sales_total, bonus_payment_total).alias(
                "restaurant_reward_sum"
            ),
        )
    )
    settlements = lookup(
        daily_totals,
        restaurants.select("restaurant_id", "restaurant_name"),
        "restaurant_id",
    )
    reason = first_failed_check(SETTLEMENT_CHECKS).alias("reason")
    return settlements.select(
        "restaurant_id",
        "restaurant_name",
        "settlement_date",
        *SETTLEMENT_MEASURES,
        reason,
    )


def with_order_month(
    deliveries: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each delivery's settlement year and month from its order date, even if it was delivered the next month."""
    order_months = orders.selectExpr(
        "order_key",
        "year(order_ts) AS settlement_year",
        "month(order_ts) AS settlement_month",
    )
    return lookup(deliveries, order_months, "order_key", how)


def with_settlement_month(df: DataFrame) -> DataFrame:
    """Add the settlement year and month, derived from the existing `order_month` column."""
    return df.withColumns(
        {
            "settlement_year": year("order_month"),
            "settlement_month": month("order_month"),
        }
    )


def ledger_month_start() -> Column:
    """Return the first day of each row's settlement month."""
    return make_date("settlement_year", "settlement_month", lit(1))


def aggregate_courier_months(
    deliveries: DataFrame, tariff: Tariff, *extra_keys: str
) -> DataFrame:
    """Compute unrounded totals per courier and month, with the index of the earned `tier` and its `payout`.

    The tier is known only after the month's ratings are aggregated. Summing payouts for every tier and selecting
    one afterwards needs a single aggregation, avoiding a window function or a join back to the deliveries.
    """
    order_sum = col("sum")
    rate_sum = F.sum("rate")
    rate_count = count("rate")
    earned_tier = tariff.by_tier(rate_sum, rate_count, range(len(tariff.tiers)))
    payouts_by_tier = array(*(F.sum(tier.payout(order_sum)) for tier in tariff.tiers))
    return deliveries.groupBy(*COURIER_MONTH_KEY, *extra_keys).agg(
        count("*").alias("deliveries"),
        F.sum(order_sum).alias("order_sum"),
        F.sum("tip_sum").alias("tips"),
        round_money(try_divide(rate_sum.cast("decimal(21,2)"), rate_count)).alias(
            "rate_avg"
        ),
        earned_tier.alias("tier"),
        payouts_by_tier[earned_tier].alias("payout"),
    )


def settle_couriers(
    deliveries: DataFrame, couriers: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Build one ledger row per courier and month. `deliveries` must include the settlement year and month."""
    monthly_totals = lookup(
        aggregate_courier_months(deliveries, tariff),
        couriers.select("courier_id", "courier_name"),
        "courier_id",
    )
    order_sum = col("order_sum")
    payout = col("payout")
    tips = col("tips")
    ledger = monthly_totals.select(
        "courier_id",
        "courier_name",
        "settlement_year",
        "settlement_month",
        col("deliveries").alias("orders_count"),
        round_money(order_sum).alias("orders_total_sum"),
        "rate_avg",
        tariff.processing_fee(order_sum).alias("order_processing_fee"),
        round_money(payout).alias("courier_order_sum"),
        round_money(tips).alias("courier_tips_sum"),
        tariff.courier_reward(payout, tips).alias("courier_reward_sum"),
    )
    return ledger.withColumn("reason", first_failed_check(LEDGER_CHECKS))


def with_accepted_flag(mart: DataFrame) -> DataFrame:
    """Format mart rows for reporting: cast measures to money and replace `reason` with an `accepted` flag."""
    return (
        cast_measures_to_money(mart)
        .withColumn("accepted", isnull("reason"))
        .drop("reason")
    )


def union_payee_marts(
    settlements: DataFrame, ledger: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union both marts, keeping their shared `extra_cols`. Measures missing from a mart are null."""

    def to_payee_schema(
        df: DataFrame, mart_name: str, payee: str, period_start: Column
    ) -> DataFrame:
        renames = {
            f"{payee}_id": "payee_id",
            f"{payee}_name": "payee_name",
            f"{payee}_reward_sum": "reward_sum",
        }
        return df.withColumnsRenamed(renames).withColumns(
            {"mart": lit(mart_name), "period_start": period_start}
        )

    restaurant_payouts = to_payee_schema(
        settlements, "settlement_report", "restaurant", col("settlement_date")
    )
    courier_payouts = to_payee_schema(
        ledger, "courier_ledger", "courier", ledger_month_start()
    )
    measures = *SETTLEMENT_MEASURES[:4], *LEDGER_MEASURES[2:-1], "reward_sum"
    return union_all([restaurant_payouts, courier_payouts]).select(
        "mart", "payee_id", "period_start", "payee_name", *measures, *extra_cols
    )
