"""Courier reports: per-delivery payouts, tier transitions, and restatements after month-end close."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    last_day,
    lit,
    to_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import (
    STANDARD_TARIFF,
    Tariff,
    cast_measures_to_money,
    as_total,
    round_money,
)
from tallyhouse.model.marts import (
    COURIER_MONTH_KEY,
    aggregate_courier_months,
    ledger_month_start,
    with_order_month,
)
from tallyhouse.model.records import API_VERSION, COURIER, DELIVERY
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import latest
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.runtime import checkpoint


def compute_delivery_payouts(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute each delivery's payout using its courier's tier for that month.

    The monthly average rating is aggregated and joined back to avoid skew: a window would sort an entire fleet's
    deliveries for the month in one task.
    """
    deliveries = checkpoint(
        deliveries.select(
            "delivery_key", "order_key", *COURIER_MONTH_KEY, "rate", "sum", "tip_sum"
        )
    )
    monthly_tiers = aggregate_courier_months(deliveries, tariff).select(
        *COURIER_MONTH_KEY, "rate_avg", "tier"
    )
    order_sum = col("sum")
    payout = _lookup_tier_value(tier.payout(order_sum) for tier in tariff.tiers)
    return lookup(deliveries, monthly_tiers, COURIER_MONTH_KEY).select(
        "delivery_key",
        "order_key",
        *COURIER_MONTH_KEY,
        order_sum.alias("order_sum"),
        "rate_avg",
        _lookup_tier_value(tier.percent for tier in tariff.tiers).alias(
            "payout_percent"
        ),
        payout.cast("decimal(18,4)").alias("payout"),
        (payout == _lookup_tier_value(tier.minimum for tier in tariff.tiers)).alias(
            "at_minimum"
        ),
    )


def compare_rewards(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compare each courier's monthly reward with the payment fee charged on tips only versus on tips and payout."""
    payout, tips = col("payout"), col("tips")
    reward_fee_on_tips = replace(tariff, fee_on_payout=False).courier_reward(
        payout, tips
    )
    reward_fee_on_total = replace(tariff, fee_on_payout=True).courier_reward(
        payout, tips
    )
    return aggregate_courier_months(deliveries, tariff).select(
        *COURIER_MONTH_KEY,
        reward_fee_on_tips.alias("reward_documented"),
        reward_fee_on_total.alias("reward_as_coded"),
        round_money(reward_fee_on_tips - reward_fee_on_total).alias("difference"),
    )


def count_tier_transitions(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Count couriers per month and tier transition. A `from_percent` of 0 means no deliveries in the previous month."""
    payout_percent = _lookup_tier_value(tier.percent for tier in tariff.tiers)
    month_index = col("settlement_year") * 12 + col("settlement_month")
    previous_month_window = (
        Window.partitionBy("courier_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    transitions = aggregate_courier_months(deliveries, tariff).select(
        ledger_month_start().alias("month_start"),
        zeroifnull(F.max(payout_percent).over(previous_month_window)).alias(
            "from_percent"
        ),
        payout_percent.alias("to_percent"),
        "deliveries",
    )
    return transitions.groupBy("month_start", "from_percent", "to_percent").agg(
        count("*").alias("courier_count"), F.sum("deliveries").alias("delivery_count")
    )


def find_restatements(
    delivery_records: DataFrame,
    orders: DataFrame,
    couriers: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Find courier months whose final reward differs from the reward based on records fetched by month end.

    Both ledgers are computed in one pass: on-time records count toward both the month-end and final views, and
    late records only toward the final view.
    """
    records_with_month = with_order_month(
        delivery_records.drop("address", "delivery_ts"), orders, "left"
    )
    is_on_time = to_date("fetched_at") <= last_day(ledger_month_start())
    is_final = col("is_final")
    records_by_view = records_with_month.withColumn(
        "is_final", explode(lit([True, False]))
    ).where(is_final | is_on_time)
    latest_deliveries = latest(
        records_by_view, ["delivery_key", "is_final"], API_VERSION
    ).where("settlement_year IS NOT NULL")
    courier_months = aggregate_courier_months(
        lookup(latest_deliveries, couriers.select("courier_id"), "courier_id"),
        tariff,
        "is_final",
    )

    reward = tariff.courier_reward(col("payout"), col("tips"))
    reward_at_close, reward_final = (
        zeroifnull(F.max(when(view_filter, reward)))
        for view_filter in (~is_final, is_final)
    )
    rewards = courier_months.groupBy(*COURIER_MONTH_KEY).agg(
        reward_at_close.alias("reward_at_close"),
        reward_final.alias("reward_final"),
        as_total(reward_final - reward_at_close).alias("adjustment"),
    )
    return rewards.where("adjustment != 0")


def tiered_payout(spark: SparkSession, source: Source) -> DataFrame:
    """Report the payout for each loaded delivery, using the tier set by its courier's monthly average rating."""
    snapshot = get_snapshot(spark, source)
    return cast_measures_to_money(
        compute_delivery_payouts(snapshot.monthly_deliveries, snapshot.tariff)
    ).drop("order_key")


def courier_reward(spark: SparkSession, source: Source) -> DataFrame:
    """Report each courier's monthly reward under both methods of charging the payment fee."""
    snapshot = get_snapshot(spark, source)
    return cast_measures_to_money(
        compare_rewards(snapshot.monthly_deliveries, snapshot.tariff)
    )


def report_courier_tier_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Report month-over-month courier transitions between payout tiers."""
    snapshot = get_snapshot(spark, source)
    return count_tier_transitions(snapshot.monthly_deliveries, snapshot.tariff)


def ledger_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Report the adjustment owed to each courier for deliveries received or corrected after month-end close."""
    snapshot = get_snapshot(spark, source)
    return cast_measures_to_money(
        find_restatements(
            snapshot.valid(DELIVERY),
            snapshot.orders,
            snapshot.known(COURIER, "courier_id"),
            snapshot.tariff,
        )
    )


def _lookup_tier_value(values: Iterable[object]) -> Column:
    """Return the element of `values` at the row's `tier` index."""
    return array(*map(lit, values))[col("tier")]
