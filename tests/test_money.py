"""Tests for the payout rules, using hand-calculated expected values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.catalog import JOBS
from tallyhouse.functions.money import STANDARD_TARIFF, Tariff, Tier, truncate_money
from tallyhouse.plans.tables import SETTLEMENT_REPORT
from tallyhouse.reports.couriers import courier_reward
from tests.compare import rows
from tests.feeds import make_payment_line


def add_large_amounts(feeds, count):
    """Write a January order with `count` payments and tips of 600 billion each that arrive in February."""
    feeds.parents()
    feeds.order()
    feeds.wait_until("2024-02-02")
    for i in range(count):
        feeds.payment(lines=[make_payment_line(cost=6 * 10**11)])
        feeds.delivery(f"d{i}", tip_sum=6 * 10**11)
    return feeds.write()


def collect_in_billions(df, columns):
    [row] = rows(df, *columns)
    return {
        name: value // 10**9 if isinstance(value, Decimal) else value
        for name, value in zip(columns, row)
    }


@pytest.fixture
def rated_months(feeds):
    """Four courier months, three of them with a mean rating exactly on a tier boundary."""
    feeds.parents()
    feeds.order("january", date="2024-01-31 23:50:00")
    feeds.order("february", date="2024-02-10 12:00:00", status="CANCELLED")
    courier_months = {
        ("a", "january"): [(3, 1000, 10), (4, 3000, 0)],
        ("a", "february"): [(4, 2000, 0), (4, 3000.10, 33.33)],
        ("b", "january"): [(4, 1000, 0), (5, 2500, 100)],
        ("c", "january"): [(5, 1000, 0)] * 9 + [(4, 2500, 0.10)],
    }
    for (courier, order), deliveries in courier_months.items():
        feeds.courier(courier)
        for i, (rating, amount, tip) in enumerate(deliveries):
            fields = {
                "rate": rating,
                "sum": amount,
                "tip_sum": tip,
                "delivery_ts": "2024-02-11 00:20:00",
            }
            feeds.delivery(
                f"{courier}{order}{i}", order=order, courier=courier, **fields
            )
    return feeds.write()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "platform_margin",
            {
                "sales_sum": 1200,
                "restaurant_fees": 300,
                "restaurant_rewards": 900,
                "tips_sum": 1200,
            },
        ),
        ("restaurant_statements", {"total_sum": 1200, "fee_sum": 300}),
        (
            "forecast_restaurant_sales",
            {"count(*) = 14 AND min(forecast_sum) > 1e11": True},
        ),
    ],
)
def test_sums_overflowing_money_column_are_fully_counted_downstream(
    spark, feeds, job, expected
):
    assert (
        collect_in_billions(
            JOBS[job](spark, add_large_amounts(feeds, count=2)), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "settlement_trend",
            {"reward": None, "reward_7_days": 1350, "reward_to_date": 1350},
        ),
        ("restaurant_transfers", {"reward": None, "transfer": 1350}),
        (
            "ledger_restatements",
            {"reward_at_close": 0, "reward_final": None, "adjustment": 1710},
        ),
    ],
)
def test_overflowing_reward_is_null_but_included_in_derived_amounts(
    spark, feeds, job, expected
):
    assert (
        collect_in_billions(
            JOBS[job](spark, add_large_amounts(feeds, count=3)), expected
        )
        == expected
    )


def test_truncate_money_rounds_toward_zero(spark):
    truncated_df = spark.range(1).select(
        truncate_money(lit(Decimal("1.239"))), truncate_money(lit(Decimal("-1.239")))
    )
    assert rows(truncated_df) == [(Decimal("1.23"), Decimal("-1.23"))]


def test_null_rating_uses_top_tier_and_null_amount_yields_null_payout(spark):
    deliveries_df = spark.createDataFrame(
        [(None, 1000), (3, None)], "rate int, amount int"
    )
    payouts = [tier.payout(col("amount")) for tier in STANDARD_TARIFF.tiers]
    assert rows(
        deliveries_df.select(STANDARD_TARIFF.by_tier(col("rate"), lit(1), payouts))
    ) == [(None,), (200,)]


def test_tariff_requires_ascending_tiers_with_unbounded_last_tier():
    with pytest.raises(ValueError, match="rising"):
        Tariff(tiers=(Tier(Decimal(5), 5, Decimal(1)), Tier(Decimal(4), 7, Decimal(1))))
