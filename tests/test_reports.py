"""Edge-case tests for each report, using hand-calculated expected values."""

from __future__ import annotations

import pytest

from tallyhouse.reports import (
    couriers,
    customers,
    finance,
    loyalty,
    orders,
    restaurants,
)
from tests.compare import collect_as_strings
from tests.feeds import item, make_payment_line


@pytest.fixture
def trading_days(feeds):
    """One restaurant from December to March, with a negative-reward day, inactive days and no February settlements."""
    feeds.parents()
    days = {
        "2023-12-30": (100, 0),
        "2024-01-01": (100, 100),
        "2024-01-06": (20, 0),
        "2024-03-01": (400, 0),
    }
    for day, (cost, bonuses) in days.items():
        feeds.order(day, date=f"{day} 23:59:59")
        feeds.payment(day, [make_payment_line(cost=cost, paid=bonuses)])
    feeds.order("cancelled", date="2024-02-05 12:00:00", status="CANCELLED")
    feeds.payment("cancelled", [make_payment_line(cost=70)])
    feeds.delivery("d1", order="cancelled", tip_sum=100)
    feeds.delivery("d2", order="2023-12-30", rate=3)
    return feeds.write()


def test_statements_compare_months_across_year_boundary_but_not_gaps(
    spark, trading_days
):
    assert collect_as_strings(
        restaurants.restaurant_statements(spark, trading_days)
    ) == [
        "r1 2023-12-01 1 100.00 25.00 75.00 None 75.00",
        "r1 2024-01-01 2 120.00 30.00 -10.00 -85.00 -10.00",
        "r1 2024-03-01 1 400.00 100.00 300.00 None 290.00",
    ]


def test_trend_fills_missing_days_and_uses_seven_day_rolling_window(
    spark, trading_days
):
    trend = collect_as_strings(restaurants.settlement_trend(spark, trading_days))
    assert len(trend) == 2 + 31 + 29 + 1
    assert [trend[day] for day in (1, 2, 6, 7, -2, -1)] == [
        "r1 2023-12-31 0.00 75.00 75.00 1",
        "r1 2024-01-01 -25.00 50.00 50.00 0",
        "r1 2024-01-05 0.00 50.00 50.00 4",
        "r1 2024-01-06 15.00 -10.00 65.00 0",
        "r1 2024-02-29 0.00 0.00 65.00 54",
        "r1 2024-03-01 300.00 300.00 365.00 0",
    ]


def test_negative_reward_is_deducted_from_later_transfers(spark, trading_days):
    assert collect_as_strings(
        restaurants.restaurant_transfers(spark, trading_days)
    ) == [
        "r1 2023-12-30 75.00 75.00 0.00",
        "r1 2024-01-01 -25.00 0.00 25.00",
        "r1 2024-01-06 15.00 0.00 10.00",
        "r1 2024-03-01 300.00 290.00 0.00",
    ]


def test_margin_includes_months_present_in_only_one_mart(spark, trading_days):
    assert collect_as_strings(finance.platform_margin(spark, trading_days)) == [
        "2023 12 100.00 25.00 75.00 0.00 100.00 -75.00",
        "2024 1 120.00 30.00 -10.00 0.00 0.00 30.00",
        "2024 2 0.00 0.00 0.00 100.00 295.00 -195.00",
        "2024 3 400.00 100.00 300.00 0.00 0.00 100.00",
    ]


def test_cancelled_order_still_incurs_courier_payout(spark, trading_days):
    assert collect_as_strings(
        finance.report_unclosed_order_costs(spark, trading_days)
    ) == ["2024-02-01 CANCELLED 1 70.00 1 200.00"]


def test_order_detail_counts_each_loaded_payment_once(spark, feeds):
    feeds.parents()
    feeds.order()
    feeds.order("unpaid")
    instalment = [
        make_payment_line(quantity=2, cost=200, paid=20, granted=3),
        make_payment_line(),
    ]
    feeds.payment(lines=instalment, event_id=feeds.payment(lines=instalment))
    feeds.payment(lines=[make_payment_line(cost=50)])
    feeds.payment(lines=[make_payment_line(), make_payment_line("unknown")])
    detail = collect_as_strings(
        restaurants.export_settlement_order_detail(spark, feeds.write())
    )
    assert detail == [
        "o1 r1 Bistro 2024-01-10 2024-01-10 12:00:00 u1 2 4 350.00 20.00 3.00"
    ]


def test_top_products_break_ties_by_code_point_and_month_revenue_includes_all_products(
    spark, feeds
):
    revenues = {"a": 10, "B": 10, "😀": 5, "！": 5, "top": 30, "second": 20}
    feeds.user()
    feeds.restaurant(menu=[item(product, name=product * 2) for product in revenues])
    feeds.order()
    feeds.payment(
        lines=[
            make_payment_line(product, cost=cost) for product, cost in revenues.items()
        ]
    )
    assert collect_as_strings(
        restaurants.report_top_products(spark, feeds.write()),
        "place",
        "product_name",
        "month_revenue",
    ) == [
        f"{rank} {name} 80.00"
        for rank, name in enumerate(["toptop", "secondsecond", "BB", "aa", "！！"], 1)
    ]


@pytest.fixture
def courier_year(feeds):
    """One courier with a mean rating of 4.5 in December, 4 in January and 4.67 in March, and no February orders."""
    feeds.parents()
    for month, deliveries in {
        "2023-12": {4: 2187.5, 5: 3000.55},
        "2024-01": {4: 10},
        "2024-03": {4: 0, 5: 0},
    }.items():
        feeds.order(month, date=f"{month}-31 23:00:00")
        for rating, amount in deliveries.items():
            feeds.delivery(f"{month}:{rating}", order=month, rate=rating, sum=amount)
    feeds.delivery("extra", order="2024-03", rate=5)
    return feeds.write()


def test_delivery_payouts_are_unrounded_and_minimum_flag_is_inclusive(
    spark, courier_year
):
    assert collect_as_strings(
        couriers.tiered_payout(spark, courier_year).drop("courier_id")
    )[:4] == [
        "2023-12:4 2023 12 2187.50 4.50 8 175.0000 True",
        "2023-12:5 2023 12 3000.55 4.50 8 240.0440 False",
        "2024-01:4 2024 1 10.00 4.00 7 150.0000 True",
        "2024-03:4 2024 3 0.00 4.67 8 175.0000 True",
    ]


def test_tier_transitions_cross_year_boundary_and_reset_after_gap(spark, courier_year):
    transitions = collect_as_strings(
        couriers.report_courier_tier_transitions(spark, courier_year)
    )
    assert transitions == [
        "2023-12-01 0 8 1 2",
        "2024-01-01 8 7 1 1",
        "2024-03-01 0 8 1 3",
    ]


def test_corrections_at_or_after_start_of_next_month_are_restated(spark, feeds):
    feeds.parents()
    feeds.order()
    for courier in ("moved_from", "moved_to", "timely"):
        feeds.courier(courier)
    feeds.delivery("rerated")
    feeds.delivery("moved", courier="moved_from")
    feeds.wait_until("2024-01-31 23:59:59.999999")
    feeds.delivery("last_minute", courier="timely")
    feeds.wait_until("2024-02-01")
    feeds.delivery("rerated", rate=3)
    feeds.delivery("moved", courier="moved_to")
    assert collect_as_strings(couriers.ledger_restatements(spark, feeds.write())) == [
        "c1 2024 1 200.00 100.00 -100.00",
        "moved_from 2024 1 200.00 0.00 -200.00",
        "moved_to 2024 1 0.00 200.00 200.00",
    ]


def test_order_reconciliation_avoids_payment_and_delivery_join_fanout(spark, feeds):
    cases = {
        "a": ([], []),
        "b": ([], [5]),
        "c": ([5], []),
        "d": ([5], [5.01]),
        "e": ([60, 40], [30, 70]),
    }
    for order, (payments, deliveries) in cases.items():
        feeds.order(order)
        for cost in payments:
            feeds.payment(order, [make_payment_line(cost=cost)])
        for amount in deliveries:
            feeds.delivery(f"{order}{amount}", order=order, sum=amount)
    feeds.order("misspelt", status="closed")
    assert collect_as_strings(
        finance.reconcile_order_amounts(spark, feeds.write())
    ) == [
        "a 0 0.00 0 0.00 neither",
        "b 0 0.00 1 5.00 no_payment",
        "c 1 5.00 0 0.00 no_delivery",
        "d 1 5.00 1 5.01 amount_differs",
        "e 2 100.00 2 100.00 matched",
    ]


def test_duplicate_payments_match_on_multiset_of_lines(spark, feeds):
    soup = make_payment_line("soup")
    pie = make_payment_line("pie", cost=7)
    payments = [
        [soup, pie],
        [make_payment_line("pie", "1", "7.00", paid=1), soup],
        [soup, pie, pie],
        [soup, pie],
        [],
        [],
    ]
    for event_id, lines in enumerate(payments):
        feeds.payment(lines=lines, event_id=event_id)
    feeds.payment("another_order", [soup, pie], event_id=9)
    assert collect_as_strings(
        finance.report_duplicate_payments(spark, feeds.write())
    ) == ["1 0 o1 107.00", "3 0 o1 107.00"]


def test_price_audit_uses_latest_menu_price_as_of_order_time(spark, feeds):
    feeds.restaurant(
        menu=[item("soup", 80), item("dropped", 100)], updated="2024-01-01"
    )
    feeds.restaurant(menu=[item("soup", 100), item("soup", 110)])
    feeds.restaurant(
        menu=[item("soup", 100), item("too_new")], updated="2024-01-10 12:00:00.000001"
    )
    feeds.payment(
        lines=[
            make_payment_line("dropped"),
            make_payment_line("soup", quantity=3),
            make_payment_line("too_new"),
        ],
        event_id=7,
    )
    discrepancies = collect_as_strings(finance.audit_sale_prices(spark, feeds.write()))
    assert discrepancies == [
        "7 1 soup 100.00 110.00 -30.00",
        "7 2 too_new 100.00 None None",
    ]


def test_sale_is_misattributed_only_if_restaurant_never_listed_product(spark, feeds):
    feeds.parents()
    feeds.restaurant(menu=[], updated="2024-01-11")
    feeds.restaurant("r2", menu=[item("pie"), item("soup")], updated="2024-01-12")
    feeds.order()
    feeds.payment(
        lines=[
            make_payment_line("soup"),
            make_payment_line("pie", cost=3),
            make_payment_line("pie", cost=4),
        ]
    )
    assert collect_as_strings(
        finance.report_misattributed_sales(spark, feeds.write())
    ) == ["r1 pie r2 2 7.00"]


def test_loyalty_threshold_is_inclusive_and_highest_rank_id_breaks_ties(spark, feeds):
    feeds.user(login="eater")
    feeds.rank(1, 100)
    feeds.rank(2, 100, percent=5, name="Fork")
    for account, user, cost in [(1, "u1", 100), (2, "u1", 99.99), (3, "nobody", 0)]:
        feeds.add("bonus_users", id=account, order_user_id=user)
        feeds.payment(lines=[make_payment_line(cost=cost)], account=account)
    assert collect_as_strings(loyalty.report_loyalty_ranks(spark, feeds.write())) == [
        "1 u1 eater 100.00 2 Fork 5.00000",
        "2 u1 eater 99.99 None None None",
        "3 nobody None 0.00 None None None",
    ]


def test_running_balance_and_minimum_follow_event_id_order(spark, feeds):
    feeds.payment(lines=[make_payment_line(granted=50)], event_id=3)
    feeds.wait_until("2024-02-01")
    feeds.payment(
        lines=[make_payment_line(granted=10), make_payment_line(paid=30)], event_id=2
    )
    feeds.payment(lines=[], event_id=4)
    feeds.payment(lines=[make_payment_line(granted=1)], event_id=5, account=2)
    assert collect_as_strings(loyalty.report_bonus_balances(spark, feeds.write())) == [
        "2 1 10.00 30.00 -20.00 -20.00",
        "3 1 50.00 0.00 30.00 -20.00",
        "4 1 0.00 0.00 30.00 -20.00",
        "5 2 1.00 0.00 1.00 1.00",
    ]


def test_status_changes_skip_repeats_and_order_late_rows_by_update_time(spark, feeds):
    feeds.order(status="CANCELLED", restaurant="r2", updated="2024-01-10 13:00")
    feeds.order(status="OPEN", updated="2024-01-10 12:00:00.9")
    feeds.order(status="OPEN", updated="2024-01-10 12:05")
    feeds.order(status="COOKING", updated="2024-01-10 12:10:00.1")
    feeds.order(status="CLOSED", updated="2024-01-10 12:10:00.1")
    changes = collect_as_strings(
        orders.report_order_status_changes(spark, feeds.write())
    )
    assert changes == ["r1 OPEN CLOSED 1 600 600", "r2 CLOSED CANCELLED 1 3000 3000"]


def test_cohorts_use_calendar_months_and_include_unpaid_orders(spark, feeds):
    feeds.parents()
    feeds.user("u2")
    user_by_day = {
        "2023-12-31": "u1",
        "2023-12-01": "u2",
        "2024-01-01": "u1",
        "2024-01-02": "u1",
        "2024-03-09": "u2",
    }
    for day, user in user_by_day.items():
        feeds.order(day, user=user, date=f"{day} 12:00:00")
    feeds.order("cancelled", status="CANCELLED", date="2023-11-01 12:00:00")
    for _ in range(2):
        feeds.payment("2024-01-01", [make_payment_line(paid=10, granted=1)])
    assert collect_as_strings(
        customers.report_customer_retention(spark, feeds.write())
    ) == [
        "2023-12-01 0 2 2 2 0.00 0.00 0.00",
        "2023-12-01 1 2 1 2 200.00 20.00 2.00",
        "2023-12-01 3 2 1 1 0.00 0.00 0.00",
    ]


@pytest.mark.parametrize("block", [1, 2, 64])
def test_baskets_span_payments_and_product_pairs_are_independent_of_block_size(
    spark, feeds, monkeypatch, block
):
    monkeypatch.setattr(customers, "PRODUCTS_PER_BLOCK", block)
    feeds.user()
    feeds.restaurant(menu=[item(product) for product in "aBcd"])
    for order, payments in enumerate([["aBa", "c"], ["Ba"], ["acdB"], ["a"], [""]]):
        feeds.order(f"o{order}")
        for products in payments:
            feeds.payment(
                f"o{order}", [make_payment_line(product) for product in products]
            )
    pairs = collect_as_strings(
        customers.report_products_bought_together(spark, feeds.write()),
        "* EXCEPT (lift)",
        "round(lift, 3)",
    )
    assert pairs == ["r1 B a 3 3 4 4 1.0", "r1 B c 2 3 2 4 1.333", "r1 a c 2 4 2 4 1.0"]
