"""Test approximate aggregates against exact results, and models against baselines on held-out data."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from tallyhouse.insights import anomalies, forecast, ratings, sketches
from tallyhouse.plain_sql import render_sql
from tests.compare import run_duckdb_query, rows
from tests.feeds import make_payment_line

RATED_DELIVERIES_SQL = "FROM current_deliveries JOIN current_orders ON order_key = order_id WHERE rate BETWEEN 1 AND 5"


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.1")


def fetch_expected_rows(source_dir, query):
    return run_duckdb_query(source_dir, render_sql(query)).fetchall()


def auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].sum() - labels.sum() * (labels.sum() + 1) / 2) / (
        labels.sum() * (~labels).sum()
    )


@pytest.mark.parametrize("source", ["sample", "messy_dir"])
def test_approx_customer_counts_are_within_tolerance_at_every_grain(
    spark, request, source
):
    source_dir = request.getfixturevalue(source)
    expected_rows = fetch_expected_rows(
        source_dir,
        """SELECT ['restaurant_month', 'restaurant', 'month', 'total'][grouping(restaurant_id, month) + 1],
                  coalesce(restaurant_id, ''), coalesce(month, ''), count(*), count(DISTINCT user_id)
           FROM (SELECT *, strftime(order_ts, '%Y-%m') AS month FROM current_orders WHERE order_status = 'CLOSED')
           GROUP BY CUBE (restaurant_id, month)""",
    )
    for actual, expected in zip(
        rows(sketches.approx_customers(spark, source_dir)),
        sorted(expected_rows),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=0.03)


def test_delivery_time_quantiles_are_within_one_percent_rank_error(spark, sample):
    durations = dict(
        fetch_expected_rows(
            sample,
            """SELECT restaurant_id, list(seconds ORDER BY seconds)
               FROM (SELECT *, date_diff('second', order_ts, delivery_ts) AS seconds
                     FROM current_deliveries JOIN current_orders ON order_key = order_id)
               WHERE seconds >= 0 GROUP BY ALL""",
        )
    )
    actual_rows = sketches.approx_delivery_times(spark, sample).collect()
    expected_counts = {key: len(values) for key, values in durations.items()}
    assert {
        row.restaurant_id: row.delivery_count for row in actual_rows
    } == expected_counts
    for restaurant, count, *estimates in actual_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in durations[restaurant][min_rank - 1 : max_rank]


@pytest.mark.parametrize("source", ["sample", "messy_dir"])
def test_frequent_products_approximate_valid_payment_line_counts(
    spark, request, source
):
    source_dir = request.getfixturevalue(source)
    exact_counts = dict(
        fetch_expected_rows(
            source_dir, "SELECT product_id, count(*) FROM payment_lines GROUP BY ALL"
        )
    )
    line_count = sum(exact_counts.values())
    actual_rows = sketches.approx_frequent_products(spark, source_dir).collect()
    assert {
        product
        for product, count in exact_counts.items()
        if count >= 0.001 * line_count
    } <= {row.product_id for row in actual_rows}
    for product, estimate, total in actual_rows:
        assert total == line_count and exact_counts[
            product
        ] >= 0.0005 * line_count >= abs(exact_counts[product] - estimate)


def test_frequent_products_stay_within_error_bounds_when_sketch_overflows(spark):
    lines_df = spark.range(0, 400_000, numPartitions=6).selectExpr(
        "string(int(pow(1e6, rand(3)))) AS product_id"
    )
    exact_counts = dict(lines_df.groupBy("product_id").count().collect())
    actual_rows = sketches.find_frequent_products(lines_df, 0.001).collect()
    estimates = {
        product: estimate
        for product, estimate, total in actual_rows
        if total == 400_000
    }
    assert len(exact_counts) > 50_000
    assert {
        product for product, count in exact_counts.items() if count >= 400
    } <= estimates.keys()
    assert all(
        exact_counts[product] >= 200 and abs(exact_counts[product] - estimate) <= 200
        for product, estimate in estimates.items()
    )


def test_adjusted_ratings_match_closed_form_ridge_solution(spark, sample):
    ratings_pdf = pd.DataFrame(
        fetch_expected_rows(
            sample, f"SELECT courier_id, restaurant_id, rate {RATED_DELIVERIES_SQL}"
        ),
        columns=["c", "r", "rate"],
    )
    dummies = pd.get_dummies(ratings_pdf[["c", "r"]], dtype=float)
    design = dummies.to_numpy()
    mean = ratings_pdf.rate.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (ratings_pdf.rate - mean),
    )
    named_effects = zip(dummies.columns, effects, strict=True)
    expected_ratings = {
        name[2:]: mean + effect
        for name, effect in named_effects
        if name.startswith("c_")
    }
    actual_rows = ratings.adjusted_courier_ratings(spark, sample).collect()
    assert {row.courier_id: row.rate_adjusted for row in actual_rows} == pytest.approx(
        expected_ratings, abs=1e-7
    )
    assert {row.courier_id: row.rate_mean for row in actual_rows} == pytest.approx(
        ratings_pdf.groupby("c").rate.mean().to_dict()
    )


def test_risk_model_beats_courier_history_baseline_on_held_out_orders(
    spark, sample, warehouse
):
    baseline_sql = f"SELECT courier_id, avg((rate < 4)::INT) {RATED_DELIVERIES_SQL} AND order_ts < '2024-03-01' GROUP BY ROLLUP (1)"
    baseline_risks = dict(fetch_expected_rows(sample, baseline_sql))
    held_out_rows = fetch_expected_rows(
        sample,
        f"SELECT delivery_id, courier_id, rate < 4 {RATED_DELIVERIES_SQL} AND order_ts >= '2024-03-01'",
    )
    predictions = rows(ratings.predict_low_rating(spark, sample, warehouse.root))
    assert [row[:3] for row in predictions] == sorted(held_out_rows)
    _, couriers, labels, risks = zip(*predictions, strict=True)
    assert (
        auc(risks, labels)
        > auc(
            [baseline_risks.get(courier, baseline_risks[None]) for courier in couriers],
            labels,
        )
        + 0.03
    )
    assert np.mean(risks) == pytest.approx(np.mean(labels), abs=0.02)
    reported_auc = dict(rows(warehouse.read(ratings.RISK_QUALITY), "ranking", "auc"))
    assert reported_auc["model"] == pytest.approx(auc(risks, labels), abs=1e-3)


def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, sample, warehouse):
    settlement_rows = fetch_expected_rows(
        sample,
        "SELECT restaurant_id, settlement_date, orders_total_sum FROM {{settlement_report}}",
    )
    sales = {
        (restaurant, day): float(amount) for restaurant, day, amount in settlement_rows
    }
    forecast_rows = forecast.forecast_restaurant_sales(
        spark, sample, warehouse.root
    ).collect()
    assert len(forecast_rows) == 14 * len(
        {restaurant for restaurant, day in sales if day < date(2024, 3, 18)}
    )
    squared_errors = dict.fromkeys(["model", "zero", "last_week"], 0.0)
    for restaurant, day, actual, predicted in forecast_rows:
        assert float(actual) == sales.get((restaurant, day), 0) and predicted >= 0
        last_week_sales = sales.get((restaurant, date(2024, 3, 11 + day.weekday())), 0)
        for method, estimate in zip(
            squared_errors, (predicted, 0, last_week_sales), strict=True
        ):
            squared_errors[method] += (float(actual) - estimate) ** 2
    assert squared_errors["model"] < 0.8 * min(
        squared_errors["zero"], squared_errors["last_week"]
    )
    assert dict(rows(warehouse.read(forecast.FORECAST_ERRORS))) == pytest.approx(
        squared_errors
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    cutoff = date(2024, 3, 18)

    def fit_and_predict(future_sales):
        days = [cutoff + timedelta(offset) for offset in range(-56, 14)]
        sales_rows = [
            (
                "r1",
                day,
                future_sales if day >= cutoff else 300 if day.weekday() == 5 else 100,
            )
            for day in days
        ]
        sales_df = spark.createDataFrame(
            sales_rows, "restaurant_id string, day date, sales int"
        )
        model = forecast.fit_sales_model(sales_df, cutoff)
        return [
            amount
            for _, amount in rows(
                forecast.predict_sales(model, 7), "day", "forecast_sum"
            )
        ]

    assert (
        fit_and_predict(0)
        == fit_and_predict(10**6)
        == [100, 100, 100, 100, 100, 300, 100]
    )


def test_injected_anomalies_are_flagged_but_high_volume_payee_is_not(spark, feeds):
    rng = random.Random(1)
    feeds.user()
    for payee in range(8):
        feeds.restaurant(f"r{payee}")
        feeds.courier(f"c{payee}")
        for month in range(1, 11):
            order_id = f"o{payee}-{month}"
            units = rng.randint(8, 12) * (100 if payee == 0 else 1)
            feeds.order(
                order_id, restaurant=f"r{payee}", date=f"2023-{month:02}-05 12:00:00"
            )
            feeds.payment(
                order_id,
                [
                    make_payment_line(
                        quantity=1 if order_id == "o3-4" else units, cost=units * 100
                    )
                ],
            )
            tip = 9000 if order_id == "o5-7" else rng.randint(40, 60)
            feeds.delivery(order_id, order=order_id, courier=f"c{payee}", tip_sum=tip)
    flagged_rows = rows(
        anomalies.payout_anomalies(spark, feeds.write()),
        "payee_id",
        "period_start",
        "signal",
    )
    assert flagged_rows == [
        ("c5", date(2023, 7, 1), "tips_per_delivery"),
        ("r3", date(2023, 4, 5), "price_per_unit"),
    ]
