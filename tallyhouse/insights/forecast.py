"""Daily sales forecast per restaurant, used to plan the cash needed for settlements.

A single restaurant's daily sales are too noisy to estimate trend or weekly seasonality. Both are fitted on platform
totals instead, and the forecast is allocated top-down by each restaurant's recent share of sales.
"""

from __future__ import annotations

import json
import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    from_json,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from tallyhouse.functions.money import cast_measures_to_money
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.runtime import materialize
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_FORECAST_DAY = date(2024, 3, 18)
HALF_LIFE_DAYS = 56
# Ridge penalty that shrinks the trend while the history is short: by about half with four weeks of data.
TREND_PENALTY = 1500
_EPSILON = 1e-12

SALES_MODEL = Table.of(
    "insights",
    "sales_model",
    "restaurant_id string, first_day date, level double, daily_growth double, weekday_factors array<double>",
    "restaurant_id",
)
FORECAST_ERRORS = Table.of(
    "insights", "forecast_errors", "method string, squared_error double", "method"
)


def fit_sales_model(sales: DataFrame, first_day: date) -> DataFrame:
    """Fit one row of parameters per restaurant on `sales` before `first_day`, with exponentially decaying weights.

    Only daily platform totals are collected, so the data sent to the driver is bounded by the number of days.
    """
    age = datediff(lit(first_day), "day")
    history = sales.where(age > 0).withColumns(
        {"age": age, "weight": F.pow(0.5, age / HALF_LIFE_DAYS)}
    )
    daily_totals = history.groupBy("age", "weight").agg(F.sum("sales").cast("double"))
    ages, weights, totals = np.array(sorted(daily_totals.collect())).reshape(-1, 3).T
    ages = ages.astype(int)
    level, growth, factors = _fit_trend_and_seasonality(
        ages, weights, totals, first_day
    )
    # Cumulative weighted platform sales by age, so a restaurant's share only covers the period since it opened.
    platform_sales = _array_literal(
        np.cumsum(np.bincount(ages, weights * totals, minlength=1))
    )
    share = zeroifnull(
        try_divide(F.sum(col("weight") * col("sales")), platform_sales[F.max("age")])
    )
    return history.groupBy("restaurant_id").agg(
        lit(first_day).alias("first_day"),
        (share * level).alias("level"),
        (share * growth).alias("daily_growth"),
        _array_literal(factors).alias("weekday_factors"),
    )


def predict_sales(model: DataFrame, days: int) -> DataFrame:
    """Predict `forecast_sum` for each restaurant on each of the next `days` days."""
    day = date_add("first_day", "ahead")
    trend = col("level") + col("daily_growth") * col("ahead")
    forecast = greatest(trend * col("weekday_factors")[weekday(day)], lit(0))
    horizon = model.withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
    return horizon.select(
        "restaurant_id", day.alias("day"), F.round(forecast, 2).alias("forecast_sum")
    )


def forecast_errors(
    predictions: DataFrame, sales: DataFrame, first_day: date
) -> DataFrame:
    """Return the sum of squared errors for the model, a zero baseline and a seasonal naive baseline.

    The seasonal naive baseline repeats the last week before `first_day`.
    """
    last_week = sales.where(datediff(lit(first_day), "day").between(1, 7)).withColumn(
        "weekday", weekday("day")
    )
    with_weekday = predictions.withColumn("weekday", weekday("forecast_date"))
    forecasts = {
        "model": col("forecast_sum"),
        "zero": lit(0.0),
        "last_week": zeroifnull("sales").cast("double"),
    }
    return (
        with_weekday.join(last_week, ["restaurant_id", "weekday"], "left")
        .withColumns(forecasts)
        .unpivot("actual_sum", list(forecasts), "method", "guess")
        .groupBy("method")
        .agg(F.sum((col("actual_sum") - col("guess")) ** 2).alias("squared_error"))
    )


def forecast_restaurant_sales(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily sales for each restaurant, starting on `first_day`.

    Also persists the model, its error and the errors of two naive baselines.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    settlements = get_snapshot(spark, source).settlements
    sales = materialize(
        settlements.selectExpr(
            "restaurant_id", "settlement_date AS day", "orders_total_sum AS sales"
        )
    )
    model = warehouse.store(SALES_MODEL, fit_sales_model(sales, first_day))
    predictions = (
        predict_sales(model, days)
        .join(sales.where(col("day") >= first_day), ["restaurant_id", "day"], "left")
        .selectExpr(
            "restaurant_id",
            "day AS forecast_date",
            "zeroifnull(sales) AS actual_sum",
            "forecast_sum",
        )
    )
    errors = warehouse.store(
        FORECAST_ERRORS, forecast_errors(predictions, sales, first_day)
    )
    log.info("Squared errors of the forecasts: %s", dict(errors.collect()))
    return cast_measures_to_money(predictions)


def _fit_trend_and_seasonality(
    ages: np.ndarray, weights: np.ndarray, totals: np.ndarray, first_day: date
) -> tuple[float, float, np.ndarray]:
    """Estimate the platform's sales level on `first_day`, its daily growth and its weekday factors (Monday first)."""
    if not np.any(weights * totals):
        return 0.0, 0.0, np.ones(7)
    weekdays = (first_day.weekday() - ages) % 7

    def sum_by_weekday(values: np.ndarray | float) -> np.ndarray:
        return np.bincount(weekdays, weights * values, minlength=7)

    # Centre time within each weekday so that weekly seasonality does not bias the trend.
    centred_time = (sum_by_weekday(ages) / (sum_by_weekday(1.0) + _EPSILON))[
        weekdays
    ] - ages
    growth = (
        weights @ (centred_time * totals) / (weights @ centred_time**2 + TREND_PENALTY)
    )
    level = np.average(totals + growth * ages, weights=weights)

    # Smooth the factors toward an average day in the first weeks. Later, a weekday without sales is treated as closed.
    shrinkage = np.exp(-((len(ages) / 7) ** 2))
    prior = shrinkage * np.average(totals, weights=weights) + _EPSILON
    factors = (sum_by_weekday(totals) + prior * shrinkage) / (
        sum_by_weekday(np.abs(level - growth * ages)) + prior
    )
    return float(level), float(growth), factors


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single JSON string to avoid sending each element to Spark separately."""
    return from_json(lit(json.dumps(values.tolist())), "array<double>")
