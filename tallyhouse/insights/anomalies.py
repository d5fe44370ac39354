"""Detect settlements that are anomalous for their payee, so they can be reviewed before payout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    exp,
    greatest,
    hypot,
    isnull,
    lit,
    percentile_approx,
    sinh,
    try_divide,
)

from tallyhouse.model.marts import ledger_month_start
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import latest
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.runtime import materialize
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

# Signals are compared on a log scale, so a deviation represents a ratio to the baseline.
RESTAURANT_SIGNALS = {
    "sales": "orders_total_sum",
    "price_per_unit": "try_divide(orders_total_sum, orders_count)",
    "percent_paid_in_cash": "100 - 100 * try_divide(orders_bonus_payment_sum, orders_total_sum)",
}
COURIER_SIGNALS = {
    "deliveries": "orders_count",
    "payout_per_delivery": "courier_order_sum / orders_count",
    "tips_per_delivery": "courier_tips_sum / orders_count",
}

# A new payee starts from its peer group's baseline; its own history dominates after this many more settlements.
WARMUP_PERIODS = 2
# Lower bound on the spread of any signal, roughly +/-15%.
MIN_SPREAD = 0.15
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

_SERIES_KEY = ("kind", "signal", "payee_id")
_SETTLEMENT_KEY = ("kind", "payee_id", "period_start")
PAYOUT_NORMS = Table.of(
    "insights",
    "payout_norms",
    "kind string, signal string, payee_id string, centre double, spread double",
    *_SERIES_KEY,
)


def compute_payout_signals(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per signal for each restaurant day and courier month."""
    daily_df = settlements.withColumnsRenamed(
        {
            "restaurant_id": "payee_id",
            "settlement_date": "period_start",
            "restaurant_reward_sum": "amount_due",
        }
    )
    monthly_df = ledger.withColumn(
        "period_start", ledger_month_start()
    ).withColumnsRenamed({"courier_id": "payee_id", "courier_reward_sum": "amount_due"})
    restaurant_signals_df = _compute_signals(
        daily_df, "restaurant_day", RESTAURANT_SIGNALS
    )
    return restaurant_signals_df.unionByName(
        _compute_signals(monthly_df, "courier_month", COURIER_SIGNALS)
    )


def fit_baselines(signals_df: DataFrame) -> DataFrame:
    """Estimate the baseline `centre` and `spread` per payee and signal, with shrinkage toward the peer group.

    A small sample can underestimate the spread, so it is floored at the typical peer spread.
    """
    centre, spread = _median_and_robust_stddev(asinh("value"))
    weight = 1 - exp(
        -((greatest(col("settlements") - 1, lit(0)) / WARMUP_PERIODS) ** 2)
    )
    sample_size = count("value").alias("settlements")
    payee_stats_df = materialize(
        signals_df.groupBy(*_SERIES_KEY).agg(
            sample_size, centre.alias("centre"), spread.alias("spread")
        )
    )

    peer_centre, between_peer_spread = _median_and_robust_stddev(col("centre"))
    weighted_mean_spread = try_divide(F.sum(weight * col("spread")), F.sum(weight))
    peer_stats_df = payee_stats_df.groupBy("kind", "signal").agg(
        peer_centre.alias("peer_centre"),
        between_peer_spread.alias("between_peers"),
        greatest(weighted_mean_spread, lit(MIN_SPREAD)).alias("peer_spread"),
    )
    payee_spread = greatest("spread", "peer_spread")
    cold_start_spread = hypot("between_peers", "peer_spread")
    return lookup(payee_stats_df, peer_stats_df, ["kind", "signal"]).select(
        *_SERIES_KEY,
        (weight * col("centre") + (1 - weight) * col("peer_centre")).alias("centre"),
        (weight * payee_spread + (1 - weight) * cold_start_spread).alias("spread"),
    )


def flag_payouts(
    signals_df: DataFrame, baselines_df: DataFrame, threshold: float
) -> DataFrame:
    """Return settlements that were rejected or have |z-score| >= `threshold`, each with its most anomalous signal."""
    scored_df = lookup(signals_df, baselines_df, _SERIES_KEY).select(
        *_SETTLEMENT_KEY,
        "amount_due",
        "accepted",
        "signal",
        F.round("value", 2).alias("value"),
        F.round(sinh("centre"), 2).alias("usual_value"),
        F.round((asinh("value") - col("centre")) / col("spread"), 2).alias("score"),
    )
    flagged_df = scored_df.where((F.abs("score") >= threshold) | ~col("accepted"))
    return latest(flagged_df, _SETTLEMENT_KEY, [F.abs("score"), "signal"])


def payout_anomalies(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    threshold: float = 3.5,
) -> DataFrame:
    """Fit and store per-payee baselines, then return the anomalous settlements."""
    snapshot = get_snapshot(spark, source).share_orders()
    signals_df = materialize(
        compute_payout_signals(snapshot.settlements, snapshot.ledger)
    )
    return flag_payouts(
        signals_df,
        Warehouse(spark, warehouse_dir).store(PAYOUT_NORMS, fit_baselines(signals_df)),
        threshold,
    )


def _compute_signals(
    mart: DataFrame, kind: str, signal_exprs: Mapping[str, str]
) -> DataFrame:
    signal_cols = {
        name: F.expr(expr).cast("double") for name, expr in signal_exprs.items()
    }
    wide_df = mart.withColumns(
        {"kind": lit(kind), "accepted": isnull("reason"), **signal_cols}
    )
    return wide_df.unpivot(
        [*_SETTLEMENT_KEY, "amount_due", "accepted"],
        list(signal_exprs),
        "signal",
        "value",
    )


def _median_and_robust_stddev(value: Column) -> tuple[Column, Column]:
    """Return aggregates for the median and IQR-based standard deviation, so outliers do not skew the baseline."""
    quartiles = percentile_approx(value, [0.25, 0.5, 0.75], 1000)
    return quartiles[1], (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV
