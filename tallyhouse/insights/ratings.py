"""Adjust courier ratings, which determine pay tiers, for restaurant effects and predict low-rated deliveries."""

from __future__ import annotations

import logging
import math
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from tallyhouse.functions.times import seconds_between, timestamp
from tallyhouse.operators.effects import compute_adjusted_means
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import union_all
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.runtime import checkpoint, materialize
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

log = logging.getLogger(__name__)

IS_RATED = "rate BETWEEN 1 AND 5"
TRAIN_CUTOFF_DATE = date(2024, 3, 1)

# Pseudo-count that smooths a courier's or restaurant's share of low ratings toward the overall base rate.
PRIOR_DELIVERIES = 10
FOLDS = 10
ENTITY_COLUMNS = ("courier_id", "restaurant_id")
# Wait time is encoded with Gaussian basis functions, which decay to zero where a bad date is likelier than a real wait.
NUMERIC_FEATURES = {
    **{
        f"wait_near_{knot}": f"exp(-pow((minutes - {knot}) / 60, 2))"
        for knot in (0, 45, 90, 135, 180)
    },
    "log_order_value": "log1p(greatest(sum, 0))",
}

RISK_MODEL = Table.of(
    "insights",
    "low_rating_model",
    "term string, party string, log_odds double",
    "term",
    "party",
)
RISK_QUALITY = Table.of(
    "insights",
    "low_rating_quality",
    "ranking string, deliveries bigint, auc double",
    "ranking",
)


def build_rating_examples(deliveries: DataFrame) -> DataFrame:
    """Label rated deliveries with `is_low`, dropping the rating and the tip to prevent target leakage."""
    return deliveries.where(IS_RATED).select(
        col("delivery_key").alias("delivery_id"),
        *ENTITY_COLUMNS,
        "order_ts",
        "sum",
        (seconds_between("order_ts", "delivery_ts") / 60).alias("minutes"),
        (col("rate") < 4).alias("is_low"),
    )


def fit_risk_model(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression and return log-odds terms for the intercept and each feature, courier and restaurant.

    Couriers and restaurants are target-encoded, so the number of features does not depend on their cardinality.
    Training uses out-of-fold encodings to avoid leaking an example's own label.
    """
    [(total, low)] = examples.agg(count("*"), count_if("is_low")).collect()
    base_rate = (low + 0.5) / (total + 1)
    if low in (0, total):
        zero_weights = dict.fromkeys(NUMERIC_FEATURES, 0.0)
        return _create_coefficients_df(
            examples.sparkSession,
            {"intercept": math.log(base_rate / (1 - base_rate)), **zero_weights},
        )

    with_folds = examples.withColumn("fold", pmod(xxhash64("delivery_id"), lit(FOLDS)))
    fold_counts = {
        party: _count_labels_by_fold(with_folds, party) for party in ENTITY_COLUMNS
    }
    encoding = _smoothed_log_odds_ratio(col("all_low"), col("all_fine"), base_rate)
    oof_encoding = _smoothed_log_odds_ratio(
        col("all_low") - col("low"), col("all_fine") - col("fine"), base_rate
    )
    for party in ENTITY_COLUMNS:
        fold_encodings = fold_counts[party].select(
            party, "fold", oof_encoding.alias(f"{party}_record")
        )
        with_folds = lookup(with_folds, fold_encodings, [party, "fold"])
    features = array(
        *(f"{party}_record" for party in ENTITY_COLUMNS),
        *map(F.expr, NUMERIC_FEATURES.values()),
    )
    training = with_folds.select(
        array_to_vector(features).alias("features"),
        col("is_low").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(checkpoint(training))

    weights = dict(
        zip(
            [*ENTITY_COLUMNS, *NUMERIC_FEATURES],
            map(float, model.coefficients),
            strict=True,
        )
    )
    party_effects = [
        fold_counts[party]
        .select(lit(party), party, encoding * weights.pop(party))
        .toDF(*RISK_MODEL.columns)
        .distinct()
        for party in ENTITY_COLUMNS
    ]
    return union_all(
        [
            *party_effects,
            _create_coefficients_df(
                examples.sparkSession, {"intercept": model.intercept, **weights}
            ),
        ]
    )


def score_risk(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add `risk`, the probability of a low rating. Unseen couriers and restaurants are treated as average."""
    weights = dict(model.where("party IS NULL").select("term", "log_odds").collect())
    log_odds = sum(
        (F.expr(expr) * weights[term] for term, expr in NUMERIC_FEATURES.items()),
        weights["intercept"],
    )
    for party in ENTITY_COLUMNS:
        effects = (
            model.where(col("term") == party)
            .select("party", "log_odds")
            .toDF(party, f"{party}_effect")
        )
        examples = lookup(examples, effects, party, "left").fillna(
            0.0, f"{party}_effect"
        )
        log_odds += col(f"{party}_effect")
    return examples.withColumn("risk", _sigmoid(log_odds))


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model and of a baseline that uses only the courier effect.

    Ranks are exact, and ties count as 0.5.
    """
    rankings = {
        "model": col("risk"),
        "courier_only": _sigmoid(col("courier_id_effect")),
    }
    low, not_low = col("low"), col("fine")
    scores = scored.withColumns(rankings).unpivot(
        "is_low", list(rankings), "ranking", "score"
    )
    ordered_counts = OrderedGroups.of(
        scores.groupBy("ranking", "score").agg(*_label_count_aggs()),
        ["ranking"],
        ["score"],
    )
    auc = try_divide(
        F.sum(low * (col("fine_so_far") - not_low / 2)),
        F.sum(low).cast("double") * F.sum(not_low),
    )
    cumulative_counts = ordered_counts.running("fine_so_far", "sum", not_low).rows
    return cumulative_counts.groupBy("ranking").agg(
        F.sum(low + not_low).alias("deliveries"), auc.alias("auc")
    )


def adjusted_courier_ratings(
    spark: SparkSession, source: Source, penalty: float = 10.0
) -> DataFrame:
    """Return each courier's mean rating, both raw and adjusted for restaurant effects."""
    rated = get_snapshot(spark, source).deliveries_with_orders.where(IS_RATED)
    return compute_adjusted_means(
        rated, "courier_id", "restaurant_id", "rate", penalty
    ).selectExpr(
        "courier_id",
        "observations AS delivery_count",
        "mean AS rate_mean",
        "adjusted AS rate_adjusted",
    )


def predict_low_rating(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    learn_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train on orders before `learn_before` and score later deliveries for the risk of a rating below 4.

    The model is persisted, and scoring uses the persisted copy. Its ROC AUC is also persisted and logged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    examples = materialize(
        build_rating_examples(get_snapshot(spark, source).deliveries_with_orders)
    )
    is_training = col("order_ts") < timestamp(learn_before)
    model = warehouse.store(RISK_MODEL, fit_risk_model(examples.where(is_training)))
    scored = score_risk(examples.where(~is_training), model)
    log.info(
        "Ranking quality: %s",
        warehouse.store(RISK_QUALITY, compute_roc_auc(scored)).collect(),
    )
    return scored.select("delivery_id", "courier_id", "is_low", "risk")


def _label_count_aggs() -> tuple[Column, Column]:
    return count_if("is_low").alias("low"), count_if(~col("is_low")).alias("fine")


def _count_labels_by_fold(examples: DataFrame, party: str) -> DataFrame:
    """Count `low` and `fine` ratings per party and fold, and add each party's totals across all folds."""
    party_window = Window.partitionBy(party)
    totals = {f"all_{name}": F.sum(name).over(party_window) for name in ("low", "fine")}
    return examples.groupBy(party, "fold").agg(*_label_count_aggs()).withColumns(totals)


def _smoothed_log_odds_ratio(low: Column, not_low: Column, base_rate: float) -> Column:
    """Return the smoothed log-odds of a low rating relative to the log-odds of `base_rate`."""
    return F.log(
        (low / base_rate + PRIOR_DELIVERIES)
        / (not_low / (1 - base_rate) + PRIOR_DELIVERIES)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _create_coefficients_df(
    spark: SparkSession, weights: dict[str, float]
) -> DataFrame:
    terms = {
        "term": list(weights),
        "party": pa.nulls(len(weights), pa.string()),
        "log_odds": list(weights.values()),
    }
    return spark.createDataFrame(pa.table(terms))
