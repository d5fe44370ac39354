"""Order status transition reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.times import seconds_between
from tallyhouse.model.records import ORDER
from tallyhouse.operators.merges import latest
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.snapshot import Source, get_snapshot


def compute_status_transitions(versions: DataFrame) -> DataFrame:
    """Aggregate transition counts and time spent in the previous status, by restaurant and status pair."""
    statuses = versions.selectExpr(
        "order_key",
        "update_ts",
        "arrival_id",
        "order_status AS to_status",
        "restaurant_id",
    )
    transitions = (
        OrderedGroups.of(
            latest(statuses, ["order_key", "update_ts"], ["arrival_id"]),
            ["order_key"],
            ["update_ts"],
        )
        .previous("from_status", "to_status")
        .where("to_status IS DISTINCT FROM from_status")
        .previous("since", "update_ts")
        .where("from_status IS NOT NULL")
    )
    seconds = seconds_between("since", "update_ts")
    return transitions.rows.groupBy("restaurant_id", "from_status", "to_status").agg(
        count("*").alias("change_count"),
        F.sum(seconds).alias("total_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def report_order_status_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Report order status transitions and durations per restaurant, including cancellations of closed orders."""
    return compute_status_transitions(get_snapshot(spark, source).valid(ORDER))
