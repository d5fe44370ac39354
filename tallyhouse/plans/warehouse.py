"""The end-to-end warehouse pipeline. Schedule it as often as the feeds are polled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from tallyhouse.functions.money import Tariff, sum_amount
from tallyhouse.operators.merges import union_all
from tallyhouse.plans import tables
from tallyhouse.plans.detail import load_detail
from tallyhouse.plans.marts import refresh_marts
from tallyhouse.plans.staging import stage
from tallyhouse.plans.validation import FIRST_RUN_DATE
from tallyhouse.sources.landing import Landing
from tallyhouse.store.warehouse import Warehouse

# The column summed for each table's control total, which is reported with its row count.
CONTROL_AMOUNTS = {
    tables.DM_PRODUCTS: "product_price",
    tables.DM_DELIVERIES: "sum",
    tables.FCT_PRODUCT_SALES: "total_sum",
    tables.SETTLEMENT_REPORT: "restaurant_reward_sum",
    tables.COURIER_LEDGER: "courier_reward_sum",
}


def run_warehouse(
    warehouse: Warehouse,
    landing: Landing,
    run_date: date = FIRST_RUN_DATE,
    tariff: Tariff | None = None,
) -> None:
    """Incrementally load the data landed since the last run through the staging, detail and mart layers.

    Invalid rows are quarantined and rows with a missing parent stay pending; neither fails the run. It is safe to
    rerun after a failure: every workflow resumes from its own saved progress. If `tariff` is omitted, the marts
    keep their current tariff.
    """
    stage(warehouse, landing, tables.FEED_BY_TABLE, run_date)
    load_detail(warehouse, None)
    refresh_marts(warehouse, tariff=tariff)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each raw staging, detail and mart table, plus a `control_sum` for monetary tables."""
    reported_tables = (*tables.STAGING, *tables.DETAIL, *tables.MARTS)
    # Add an uncounted placeholder row per table so that empty tables still appear in the report.
    dfs = [
        warehouse.spark.range(1).select(
            explode(lit([table.name for table in reported_tables])).alias("table_name")
        )
    ]
    for table in reported_tables:
        amounts = warehouse.read(table).select(
            lit(table.name), lit(True), CONTROL_AMOUNTS.get(table, lit(None))
        )
        dfs.append(amounts.toDF("table_name", "is_row", "amount"))
    has_control_amount = col("table_name").isin(
        [table.name for table in CONTROL_AMOUNTS]
    )
    aggregations = count("is_row").alias("row_count"), when(
        has_control_amount, sum_amount("amount")
    ).alias("control_sum")
    return union_all(dfs).groupBy("table_name").agg(*aggregations)


def warehouse_full_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the feeds under `source_dir` and return the control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_warehouse(warehouse, Landing(spark, source_dir))
    return compute_control_totals(warehouse)
