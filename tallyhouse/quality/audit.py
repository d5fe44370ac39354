"""Constraint audit of the warehouse tables. Parquet enforces no constraints, so they are checked here instead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, lit, struct

from tallyhouse.model.marts import LEDGER_MEASURES, SETTLEMENT_MEASURES
from tallyhouse.model.records import ORDER_YEARS
from tallyhouse.operators.constraints import find_orphaned_keys, find_duplicate_keys
from tallyhouse.operators.merges import union_all
from tallyhouse.plans import tables
from tallyhouse.plans.detail import load_detail
from tallyhouse.plans.marts import refresh_marts
from tallyhouse.sources.landing import Landing
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

# For each child table, its surrogate key columns and the parent tables they reference.
FOREIGN_KEYS = {
    tables.DM_PRODUCTS: {"restaurant_sk": tables.DM_RESTAURANTS},
    tables.DM_ORDERS: {
        "restaurant_sk": tables.DM_RESTAURANTS,
        "timestamp_sk": tables.DM_TIMESTAMPS,
        "user_sk": tables.DM_USERS,
    },
    tables.DM_DELIVERIES: {
        "courier_sk": tables.DM_COURIERS,
        "order_sk": tables.DM_ORDERS,
    },
    tables.FCT_PRODUCT_SALES: {
        "order_sk": tables.DM_ORDERS,
        "product_sk": tables.DM_PRODUCTS,
    },
}
RANGE_CHECKS = {
    tables.DM_PRODUCTS: "product_price >= 0",
    tables.DM_TIMESTAMPS: f"year {ORDER_YEARS} AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31",
    tables.FCT_PRODUCT_SALES: "least(count, price, total_sum, bonus_payment, bonus_grant) >= 0",
    tables.SETTLEMENT_REPORT: f"least({', '.join(SETTLEMENT_MEASURES)}) >= 0",
    tables.COURIER_LEDGER: f"least({', '.join(LEDGER_MEASURES)}) >= 0",
}


def count_constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Return `rows_checked` and `violations` for each constraint on the detail and mart tables.

    The keys of all tables are unioned and checked together, so the number of shuffles for key checks does not
    grow with the number of tables.
    """
    df_by_table = {
        table: warehouse.read(table) for table in (*tables.DETAIL, *tables.MARTS)
    }

    def select_constraint_keys(
        source: Table, table: Table, constraint: str, columns: Sequence[str]
    ) -> DataFrame:
        labels = lit(table.name).alias("table_name"), lit(constraint).alias(
            "constraint_name"
        )
        key_value = array(*(col(column).cast("string") for column in columns))
        return df_by_table[source].select(
            struct(*labels, key_value.alias("value")).alias("key")
        )

    keys = union_all(
        select_constraint_keys(table, table, "unique_key", table.key)
        for table in df_by_table
    )
    relations = [
        (child, column, parent)
        for child, parents in FOREIGN_KEYS.items()
        for column, parent in parents.items()
    ]
    child_keys = union_all(
        select_constraint_keys(child, child, f"{column}_exists", [column])
        for child, column, _ in relations
    )
    parent_keys = union_all(
        select_constraint_keys(parent, child, f"{column}_exists", [column])
        for child, column, parent in relations
    )
    check_results = union_all(
        [
            *(_count_row_violations(table, df) for table, df in df_by_table.items()),
            find_duplicate_keys(keys, ["key"]).selectExpr(
                "key.*", "row_count AS violations"
            ),
            find_orphaned_keys(child_keys, parent_keys, "key").selectExpr(
                "key.*", "child_count AS violations"
            ),
        ]
    )
    return check_results.groupBy("table_name", "constraint_name").agg(
        F.sum("checked").alias("rows_checked"), F.sum("violations").alias("violations")
    )


def audit_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the detail layer and the marts, then check their unique, foreign key, not-null and range constraints."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_detail(warehouse, Landing(spark, source_dir))
    refresh_marts(warehouse)
    return count_constraint_violations(warehouse)


def _count_row_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Count row-level violations, and the rows checked for each of the table's constraints.

    Unique and foreign key constraints report zero violations here; the caller checks them separately.
    """
    conditions = {
        "not_null": " AND ".join(f"{name} IS NOT NULL" for name in table.columns)
    }
    if table in RANGE_CHECKS:
        conditions["in_range"] = RANGE_CHECKS[table]
    key_constraints = [
        "unique_key",
        *(f"{column}_exists" for column in FOREIGN_KEYS.get(table, ())),
    ]
    counts = rows.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("checked"),
        *(
            count_if(~expr(condition)).alias(name)
            for name, condition in conditions.items()
        ),
        *(lit(0).alias(name) for name in key_constraints),
    )
    return counts.unpivot(
        ["table_name", "checked"],
        [*conditions, *key_constraints],
        "constraint_name",
        "violations",
    )
