"""Record-level lineage: the load outcome of each source record, derived from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.merges import union_all
from tallyhouse.plans import tables
from tallyhouse.plans.detail import get_pending_payments
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

# Maps each validated table to the detail table that holds its current record versions.
_DETAIL_TABLE_BY_SOURCE = {
    tables.VALID_USERS: tables.DM_USERS,
    tables.VALID_RESTAURANTS: tables.DM_RESTAURANTS,
    tables.VALID_ORDERS: tables.DM_ORDERS,
    tables.VALID_COURIERS: tables.DM_COURIERS,
    tables.VALID_DELIVERIES: tables.DM_DELIVERIES,
}


def get_record_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the `outcome` per `source_table` and `row_id`: not_staged, rejected, superseded, pending or loaded."""

    def get_table_outcomes(table: Table) -> DataFrame:
        [row_id] = table.key
        rejected = warehouse.read(table.aside).selectExpr(
            row_id, "IF(staged, 'rejected', 'not_staged') AS outcome"
        )
        detail_outcomes, default_outcome = _get_detail_outcomes(warehouse, table)
        accepted = (
            warehouse.read(table)
            .select(row_id)
            .join(detail_outcomes, row_id, "left")
            .fillna(default_outcome, "outcome")
        )
        source_table = lit(tables.FEED_BY_TABLE[table].name).alias("source_table")
        return accepted.unionByName(rejected).select(
            source_table, col(row_id).alias("row_id"), "outcome"
        )

    return union_all(map(get_table_outcomes, tables.VALIDATED))


def _get_detail_outcomes(warehouse: Warehouse, table: Table) -> tuple[DataFrame, str]:
    """Return the record outcomes found in the detail layer, and the default outcome for all other valid records."""
    if table == tables.VALID_PAYMENTS:
        return (
            get_pending_payments(warehouse).withColumn("outcome", lit("pending")),
            "loaded",
        )
    part_outcomes = zip(_DETAIL_TABLE_BY_SOURCE[table].parts, ("loaded", "pending"))
    outcome_dfs = (
        warehouse.read(part).select("arrival_id", lit(outcome).alias("outcome"))
        for part, outcome in part_outcomes
    )
    return union_all(outcome_dfs), "superseded"
