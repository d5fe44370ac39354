"""An archive of issued settlements: measures are updated, original names are preserved and rows are never deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.model.marts import RESTAURANT_DAY_KEY
from tallyhouse.operators.constraints import raise_on_violations, find_duplicate_keys
from tallyhouse.operators.merges import matching, update_measures
from tallyhouse.plans.tables import SETTLEMENT_REPORT
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

SETTLEMENT_ARCHIVE = Table.of(
    "cdm", "settlement_archive", SETTLEMENT_REPORT.schema, *RESTAURANT_DAY_KEY
)


def merge_into(
    warehouse: Warehouse, table: Table, batch: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Upsert `batch` into `table`, updating only `measures`, and return the stored rows with their `outcome`.

    The outcome is `matched`, `inserted`, or `kept` for a row absent from `batch`. If `batch` has duplicate keys,
    nothing is written and `ConstraintViolation` is raised. `batch` is read several times, so it should already
    be materialized.
    """
    raise_on_violations(
        find_duplicate_keys(batch, table.key),
        f"The rows to merge into {table.name} repeat a key",
    )
    with warehouse.load(table) as load:
        matched = matching(warehouse.read(table), batch, table.key)
        merged = update_measures(matched, batch, table.key, measures)
        load.replace(matched, merged)
    outcomes = merged.select(*table.key, "outcome")
    return (
        warehouse.read(table)
        .join(outcomes, list(table.key), "left")
        .selectExpr(*table.columns, "coalesce(outcome, 'kept') AS outcome")
    )
