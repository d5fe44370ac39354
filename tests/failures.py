"""Fault injection that fails a run between writing data and committing progress."""

from __future__ import annotations

from tallyhouse.store.table import WorkflowState, Table
from tallyhouse.store.warehouse import Warehouse


class RunStopped(RuntimeError):
    """An injected failure, raised after a table's data is written but before its progress is saved."""


class FailingWarehouse(Warehouse):
    """A warehouse that shares the tables of `warehouse` but fails before saving progress for `table`."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self._stop_at = table

    def save_progress(self, table: Table, state: WorkflowState) -> None:
        """Raise `RunStopped` for the configured table; save progress normally for all others."""
        if table == self._stop_at:
            raise RunStopped(table.name)
        super().save_progress(table, state)
