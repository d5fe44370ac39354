"""Registry of jobs, streams and stored tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.insights import anomalies, forecast, households, ratings, sketches
from tallyhouse.plans import (
    backfills,
    detail,
    exports,
    extraction,
    history,
    marts,
    staging,
    tables,
    warehouse,
)
from tallyhouse.quality import audit, coverage, keys, payloads, progress
from tallyhouse.reports import (
    couriers,
    customers,
    finance,
    loyalty,
    orders,
    restaurants,
)
from tallyhouse.sources import pages
from tallyhouse.store.table import Table
from tallyhouse.streaming import loads, monitors

_MODULES = (
    *(warehouse, staging, detail, marts, history, backfills, exports, pages),
    *(payloads, keys, progress, coverage, audit),
    *(restaurants, couriers, finance, loyalty, orders, customers),
    *(sketches, households, ratings, forecast, anomalies),
)


def _discover_entry_points(*source_params: str) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions whose first parameter is `spark` and whose second is one of `source_params`."""
    signatures = [["spark", name] for name in source_params]
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] in signatures
    }


# Every job reads a landing directory. Reports are the jobs that can read a loaded warehouse instead.
JOBS = _discover_entry_points("source_dir", "source")
REPORTS = _discover_entry_points("source")

STREAMS = {
    "outbox": loads.follow_outbox,
    "sales": loads.follow_sales,
    "settlements": loads.follow_settlements,
    "ledger": loads.follow_ledger,
    "marts": loads.follow_marts,
    "current-orders": monitors.follow_current_orders,
    "payment-totals": monitors.follow_payment_totals,
    "unpaid-deliveries": monitors.follow_unpaid_deliveries,
}

_MODULE_MEMBERS = [
    value for module in (tables, monitors, *_MODULES) for value in vars(module).values()
]
_DECLARED_TABLES = [
    table
    for table in (*extraction.RAW_TABLES.values(), *_MODULE_MEMBERS)
    if isinstance(table, Table)
]
WORKFLOWS = {
    table.name: table for table in (*_DECLARED_TABLES, *exports.PUBLICATIONS.values())
}
TABLES = {part.name: part for table in _DECLARED_TABLES for part in table.parts}
