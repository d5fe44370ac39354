"""Check that incremental loads, with or without failures, produce the same tables as a single full load."""

from __future__ import annotations

from datetime import date

import pytest
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.merges import additions
from tallyhouse.plans import tables
from tallyhouse.plans.staging import stg_api_deliveries
from tallyhouse.plans.warehouse import run_warehouse
from tallyhouse.quality.audit import count_constraint_violations
from tallyhouse.quality.lineage import get_record_outcomes
from tallyhouse.quality.payloads import quarantine_payloads
from tallyhouse.sources.landing import Landing
from tallyhouse.store.warehouse import Warehouse
from tests.compare import get_file_mtimes, rows
from tests.failures import RunStopped, FailingWarehouse
from tests.feeds import item


def snapshot_tables(warehouse):
    return {
        table.name: sorted(map(repr, warehouse.read_all(table).collect()))
        for table in tables.ALL_TABLES
    }


@pytest.fixture(scope="module")
def loaded_at_once(spark, messy_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("at-once")))
    run_warehouse(warehouse, Landing(spark, messy_dir))
    return warehouse


@pytest.mark.usefixtures("either_load_size")
def test_interrupted_incremental_loads_match_full_load(
    spark, messy_dir, warehouse, loaded_at_once
):
    run_warehouse(warehouse, Landing(spark, messy_dir, date(2023, 12, 2)))
    failure_points = {
        date(2024, 1, 1): tables.DM_ORDERS,
        date(2024, 2, 1): tables.FCT_PRODUCT_SALES,
        date(2024, 3, 11): tables.COURIER_LEDGER,
    }
    for cutoff, table in failure_points.items():
        with pytest.raises(RunStopped):
            run_warehouse(
                FailingWarehouse(warehouse, table), Landing(spark, messy_dir, cutoff)
            )
    run_warehouse(warehouse, Landing(spark, messy_dir))
    assert snapshot_tables(warehouse) == snapshot_tables(loaded_at_once)


def test_rerun_writes_no_files(spark, messy_dir, loaded_at_once):
    mtimes_before = get_file_mtimes(loaded_at_once.root)
    run_warehouse(loaded_at_once, Landing(spark, messy_dir))
    assert get_file_mtimes(loaded_at_once.root) == mtimes_before


def test_loaded_warehouse_passes_audit(loaded_at_once):
    audit_rows = count_constraint_violations(loaded_at_once).collect()
    assert len(audit_rows) == 33
    assert all(row.rows_checked > 0 and row.violations == 0 for row in audit_rows)


def test_only_first_run_date_sets_delivery_lower_bound(spark, feeds, warehouse):
    feeds.delivery("too_early", delivery_ts="2024-01-02 23:59:59.9")
    feeds.delivery("at_midnight", delivery_ts="2024-01-03 00:00:00")
    stg_api_deliveries(spark, feeds.write(), warehouse.root, run_date=date(2024, 1, 10))
    feeds.delivery("came_late", delivery_ts="2024-01-04 10:00:00")
    staged_df = stg_api_deliveries(
        spark, feeds.write(), warehouse.root, run_date=date(2024, 3, 1)
    )
    assert rows(staged_df, "object_id") == [("at_midnight",), ("came_late",)]


def test_delivery_before_lower_bound_is_skipped_but_tracked_in_lineage(
    spark, feeds, warehouse
):
    feeds.delivery("too_early", delivery_ts="2024-01-02 23:59:59")
    feeds.delivery("kept", rate=1)
    feeds.delivery("kept")
    feeds.delivery("kept", rate=1, delivery_ts="2024-01-01 12:00:00")
    feeds.delivery("unrated", rate=None)
    feeds.delivery("orphan", order="unknown")
    feeds.parents()
    feeds.order()
    run_warehouse(warehouse, Landing(spark, feeds.write()), run_date=date(2024, 1, 10))
    assert rows(warehouse.read(tables.STG_API_DELIVERIES), "arrival_id") == [
        (3,),
        (5,),
        (6,),
    ]
    assert rows(warehouse.read(tables.COURIER_LEDGER), "orders_count", "rate_avg") == [
        (1, 5)
    ]
    outcomes = rows(
        get_record_outcomes(warehouse).where("source_table = 'api_deliveries'"),
        "row_id",
        "outcome",
    )
    assert outcomes == list(
        enumerate(
            ["not_staged", "superseded", "loaded", "not_staged", "rejected", "pending"],
            1,
        )
    )


def test_strict_mode_fails_on_any_invalid_record(spark, feeds):
    feeds.parents()
    assert quarantine_payloads(spark, feeds.write(), strict=True).isEmpty()
    feeds.delivery(rate=4.5)
    with pytest.raises(ConstraintViolation, match="mistyped_field"):
        quarantine_payloads(spark, feeds.write(), strict=True)
