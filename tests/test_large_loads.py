"""Test the shuffle and write volume of large loads, where no table is small enough for Spark to broadcast.

All records, including the random padding that inflates their size, are synthetic.
"""

from __future__ import annotations

import random
from datetime import date

import pytest

from tallyhouse.model.marts import with_accepted_flag
from tallyhouse.plain_sql import load_sql
from tallyhouse.plans import tables
from tallyhouse.plans.detail import select_business_columns, load_detail
from tallyhouse.plans.staging import stage
from tallyhouse.plans.validation import validate_batch
from tallyhouse.plans.warehouse import compute_control_totals, run_warehouse
from tallyhouse.quality.audit import count_constraint_violations
from tallyhouse.sources.landing import API_DELIVERIES, Landing
from tallyhouse.store.probes import KEY_BROADCAST_BYTES, KEY_BROADCAST_SETTING
from tests.compare import assert_matches_sql, get_file_mtimes, rows
from tests.costs import measure_job_metrics
from tests.feeds import make_payment_line

pytestmark = pytest.mark.usefixtures("many_tasks")

ROWS, WIDTH = 100, 8_000
BULK = ROWS * WIDTH


def make_incompressible_text(seed: int) -> str:
    """Return a random hex string that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(WIDTH // 2).hex()


@pytest.mark.parametrize("limit", [KEY_BROADCAST_BYTES, 0])
def test_large_loads_match_sql_with_and_without_key_broadcast(
    spark, messy_dir, warehouse, settings, limit
):
    settings({KEY_BROADCAST_SETTING: str(limit)})
    for cutoff in (date(2023, 12, 15), date(2024, 2, 1), None):
        run_warehouse(warehouse, Landing(spark, messy_dir, cutoff))
    assert_matches_sql(
        compute_control_totals(warehouse), messy_dir, load_sql("warehouse_full_load")
    )
    for table in (tables.DM_ORDERS, tables.DM_DELIVERIES, tables.FCT_PRODUCT_SALES):
        assert_matches_sql(
            select_business_columns(warehouse, table), messy_dir, load_sql(table.name)
        )
    for mart in tables.MARTS:
        assert_matches_sql(
            with_accepted_flag(warehouse.read_all(mart)), messy_dir, load_sql(mart.name)
        )
    assert rows(count_constraint_violations(warehouse).where("violations > 0")) == []


def test_shuffles_new_deliveries_once_without_shuffling_stored_rows(
    spark, feeds, warehouse
):
    feeds.parents()
    feeds.order()
    for batch in range(2):
        for i in range(batch * ROWS, (batch + 1) * ROWS):
            feeds.delivery(f"d{i}", address=make_incompressible_text(i))
        feeds.delivery("corrected", rate=batch + 1)
        load_detail(warehouse, Landing(spark, feeds.write()), tables.VALIDATED)
        metrics = measure_job_metrics(
            spark, lambda: load_detail(warehouse, None, [tables.DM_DELIVERIES])
        )
        assert metrics.bytes_shuffled < 1.2 * BULK
    assert rows(warehouse.read(tables.DM_DELIVERIES).groupBy("rate").count()) == [
        (2, 1),
        (5, 2 * ROWS),
    ]


def test_staging_shuffles_only_duplicate_events_and_compresses_output(
    spark, feeds, warehouse
):
    for event_id in (*range(ROWS), 7):
        feeds.payment(
            lines=[make_payment_line(make_incompressible_text(event_id))],
            event_id=event_id,
        )
    targets = tables.STG_BONUS_EVENTS, tables.VALID_PAYMENTS
    metrics = measure_job_metrics(
        spark, lambda: stage(warehouse, Landing(spark, feeds.write()), targets[:1])
    )
    assert metrics.bytes_shuffled < 0.1 * BULK
    assert (
        sum(path.stat().st_size for path in get_file_mtimes(warehouse.root))
        < 0.7 * BULK
    )
    stage(warehouse, Landing(spark, feeds.write()), targets)
    for table in targets:
        assert rows(warehouse.read(table), *table.key) == list(zip(range(ROWS)))


def test_staging_upsert_does_not_reshuffle_payloads(spark, feeds, warehouse):
    feeds.user("stale", updated="2024-01-20 09:00")
    feeds.user("outdated", updated="2024-01-01 09:00")
    stage(warehouse, Landing(spark, feeds.write()), [tables.STG_USERS])
    for i, key in enumerate(["stale", "outdated", *"abcdefghijklmnopqr"]):
        feeds.user(key, login=make_incompressible_text(i))
    metrics = measure_job_metrics(
        spark,
        lambda: stage(warehouse, Landing(spark, feeds.write()), [tables.STG_USERS]),
    )
    assert metrics.bytes_shuffled < 1.2 * 20 * WIDTH
    assert rows(warehouse.read(tables.STG_USERS), "arrival_id") == list(
        zip([1, *range(4, 23)])
    )


def test_dimension_lookups_do_not_shuffle_sale_lines(spark, feeds, warehouse):
    feeds.parents()
    feeds.order()
    for order_id, product_id in [("o1", "soup"), ("o1", "pie"), ("unknown", "soup")]:
        feeds.payment(
            order_id,
            [make_payment_line()] * (ROWS - 1) + [make_payment_line(product_id)],
        )
    metrics = measure_job_metrics(
        spark,
        lambda: load_detail(
            warehouse, Landing(spark, feeds.write()), [tables.FCT_PRODUCT_SALES]
        ),
    )
    assert metrics.rows_shuffled < ROWS
    outcomes_df = warehouse.read_all(tables.FCT_PRODUCT_SALES).groupBy("reason").count()
    assert rows(outcomes_df) == [(None, ROWS), ("order", ROWS), ("product", ROWS)]


def test_new_or_replayed_batch_is_detected_from_ids_only(spark, feeds, warehouse):
    for i in range(30):
        feeds.delivery(f"d{i}", address=make_incompressible_text(i))
    arrivals_df = Landing(spark, feeds.write()).read(API_DELIVERIES)

    def measure_validation(first_id, last_id):
        batch_df = arrivals_df.where(f"arrival_id BETWEEN {first_id} AND {last_id}")
        return measure_job_metrics(
            spark,
            lambda: validate_batch(
                warehouse, tables.VALID_DELIVERIES, batch_df, last_id - first_id + 1
            ),
        )

    for first_id, last_id in [(1, 10), (11, 20), (11, 20)]:
        assert measure_validation(first_id, last_id).bytes_shuffled < WIDTH
    measure_validation(16, 30)
    assert rows(warehouse.read(tables.VALID_DELIVERIES), "arrival_id") == list(
        zip(range(1, 31))
    )


def test_stored_deliveries_are_scanned_once_for_corrections_and_order_changes(
    spark, feeds, warehouse
):
    feeds.parents()
    for key in ("o1", "moved", "withdrawn", None):
        feeds.order(key)
    for i in range(10 * ROWS):
        feeds.delivery(f"d{i}")
    for key, order_id in [
        ("moved", "moved"),
        ("both", "moved"),
        ("withdrawn", "withdrawn"),
        ("waiting", "late"),
    ]:
        feeds.delivery(key, order=order_id)
    load_detail(warehouse, Landing(spark, feeds.write()), [tables.DM_DELIVERIES])

    feeds.order("moved", date="2024-02-10 12:00:00")
    feeds.order("withdrawn", user="unknown")
    feeds.order("late")
    for key, order_id in [
        ("both", "moved"),
        ("both", "moved"),
        ("waiting", "late"),
        ("d0", "o1"),
    ]:
        feeds.delivery(key, order=order_id, rate=1)
    for i in range(ROWS):
        feeds.delivery(f"new{i}")
    load_detail(
        warehouse,
        Landing(spark, feeds.write()),
        [tables.DM_ORDERS, tables.VALID_DELIVERIES],
    )
    metrics = measure_job_metrics(
        spark, lambda: load_detail(warehouse, None, [tables.DM_DELIVERIES])
    )
    assert metrics.rows_read < 3 * 10 * ROWS
    stored_df = warehouse.read_all(tables.DM_DELIVERIES)
    assert stored_df.count() == 11 * ROWS + 4
    assert rows(
        stored_df.where("order_key != 'o1' OR rate = 1"),
        "delivery_key",
        "rate",
        "month(order_month)",
    ) == [
        ("both", 1, 2),
        ("d0", 1, 1),
        ("moved", 5, 2),
        ("waiting", 1, 1),
        ("withdrawn", 5, None),
    ]


def test_stored_sales_are_scanned_only_for_previously_loaded_orders(
    spark, feeds, warehouse
):
    def load_with_pending_orders(*order_keys):
        for key in order_keys:
            feeds.order(key, user="unknown")
        for _ in range(2 * ROWS):
            feeds.payment()
        load_detail(
            warehouse,
            Landing(spark, feeds.write()),
            [tables.DM_ORDERS, tables.VALID_PAYMENTS],
        )
        return measure_job_metrics(
            spark, lambda: load_detail(warehouse, None, [tables.FCT_PRODUCT_SALES])
        )

    feeds.parents()
    feeds.order()
    feeds.order("withdrawn")
    feeds.payment(lines=[make_payment_line()] * 10 * ROWS)
    feeds.payment("withdrawn")
    load_with_pending_orders()
    assert load_with_pending_orders("never loaded", None).rows_read < 10 * ROWS
    load_with_pending_orders("withdrawn", "withdrawn")
    outcomes_df = (
        warehouse.read_all(tables.FCT_PRODUCT_SALES)
        .groupBy("order_key", "reason")
        .count()
    )
    assert rows(outcomes_df) == [("o1", None, 16 * ROWS), ("withdrawn", "order", 1)]
