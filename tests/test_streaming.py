"""Tests that streaming results match batch results regardless of file order, restarts and replays."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.model.marts import with_accepted_flag
from tallyhouse.plain_sql import load_sql
from tallyhouse.plans import tables
from tallyhouse.runtime import get_shared_folder
from tallyhouse.sources.landing import (
    API_COURIERS,
    BONUS_OUTBOX,
    ORDER_DOCS,
    USER_DOCS,
    Landing,
)
from tallyhouse.streaming import loads, monitors
from tallyhouse.streaming.runner import Pace, start_feed_stream
from tests.compare import assert_matches_sql, rows
from tests.costs import measure_job_metrics
from tests.failures import FailingWarehouse
from tests.feeds import parse_timestamp, make_payment_line


@pytest.fixture
def scramble(spark, messy_dir, warehouse, tmp_path):
    """Return a runner that streams the messy feeds newest files first, with duplicate files and one failed batch."""
    landing = Landing(spark, str(tmp_path / "inbox"))

    def copy_to_landing(prefix, part_pattern):
        for record_spec in tables.VALIDATED.values():
            folder = Path(landing.location(record_spec.feed))
            folder.mkdir(parents=True, exist_ok=True)
            for part_file in Path(messy_dir, folder.name).glob(
                f"part-{part_pattern}.parquet"
            ):
                shutil.copy(part_file, folder / f"{prefix}-{part_file.name}")

    def run(start_stream, fail_at):
        copy_to_landing("first", "[258]")
        start_stream(warehouse, landing).awaitTermination()
        copy_to_landing("second", "[!5]")
        with pytest.raises(StreamingQueryException, match="RunStopped"):
            start_stream(
                FailingWarehouse(warehouse, fail_at), landing, Pace(files_per_batch=4)
            ).awaitTermination()
        start_stream(warehouse, landing, Pace(files_per_batch=4)).awaitTermination()

    return run


def test_outbox_events_are_staged_once(messy_dir, warehouse, scramble):
    scramble(loads.follow_outbox, tables.STG_BONUS_EVENTS)
    assert_matches_sql(
        warehouse.read(tables.STG_BONUS_EVENTS), messy_dir, load_sql("stg_bonus_events")
    )


def test_stream_recovers_from_failure_between_mart_loads(
    messy_dir, warehouse, scramble
):
    scramble(loads.follow_marts, tables.COURIER_LEDGER)
    for mart in tables.MARTS:
        assert_matches_sql(
            with_accepted_flag(warehouse.read_all(mart)), messy_dir, load_sql(mart.name)
        )


def test_running_stream_picks_up_late_arriving_dimensions(spark, feeds, warehouse):
    feeds.restaurant()
    feeds.order()
    feeds.payment()
    landing = Landing(spark, feeds.write())
    query = loads.follow_sales(warehouse, landing, Pace(every="1 second"))
    try:
        query.processAllAvailable()
        assert warehouse.read(tables.FCT_PRODUCT_SALES).isEmpty()
        feeds.user()
        feeds.write()
        query.processAllAvailable()
        assert rows(warehouse.read(tables.FCT_PRODUCT_SALES), "order_key") == [("o1",)]
    finally:
        query.stop()


def test_stale_or_invalid_version_does_not_overwrite_order(spark, feeds, warehouse):
    feeds.order(status="CLOSED", updated="2024-01-10 13:00")
    monitors.follow_current_orders(
        warehouse, Landing(spark, feeds.write())
    ).awaitTermination()
    feeds.order(status="OPEN", updated="2024-01-10 12:00")
    feeds.order(status="CANCELLED", updated="2024-01-10 14:00", date="yesterday")
    feeds.order("o2", status="OPEN")
    monitors.follow_current_orders(
        warehouse, Landing(spark, feeds.write())
    ).awaitTermination()
    orders_df = warehouse.read(monitors.CURRENT_ORDERS)
    assert rows(orders_df, "order_key", "order_status") == [
        ("o1", "CLOSED"),
        ("o2", "OPEN"),
    ]


@pytest.mark.usefixtures("either_load_size")
def test_late_payments_update_original_window_and_duplicates_are_ignored(
    spark, feeds, warehouse
):
    feeds.now = parse_timestamp("2024-03-10 02:29:59.999")
    first_event_id = feeds.payment(
        lines=[make_payment_line(cost=10, paid=1, granted=2)]
    )
    feeds.now = parse_timestamp("2024-03-20 10:00")
    feeds.payment(lines=[])
    monitors.follow_payment_totals(
        warehouse, Landing(spark, feeds.write())
    ).awaitTermination()
    feeds.now = parse_timestamp("2024-03-10 02:29:59.999")
    feeds.payment(
        lines=[make_payment_line(cost=10, paid=1, granted=2)], event_id=first_event_id
    )
    feeds.payment(lines=[make_payment_line(cost=5), make_payment_line(cost=6)])
    monitors.follow_payment_totals(
        warehouse, Landing(spark, feeds.write())
    ).awaitTermination()
    totals_df = warehouse.read(monitors.PAYMENT_TOTALS)
    assert rows(totals_df) == [
        (parse_timestamp("2024-03-10 02:15"), 2, 21, 1, 2),
        (parse_timestamp("2024-03-20 10:00"), 1, 0, 0, 0),
    ]


@pytest.mark.usefixtures("either_load_size")
def test_unpaid_deliveries_reflect_new_payments_and_delivery_updates(
    spark, feeds, warehouse
):
    def refresh_unpaid_deliveries():
        monitors.follow_unpaid_deliveries(
            warehouse, Landing(spark, feeds.write())
        ).awaitTermination()
        return rows(
            warehouse.read(monitors.UNPAID_DELIVERIES), "delivery_id", "order_id"
        )

    feeds.payment("prepaid")
    feeds.payment("badly_paid", lines=[make_payment_line(cost=-1)])
    for delivery_id, order_id in [
        ("d1", "prepaid"),
        ("d2", "badly_paid"),
        ("d3", "paid_later"),
        ("d4", "misfiled"),
    ]:
        feeds.delivery(delivery_id, order=order_id)
    assert refresh_unpaid_deliveries() == [
        ("d2", "badly_paid"),
        ("d3", "paid_later"),
        ("d4", "misfiled"),
    ]
    feeds.payment("paid_later", lines=[])
    feeds.delivery("d3", order="paid_later", tip_sum=5)
    feeds.delivery("d4", order="prepaid")
    feeds.delivery("d1", order="never_paid")
    assert refresh_unpaid_deliveries() == [("d1", "never_paid"), ("d2", "badly_paid")]


def test_reading_one_feed_in_micro_batch_does_not_scan_other_feeds(
    spark, feeds, warehouse
):
    feeds.user()
    for i in range(50):
        feeds.order(f"o{i}")
    landing = Landing(spark, feeds.write())
    rows_read = {}

    def handle_batches(batches):
        for feed, batch in batches.items():
            rows_read[feed] = measure_job_metrics(spark, batch.rows.collect).rows_read

    start_feed_stream(
        "costs", warehouse, landing, [USER_DOCS, ORDER_DOCS], handle_batches
    ).awaitTermination()
    assert rows_read == {USER_DOCS: 1, ORDER_DOCS: 50}


@pytest.mark.parametrize(
    "followed",
    [
        [BONUS_OUTBOX],
        [USER_DOCS, API_COURIERS, BONUS_OUTBOX],
        [API_COURIERS, ORDER_DOCS],
    ],
)
def test_null_and_duplicate_rows_reach_handler_unchanged(
    spark, feeds, warehouse, followed
):
    feeds.user()
    feeds.polled("user_docs", "", object_id=None, update_ts=None)
    feeds.add("bonus_outbox", id=None)
    for _ in range(2):
        feeds.payment(event_id=7)
    landing = Landing(spark, feeds.write())
    received = {}

    def handle_batches(batches):
        received.update(
            {
                feed: (rows(batch.rows), batch.row_count)
                for feed, batch in batches.items()
            }
        )

    start_feed_stream(
        "odd", warehouse, landing, followed, handle_batches
    ).awaitTermination()
    rows_by_feed = {feed: rows(landing.read(feed)) for feed in followed}
    assert received == {
        feed: (feed_rows, len(feed_rows))
        for feed, feed_rows in rows_by_feed.items()
        if feed_rows
    }
    assert not list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("temporary-*")
    )
