"""Tests for how many times staging scans a batch shared by two tables, and how it handles edge-case rows.

All test records are synthetic.
"""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.plans import tables
from tallyhouse.plans.staging import stage
from tallyhouse.sources.landing import Landing
from tests.compare import rows
from tests.costs import measure_job_metrics
from tests.feeds import parse_timestamp

pytestmark = pytest.mark.usefixtures("many_tasks")

ROWS = 100
USER_TABLES = tables.STG_USERS, tables.VALID_USERS
EVENT_TABLES = tables.STG_BONUS_EVENTS, tables.VALID_PAYMENTS


def test_parses_feed_and_computes_cursor_in_same_pass(spark, feeds, warehouse):
    feeds.wait_until("2024-01-10 12:00:00.25")
    for i in range(ROWS):
        feeds.user(f"u{i}")
    landing = Landing(spark, feeds.write())
    assert (
        measure_job_metrics(
            spark, lambda: stage(warehouse, landing, USER_TABLES)
        ).rows_read
        == 3 * ROWS
    )
    expected = {
        "arrival_id": ROWS,
        "fetched_at": "2024-01-10 12:00:00.250000",
        "read_through": ROWS,
    }
    assert [
        warehouse.progress(table).cursors["user_docs"] for table in USER_TABLES
    ] == [expected, expected]


def test_deduplicates_events_once_without_rescanning_previous_loads(
    spark, feeds, warehouse
):
    for start_id in (0, ROWS):
        for event_id in (*range(start_id, start_id + ROWS), start_id + 7):
            feeds.payment(event_id=event_id)
        metrics = measure_job_metrics(
            spark, lambda: stage(warehouse, Landing(spark, feeds.write()), EVENT_TABLES)
        )
        assert metrics.rows_read < 5.5 * ROWS
    for table in EVENT_TABLES:
        assert rows(warehouse.read(table), *table.key) == list(zip(range(2 * ROWS)))


def test_keeps_payment_that_shares_id_with_another_event_type(spark, feeds, warehouse):
    for event_id, event_type in [
        (1, None),
        (2, "user_rank"),
        (None, "bonus_transaction"),
    ]:
        feeds.add("bonus_outbox", id=event_id, event_type=event_type)
        feeds.payment(event_id=event_id or 3)
    feeds.add("bonus_outbox", id=4, event_type="bonus_transaction", event_value=None)
    stage(warehouse, Landing(spark, feeds.write()), EVENT_TABLES)
    assert rows(warehouse.read(tables.STG_BONUS_EVENTS), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    validation_results = rows(
        warehouse.read_all(tables.VALID_PAYMENTS), "event_id", "reason"
    )
    assert validation_results == [(1, None), (2, None), (3, None), (4, "unreadable")]


def test_row_with_null_arrival_time_is_counted_but_not_staged(spark, feeds, warehouse):
    feeds.user("timed")
    feeds.user(None, login="keyless")
    feeds.now = None
    feeds.user("untimed")
    stage(warehouse, Landing(spark, feeds.write()), USER_TABLES)
    assert rows(warehouse.read(tables.STG_USERS), "object_id") == [(None,), ("timed",)]
    assert rows(warehouse.read(tables.VALID_USERS), "user_id") == [(None,), ("timed",)]
    assert [warehouse.progress(table).counts["rows_read"] for table in USER_TABLES] == [
        3,
        3,
    ]


def test_run_without_new_rows_does_not_commit_or_set_lower_bound(
    spark, feeds, warehouse
):
    delivery_tables = tables.STG_API_DELIVERIES, tables.VALID_DELIVERIES
    stage(warehouse, Landing(spark, feeds.write()), delivery_tables, date(2025, 1, 1))
    feeds.delivery(delivery_ts="2024-01-09 12:00:00")
    for _ in range(2):
        stage(
            warehouse, Landing(spark, feeds.write()), delivery_tables, date(2024, 1, 10)
        )
    assert [warehouse.progress(table).load for table in delivery_tables] == [1, 1]
    assert rows(warehouse.read(tables.VALID_DELIVERIES), "delivery_ts") == [
        (parse_timestamp("2024-01-09 12:00:00"),)
    ]
