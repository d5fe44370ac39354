"""Test SCD Type 2 histories and feed quality checks against hand-computed results. Malformed payloads are synthetic."""

from __future__ import annotations

import pytest

from tallyhouse.plans import history
from tallyhouse.quality import coverage, payloads, progress
from tests.compare import collect_as_strings, rows
from tests.feeds import parse_timestamp, make_delivery_record, item


def test_restaurant_history_versions_reverted_name_and_keeps_latest_row_per_second(
    spark, feeds
):
    for name, updated in [
        ("A", "04"),
        ("A", "01"),
        ("A", "02"),
        ("B", "03 00:00:00.9"),
        ("lost", "03 00:00:00.1"),
    ]:
        feeds.restaurant(name=name, updated=f"2024-01-{updated}")
    assert collect_as_strings(history.restaurant_history(spark, feeds.write())) == [
        "r1 1 A 2024-01-01 00:00:00 2024-01-03 00:00:00",
        "r1 2 B 2024-01-03 00:00:00 2024-01-04 00:00:00",
        "r1 3 A 2024-01-04 00:00:00 2099-12-31 00:00:00",
    ]


def test_product_history_has_gap_when_product_is_removed_and_restored(spark, feeds):
    menus = {
        1: [item()],
        2: [item()],
        4: [item()],
        5: [item(), item(price=90)],
        3: [item(price=-1)],
    }
    for day, menu in menus.items():
        feeds.restaurant(menu=menu, updated=f"2024-01-0{day}")
    assert collect_as_strings(history.product_history(spark, feeds.write())) == [
        "r1 soup 2024-01-01 00:00:00 2024-01-03 00:00:00 dish 100.00",
        "r1 soup 2024-01-04 00:00:00 2024-01-05 00:00:00 dish 100.00",
        "r1 soup 2024-01-05 00:00:00 2099-12-31 00:00:00 dish 90.00",
    ]


def test_restaurant_reconciliation_compares_latest_valid_name_exactly(spark, feeds):
    for restaurant_id in ("same", "spaced", "store"):
        feeds.restaurant(restaurant_id, name="Café")
    for restaurant_id, name in [
        ("same", "Old"),
        ("same", "Café"),
        ("same", None),
        ("spaced", "Café "),
        ("api", "Bar"),
    ]:
        feeds.polled("api_restaurants", {"_id": restaurant_id, "name": name})
    assert rows(coverage.reconcile_restaurant_lists(spark, feeds.write())) == [
        ("api", None, "Bar", "only_api"),
        ("same", "Café", "Café", "same_name"),
        ("spaced", "Café", "Café ", "name_differs"),
        ("store", "Café", None, "only_store"),
    ]


def test_missed_delivery_uses_values_from_latest_occurrence(spark, feeds):
    feeds.delivery("known")
    feeds.delivery("broken", rate="five")
    page_records = [
        make_delivery_record("known"),
        make_delivery_record("broken"),
        make_delivery_record("new"),
        make_delivery_record("new", sum=7),
    ]
    feeds.page(
        1, 0, [*page_records, make_delivery_record("invalid", rate=4.5)], "deliveries"
    )
    feeds.page(
        2,
        0,
        [make_delivery_record("new", sum=9), make_delivery_record("in_error")],
        "deliveries",
        status=500,
    )
    missed_deliveries = collect_as_strings(
        coverage.find_missed_deliveries(spark, feeds.write())
    )
    assert missed_deliveries == [
        "broken c1 o1 1000.00 1 only_invalid",
        "new c1 o1 7.00 2 never_arrived",
    ]


def test_schema_drift_distinguishes_fields_by_exact_name_and_json_type(spark, feeds):
    payload_by_day = {
        1: '{"n": 1, "o": {"inner": 1}}',
        2: '{"n": "1", "N": null}',
        3: '{"n": 1e400, "o": []}',
        4: '{"n": true',
    }
    for day, payload in payload_by_day.items():
        feeds.wait_until(f"2024-02-0{day}")
        feeds.polled("api_deliveries", payload)
    drift_df = payloads.profile_schema_drift(spark, feeds.write())
    assert collect_as_strings(
        drift_df,
        "member_name",
        "json_type",
        "row_count",
        "day(first_seen)",
        "day(last_seen)",
    ) == [
        "N null 1 2 2",
        "n number 2 1 3",
        "n string 1 2 2",
        "o array 1 3 3",
        "o object 1 1 1",
    ]


@pytest.fixture
def three_polls(feeds):
    """Write order documents: null timestamp, exactly an hour old, slightly older, tied with the cursor, duplicate."""
    polls = {
        "2024-01-01 12:00": [("a", None)],
        "2024-01-02 12:00": [
            ("a", "2024-01-02 11:00"),
            ("z", "2024-01-02 10:59:59.999999"),
        ],
        "2024-01-04 12:00": [
            ("b", "2024-01-02 11:00"),
            ("a", "2024-01-01 09:00"),
            ("a", "2024-01-02 11:00"),
        ],
    }
    for poll_time, versions in polls.items():
        feeds.wait_until(poll_time)
        for key, update_ts in versions:
            feeds.polled(
                "order_docs",
                "{}",
                object_id=key,
                update_ts=parse_timestamp(update_ts),
                shard_key=None,
            )
    return feeds.write()


def test_high_water_mark_is_monotonic_and_breaks_ties_by_max_key(spark, three_polls):
    assert collect_as_strings(progress.compute_high_water_mark(spark, three_polls)) == [
        " 2024-01-01 1 0 None None",
        " 2024-01-02 2 1 2024-01-02 11:00:00 a",
        " 2024-01-04 3 3 2024-01-02 11:00:00 b",
    ]


def test_rows_behind_cursor_include_ties_and_exclude_duplicates(spark, three_polls):
    late_rows = collect_as_strings(
        progress.find_rows_behind_cursor(spark, three_polls).drop("fetched_at")
    )
    assert late_rows == [
        "a 2024-01-01 09:00:00 2024-01-02 11:00:00 False",
        "b 2024-01-02 11:00:00 2024-01-02 11:00:00 True",
    ]


def test_update_lateness_is_measured_at_first_arrival(spark, three_polls):
    late_counts = collect_as_strings(
        progress.count_late_arrivals(spark, three_polls, overlaps=(1, 49, 75))
    )
    assert late_counts == ["order_docs 1 4 3", "order_docs 49 4 1", "order_docs 75 4 0"]


def test_reverted_courier_rename_is_not_reported(spark, feeds):
    for day, (c1_name, c2_name) in enumerate(
        [("Ann", "Bo"), ("ann", "Bob"), ("Ann ", "Bo"), ("Ann ", "Bo")], 1
    ):
        feeds.wait_until(f"2024-02-0{day}")
        feeds.courier("c1", c1_name)
        feeds.courier("c2", c2_name)
    assert rows(progress.find_ignored_courier_renames(spark, feeds.write())) == [
        ("c1", "Ann", "Ann ", 2, parse_timestamp("2024-02-03"))
    ]


def test_next_batch_deduplicates_ids_and_handles_gaps(spark, feeds):
    for event_id in (40, 7, 5, 7, 100, 41):
        feeds.payment(event_id=event_id)
    batch_df = progress.get_next_batch_by_id(spark, feeds.write(), after=5, size=3)
    assert rows(batch_df, "batch_position", "id") == [(1, 7), (2, 40), (3, 41)]
