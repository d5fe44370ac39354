"""Tests for the source connectors and extraction jobs, using an in-process database and a fake API."""

from __future__ import annotations

import io
import json
import urllib.error
from datetime import datetime

import pytest

from tallyhouse.plans import extraction, tables
from tallyhouse.plans.detail import load_detail
from tallyhouse.sources.documents import extract_export
from tallyhouse.sources.landing import API_PAGES, BONUS_USERS, USER_DOCS
from tallyhouse.sources.pages import ABORTED_LIST_SCANS, scan_paged_snapshot
from tallyhouse.sources.rest import (
    SCAN_SCHEMA,
    UNREACHABLE_STATUS,
    HttpTransport,
    PageRequest,
    fetch_pages,
)
from tests.compare import rows
from tests.feeds import NOON, parse_timestamp


def make_courier_transport(scan_sizes, failing=()):
    """Build a fake transport that returns pages of synthetic couriers, `scan_sizes[scan_id]` in total per scan.

    Requests matching a (scan_id, offset) pair in `failing` return HTTP 503.
    """

    def transport(request):
        if (request.scan_id, request.page_offset) in failing:
            return 503, "[]"
        indices = range(scan_sizes[request.scan_id])[
            request.page_offset : request.page_offset + request.page_size
        ]
        return 200, json.dumps(
            [{"_id": f"c{i}", "name": f"Rider {request.scan_id}"} for i in indices]
        )

    return transport


def test_extract_export_reads_all_files_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic documents; the last two lines are intentionally invalid.
    recent_doc = '{"update_ts": "2024-01-01 00:00:01",  "_id": "a", "unknown": [1.0]}'
    (tmp_path / "export/nested").mkdir(parents=True)
    (tmp_path / "export/one.jsonl").write_text(
        f'{recent_doc}\n{{"_id": "b", "update_ts": "2024-01-01 00:00:00"}}\n'
    )
    (tmp_path / "export/nested/two.jsonl").write_text(
        f'{recent_doc}\n{{"_id": "c"}}\n{{"_id": "d\n'
    )
    cursor = datetime(2024, 1, 1)
    documents_df, quarantined_df = extract_export(
        spark, str(tmp_path / "export"), cursor, str(tmp_path / "out")
    )
    assert (
        rows(documents_df)
        == [("a", parse_timestamp("2024-01-01 00:00:01"), recent_doc)] * 2
    )
    assert rows(quarantined_df) == [
        ("missing_field", '{"_id": "c"}'),
        ("unreadable", '{"_id": "d'),
    ]


def test_paged_scan_is_accepted_in_full_or_aborted_with_cause(spark, feeds, warehouse):
    records = [{"_id": "c1"}]
    responses_by_scan = {
        1: [(0, None, 500), (0, records, 200), (50, [], 200), (100, records, 200)],
        2: [(0, records, 200), (100, [], 200)],
        3: [(0, records, 200), (50, [], 429)],
        4: [(0, '[{"_id": "cut', 200), (50, [], 200)],
    }
    for scan_id, responses in responses_by_scan.items():
        for offset, body, status in responses:
            feeds.page(scan_id, offset, body, status=status)
    assert rows(scan_paged_snapshot(spark, feeds.write(), warehouse.root)) == [
        ("couriers", 1, 0, 0, "c1", None)
    ]
    aborted_scans = rows(
        warehouse.read(ABORTED_LIST_SCANS), "scan_id", "stopped_at", "cause"
    )
    assert aborted_scans == [
        (2, 50, "missing_page"),
        (3, 50, "http_error"),
        (4, 0, "not_an_array"),
    ]


@pytest.mark.parametrize("readers", [1, 3])
def test_parallel_readers_fetch_every_record_once(spark, readers):
    sizes = [0, 50, 101, 333]
    scans_df = spark.createDataFrame(
        [(scan_id, "couriers", parse_timestamp(NOON)) for scan_id in range(4)],
        SCAN_SCHEMA,
    )
    responses = fetch_pages(
        scans_df, make_courier_transport(sizes), page_size=50, readers=readers
    ).collect()
    fetched = sorted(
        (row.scan_id, record["_id"])
        for row in responses
        for record in json.loads(row.body)
    )
    assert fetched == sorted(
        (scan_id, f"c{i}") for scan_id, size in enumerate(sizes) for i in range(size)
    )
    assert {row.from_ts for row in responses} == {parse_timestamp(NOON)}


def test_http_transport_retries_only_transient_errors(monkeypatch):
    def fetch_with_statuses(*statuses):
        remaining_statuses = list(statuses)

        def fake_urlopen(request, timeout):
            requested_urls.append(request.full_url)
            status = remaining_statuses.pop(0)
            if status != 200:
                raise (
                    urllib.error.HTTPError("", status, "", None, io.BytesIO())
                    if status
                    else TimeoutError()
                )
            return urllib.response.addinfourl(io.BytesIO(b"[]"), {}, "", status)

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        transport = HttpTransport("https://couriers.invalid", retry_waits=(0, 0))
        return transport(PageRequest(1, "deliveries", parse_timestamp(NOON), 100, 50))

    requested_urls = []
    assert fetch_with_statuses(None, 503, 200) == (200, "[]")
    assert fetch_with_statuses(403) == (403, "")
    assert fetch_with_statuses(None, None, None) == (UNREACHABLE_STATUS, None)
    query = "sort_field=delivery_id&sort_direction=asc&limit=50&offset=100&from=2024-01-10+12%3A00%3A00"
    assert requested_urls == [f"https://couriers.invalid/deliveries?{query}"] * 7


def test_poll_api_is_idempotent_and_only_completed_scans_are_loaded(spark, warehouse):
    transport = make_courier_transport([80, 60, 70], failing={(0, 45)})
    for scan_count in (2, 3, 3):
        scans_df = spark.createDataFrame(
            [(scan_id, "couriers", None) for scan_id in range(scan_count)], SCAN_SCHEMA
        )
        extraction.poll_api(
            warehouse,
            scans_df,
            transport,
            parse_timestamp(NOON),
            extraction.PollingConfig(readers=1),
        )
        extraction.unpack_pages(warehouse, "couriers")
    responses_df = warehouse.read(extraction.RAW_TABLES[API_PAGES])
    assert rows(responses_df, "response_id", "scan_id") == list(
        enumerate([0, 0, 1, 1, 1, 2, 2, 2], 1)
    )
    load_detail(warehouse, extraction.read_raw_landing(warehouse), [tables.DM_COURIERS])
    couriers_df = warehouse.read(tables.DM_COURIERS)
    assert rows(couriers_df.groupBy("courier_name").count()) == [
        ("Rider 1", 60),
        ("Rider 2", 10),
    ]


def test_poll_documents_ingests_each_version_once_including_late_arrivals(
    spark, warehouse
):
    def poll(now, *versions):
        documents = [
            (key, parse_timestamp(update_ts), "{}") for key, update_ts in versions
        ]
        schema = "object_id string, update_ts timestamp_ntz, payload string"
        extraction.poll_documents(
            warehouse,
            USER_DOCS,
            spark.createDataFrame(documents, schema),
            parse_timestamp(now),
        )
        return rows(
            warehouse.read(extraction.RAW_TABLES[USER_DOCS]),
            "arrival_id",
            "object_id",
            "day(fetched_at)",
        )

    initial_versions = [("a", "2024-01-10"), ("fast_clock", "2030-01-01")]
    assert poll("2024-01-11", *initial_versions) == [
        (1, "a", 11),
        (2, "fast_clock", 11),
    ]
    assert poll("2024-01-12", *initial_versions) == [
        (1, "a", 11),
        (2, "fast_clock", 11),
    ]
    ingested_rows = poll(
        "2024-01-13", initial_versions[1], ("a", "2024-01-12"), ("late", "2024-01-05")
    )
    assert ingested_rows[2:] == [(3, "late", 13), (4, "a", 13)]
    very_late_versions = [("timeless", None), ("last_year", "2023-01-01")]
    assert poll("2024-01-14", *very_late_versions) == ingested_rows
    assert poll("2024-01-18", *very_late_versions)[4:] == [
        (5, "timeless", 18),
        (6, "last_year", 18),
    ]
