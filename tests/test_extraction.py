"""Tests for extraction from live sources through to the marts, and config loading. Records and credentials are fake."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.config import Config
from tallyhouse.functions.money import STANDARD_TARIFF
from tallyhouse.plans import extraction, tables
from tallyhouse.plans.warehouse import run_warehouse
from tallyhouse.sources.documents import DocumentStore
from tallyhouse.sources.landing import (
    API_COURIERS,
    API_DELIVERIES,
    API_PAGES,
    BONUS_OUTBOX,
    USER_DOCS,
)
from tests.compare import rows
from tests.feeds import NOON, parse_timestamp, make_delivery_record, item

EXAMPLE_CONFIG = str(Path(__file__).parents[1] / "tallyhouse.example.toml")
RECENT_ONLY_POLLING = extraction.PollingConfig(
    deep_every_hours=10**4, sweep_every_days=10**4
)


@pytest.fixture
def order_system(tmp_path):
    """Return a document store whose collections are Parquet files of typed, nested documents."""
    order = {
        "date": parse_timestamp(NOON),
        "final_status": "CLOSED",
        "restaurant": {"id": "r1"},
        "user": {"id": "u1"},
    }
    collections = {
        "users": {"_id": "u1", "name": "Жанна", "login": "zh"},
        "restaurants": {"_id": "r1", "name": "Bistro", "menu": [item()]},
        "orders": {"_id": "o1", **order},
    }
    for name, document in collections.items():
        pq.write_table(
            pa.Table.from_pylist(
                [{**document, "update_ts": parse_timestamp(f"{NOON}.25")}]
            ),
            tmp_path / name,
        )
    return DocumentStore("parquet", {"path": f"{tmp_path}/{{collection}}"})


def courier_service(status=200, deliveries=(make_delivery_record("d1"),)):
    """Return a stub transport that serves one courier and the deliveries at or after the request's `from_ts`."""

    def handle_request(request):
        matching_deliveries = [
            record
            for record in deliveries
            if record["delivery_ts"] >= str(request.from_ts)
        ]
        records_by_endpoint = {
            "couriers": [{"_id": "c1", "name": "Rider"}],
            "restaurants": [],
            "deliveries": matching_deliveries,
        }
        return status, json.dumps(
            records_by_endpoint[request.endpoint][request.page_offset :]
        )

    return handle_request


def get_delivery_scan_bounds(warehouse):
    """Return the fetch day and lower timestamp bound of each scan of the deliveries endpoint."""
    first_pages_df = warehouse.read(extraction.RAW_TABLES[API_PAGES]).where(
        "endpoint = 'deliveries' AND page_offset = 0"
    )
    return rows(first_pages_df, "day(fetched_at)", "from_ts")


def test_delivery_polling_resumes_from_last_completed_scan(warehouse, caplog):
    for day, status in [(10, 200), (11, 503), (12, 200), (13, 200)]:
        extraction.poll_courier_service(
            warehouse,
            courier_service(status),
            datetime(2024, 1, day, 12),
            RECENT_ONLY_POLLING,
        )
    assert get_delivery_scan_bounds(warehouse) == [
        (10, parse_timestamp("2024-01-03 00:00")),
        (11, parse_timestamp("2024-01-10 10:00")),
        (12, parse_timestamp("2024-01-10 10:00")),
        (13, parse_timestamp("2024-01-12 10:00")),
    ]
    assert "http_error" in caplog.text


def test_empty_scan_advances_cursor_and_failed_sweep_is_retried(warehouse):
    for day, status in [(1, 503), (10, 200), (19, 200)]:
        extraction.poll_courier_service(
            warehouse,
            courier_service(status, []),
            datetime(2024, 2, day, 12),
            RECENT_ONLY_POLLING,
        )
    assert get_delivery_scan_bounds(warehouse) == [
        (1, parse_timestamp("2024-01-25")),
        (10, parse_timestamp("2024-01-25")),
        (19, parse_timestamp("2024-02-10 10:00")),
    ]


def test_late_rating_correction_updates_ledger_without_landing_duplicates(
    warehouse, order_system
):
    for now, rate in [("2024-01-10 12:15", 5), ("2024-02-08", 5), ("2024-02-15", 3)]:
        service = courier_service(
            deliveries=[
                make_delivery_record("d4999", rate=rate),
                make_delivery_record("unchanged"),
            ]
        )
        extraction.extract(
            warehouse,
            extraction.LiveSources(order_system, courier_service=service),
            parse_timestamp(now),
        )
    landed_rows = rows(
        warehouse.read(extraction.RAW_TABLES[API_DELIVERIES]), "arrival_id", "payload"
    )
    expected_records = [
        make_delivery_record("d4999"),
        make_delivery_record("unchanged"),
        make_delivery_record("d4999", rate=3),
    ]
    assert [json.loads(payload) for _, payload in landed_rows] == expected_records
    run_warehouse(warehouse, extraction.read_raw_landing(warehouse))
    assert rows(
        warehouse.read(tables.COURIER_LEDGER), "rate_avg", "courier_reward_sum"
    ) == [(4, 300)]


@pytest.mark.parametrize(("removed", "reads"), [(1, 1), (8, 2), (20, 2)])
def test_pagination_skips_no_records_when_list_shrinks_between_pages(
    warehouse, removed, reads
):
    def handle_request(request):
        has_shrunk = (request.scan_id, request.page_offset) != (1, 0)
        couriers = [{"_id": f"c{i:02}"} for i in range(removed * has_shrunk, 60)]
        page = couriers[request.page_offset : request.page_offset + request.page_size]
        return 200, json.dumps(page if request.endpoint == "couriers" else [])

    extraction.poll_courier_service(warehouse, handle_request, parse_timestamp(NOON))
    assert rows(warehouse.read(extraction.RAW_TABLES[API_COURIERS]), "key") == [
        (f"c{i:02}",) for i in range(60)
    ]
    assert (
        warehouse.read(extraction.RAW_TABLES[API_PAGES])
        .where("page_offset = 0")
        .count()
        == 2 + reads
    )


def test_example_config_reads_secrets_from_environment(monkeypatch):
    monkeypatch.setenv("ORDER_SYSTEM_URI", "made-up-uri")
    monkeypatch.setenv("LOYALTY_PASSWORD", "made-up-password")
    monkeypatch.setenv("PAYOUTS_PASSWORD", "made-up-password")
    monkeypatch.delenv("COURIER_TOKEN", raising=False)
    with pytest.raises(ValueError, match="COURIER_TOKEN"):
        Config.read(EXAMPLE_CONFIG)
    monkeypatch.setenv("COURIER_TOKEN", "made-up-token")
    config = Config.read(EXAMPLE_CONFIG)
    assert config.polling == extraction.DEFAULT_POLLING_CONFIG
    assert config.tariff == STANDARD_TARIFF
    assert config.sources.loyalty_database.options["password"] == "made-up-password"
    assert config.sources.courier_service.headers == {
        "Authorization": "Bearer made-up-token"
    }
    assert "made-up" not in repr(config)


def test_unknown_config_section_is_rejected(tmp_path):
    (tmp_path / "config.toml").write_text("[tarif]\ncommission = 0.1")
    with pytest.raises(ValueError, match="tarif"):
        Config.read(str(tmp_path / "config.toml"))
