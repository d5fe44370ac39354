"""Builders for small test landing zones. All names, logins and addresses in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.landing import FEEDS

NOON = "2024-01-10 12:00:00"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,5)": pa.decimal128(19, 5),
}


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO timestamp string, passing None through."""
    return text and datetime.fromisoformat(text)


def make_payment_line(
    product_id: str = "soup",
    quantity: object = 1,
    cost: object = 100,
    paid: object = 0,
    granted: object = 0,
    **overrides,
) -> dict:
    """Build a payment line item."""
    amounts = {
        "price": 100,
        "quantity": quantity,
        "product_cost": cost,
        "bonus_payment": paid,
        "bonus_grant": granted,
    }
    return {"product_id": product_id, "product_name": "dish", **amounts, **overrides}


def item(product_id: str = "soup", price: object = 100, name: str = "dish") -> dict:
    """Build a menu item."""
    return {"_id": product_id, "name": name, "price": price}


def make_delivery_record(
    key: str, order: str = "o1", courier: str = "c1", **overrides
) -> dict:
    """Build a delivery record in the API response format."""
    defaults = {
        "delivery_ts": NOON,
        "address": f"{key} Lane",
        "rate": 5,
        "sum": 1000,
        "tip_sum": 0,
    }
    return {
        "delivery_id": key,
        "order_id": order,
        "courier_id": courier,
        **defaults,
        **overrides,
    }


class FeedBuilder:
    """Buffers source rows in arrival order; each `write` flushes them to new files in the landing zone."""

    def __init__(self, folder: Path, first_id: int = 1) -> None:
        self.folder = folder
        self.now = parse_timestamp(NOON)
        self._ids = count(first_id)
        self._files = count()
        self._rows: dict[str, list[dict]] = {feed.name: [] for feed in FEEDS}

    def wait_until(self, timestamp: str) -> None:
        """Set the arrival time for subsequent rows."""
        self.now = parse_timestamp(timestamp)

    def add(self, feed_name: str, **columns) -> None:
        """Add a raw row to a feed."""
        self._rows[feed_name].append(columns)

    def polled(self, feed_name: str, payload: dict | str, **columns) -> None:
        """Add a row to a polled feed with the next arrival ID."""
        raw_payload = payload if isinstance(payload, str) else json.dumps(payload)
        self.add(
            feed_name,
            arrival_id=next(self._ids),
            fetched_at=self.now,
            payload=raw_payload,
            **columns,
        )

    def user(
        self, key: str = "u1", login: str | None = None, updated: str = NOON
    ) -> None:
        """Add a user document."""
        payload = {"name": "Someone", "login": key if login is None else login}
        self.polled(
            "user_docs", payload, object_id=key, update_ts=parse_timestamp(updated)
        )

    def restaurant(
        self,
        key: str = "r1",
        menu: object = (item(),),
        name: str = "Bistro",
        updated: str = NOON,
    ) -> None:
        """Add a restaurant document."""
        self.polled(
            "restaurant_docs",
            {"name": name, "menu": menu},
            object_id=key,
            update_ts=parse_timestamp(updated),
        )

    def order(
        self,
        key: str = "o1",
        restaurant: str = "r1",
        user: str = "u1",
        status: str = "CLOSED",
        date: str = NOON,
        updated: str = NOON,
    ) -> None:
        """Add an order document."""
        payload = {
            "date": date,
            "final_status": status,
            "restaurant": {"id": restaurant},
            "user": {"id": user},
        }
        self.polled(
            "order_docs",
            payload,
            object_id=key,
            update_ts=parse_timestamp(updated),
            shard_key=restaurant,
        )

    def courier(self, key: str = "c1", name: str = "Rider") -> None:
        """Add a courier record."""
        self.polled("api_couriers", {"_id": key, "name": name})

    def delivery(self, key: str = "d1", **fields) -> None:
        """Add a delivery record."""
        self.polled("api_deliveries", make_delivery_record(key, **fields))

    def payment(
        self,
        order: str = "o1",
        lines: object = (make_payment_line(),),
        account: int = 1,
        event_id: int | None = None,
    ) -> int:
        """Add a payment event and return its ID."""
        event_id = next(self._ids) if event_id is None else event_id
        event_value = json.dumps(
            {
                "user_id": account,
                "order_id": order,
                "order_date": NOON,
                "product_payments": lines,
            }
        )
        self.add(
            "bonus_outbox",
            id=event_id,
            event_ts=self.now,
            event_type="bonus_transaction",
            event_value=event_value,
        )
        return event_id

    def rank(
        self, rank_id: int, threshold: int, percent: int = 1, name: str = "Spoon"
    ) -> None:
        """Add a loyalty rank."""
        bonus_terms = {
            "bonus_percent": Decimal(percent),
            "min_payment_threshold": Decimal(threshold),
        }
        self.add("bonus_ranks", id=rank_id, name=name, **bonus_terms)

    def page(
        self,
        scan_id: int,
        offset: int,
        body: object,
        endpoint: str = "couriers",
        status: int = 200,
        since: str | None = None,
    ) -> None:
        """Add an API response."""
        raw_body = json.dumps(body) if isinstance(body, list) else body
        request = {
            "scan_id": scan_id,
            "endpoint": endpoint,
            "from_ts": parse_timestamp(since),
            "page_offset": offset,
        }
        response = {
            "response_id": next(self._ids),
            "fetched_at": self.now,
            "http_status": status,
            "body": raw_body,
        }
        self.add("api_pages", **request, **response)

    def parents(self) -> None:
        """Add the user, restaurant and courier referenced by the default order and delivery."""
        self.user()
        self.restaurant()
        self.courier()

    def write(self) -> str:
        """Flush the buffered rows to Parquet files and return the landing zone path."""
        part_number = next(self._files)
        for feed in FEEDS:
            rows, self._rows[feed.name] = self._rows[feed.name], []
            if rows or part_number == 0:
                schema = pa.schema(
                    (name, _ARROW_TYPES[dtype])
                    for name, dtype in map(str.split, feed.schema.split(", "))
                )
                feed_dir = self.folder / f"{feed.name}.parquet"
                feed_dir.mkdir(parents=True, exist_ok=True)
                # Write to a temporary file, then rename, so a running stream never reads a partial file.
                temp_path = feed_dir / "_draft"
                pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
                temp_path.rename(feed_dir / f"part-{part_number}.parquet")
        return str(self.folder)
