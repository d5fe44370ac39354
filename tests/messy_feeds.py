"""Random feeds with low-cardinality keys and dirty data. All data is synthetic; the malformed JSON is intentional."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.feeds import (
    FeedBuilder,
    parse_timestamp,
    make_delivery_record,
    item,
    make_payment_line,
)

# The polls cross two month ends, a year end and New York's DST transition (02:00 skips to 03:00).
POLL_TIMES = [
    parse_timestamp("2023-11-29 10:00"),
    parse_timestamp("2023-12-01 00:00"),
    parse_timestamp("2023-12-31 23:45"),
    parse_timestamp("2024-01-16 03:00"),
    parse_timestamp("2024-01-31 23:45"),
    parse_timestamp("2024-02-01 00:00"),
    parse_timestamp("2024-03-10 02:45"),
    parse_timestamp("2024-03-10 03:30"),
    parse_timestamp("2024-03-20 12:00"),
]

USERS = [
    "",
    "u1",
    "u1 ",
    "U1",
    "63",
    "64",
    "ü",
    "😀",
    "～",
    *(f"user{n}" for n in range(12)),
]
RESTAURANTS = ["r1", "r1", "r1", "r2", "r2 ", "", "р"]
COURIERS = ["c1", "c1", "c2", "C2", "c3", ""]
PRODUCTS = [f"p{n}" for n in range(9)] + ["P1", ""]
ORDERS = [f"o{n}" for n in range(70)] + ["o1 ", "O1", ""] + ["o1"] * 15
DELIVERIES = [f"d{n}" for n in range(110)] + ["d1 ", "D1", ""] + ["d1"] * 20
NAMES = ["Café", "café", "Café ", "Café", "", 'Столовая "1"\n']
LOGINS = ["", "login1", "Login1 ", *map(str, range(60))]
ADDRESSES = [
    "",
    " ",
    "Home 1",
    " home 1",
    "LOGIN1",
    "Дом",
    "дом",
    *(f"Flat {n}" for n in range(300)),
]
AMOUNTS = [0, 1, 100, 100, "100", 99.995, "0.005", 2000, 2142.86, 3000.1, "1e3", -0.004]
BAD_VALUES = [
    None,
    "abc",
    "",
    -1,
    4.5,
    "1 234,50",
    "12,5",
    " 4",
    "4\n",
    "+4",
    "2024",
    "2024-02-30 10:00:00",
    10**13,
]
MALFORMED_PAYLOADS = ["", "null", "[]", "plain words", '{"name": "cut']
MALFORMED_PAYLOADS += [
    '{"name": "a"} trailing',
    '{"name": "a"}{"name": "b"}',
    '[{"name": "a"}]',
]


class _MessyFeedGenerator:
    def __init__(self, feeds: FeedBuilder, seed: int) -> None:
        self.feeds = feeds
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.event_id = -3

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self) -> datetime:
        lag_seconds = self.pick([0, 0, 0.25, 0.5, 1, 900, 3600, 3601, 86400 * 40])
        return self.feeds.now - timedelta(seconds=lag_seconds)

    def time_text(self) -> str:
        return (
            "2021-12-31 23:59:59"
            if self.chance(0.02)
            else self.moment().isoformat(" ", "seconds")
        )

    def spoil(self, record: dict, probability: float = 0.12) -> dict:
        if not self.chance(probability):
            return record
        field_name = self.pick(list(record))
        if self.chance(0.3):
            return {key: value for key, value in record.items() if key != field_name}
        return {**record, field_name: self.pick(BAD_VALUES)}

    def element(self, record: dict) -> object:
        return (
            self.pick([None, 7, "text", []])
            if self.chance(0.02)
            else self.spoil(record, 0.05)
        )

    def text(self, record: dict) -> str:
        if self.chance(0.04):
            return self.pick(MALFORMED_PAYLOADS)
        fields = list(self.spoil(record).items())
        self.random.shuffle(fields)
        padding = self.pick(["", "", " \n"])
        return padding + json.dumps(
            dict(fields), ensure_ascii=self.chance(0.5), indent=self.pick([None, 1])
        )

    def document(self, feed: str, key: str, record: dict, **columns) -> None:
        update_ts = (
            self.pick([None, parse_timestamp("2022-01-01")])
            if self.chance(0.05)
            else self.moment()
        )
        record = {"_id": key, "update_ts": self.time_text(), **record}
        for _ in range(self.pick([1, 1, 1, 2])):
            self.feeds.polled(
                feed, self.text(record), object_id=key, update_ts=update_ts, **columns
            )

    def delivery(self, keys: list[str]) -> dict:
        delivered_at = self.moment() + timedelta(minutes=self.pick([0, 30, 50]))
        return make_delivery_record(
            self.pick(keys),
            self.pick(ORDERS),
            self.pick([*COURIERS, "nobody"]),
            delivery_ts=(
                self.time_text()
                if self.chance(0.3)
                else delivered_at.isoformat(self.pick(" T"))
            ),
            address=self.pick(ADDRESSES),
            rate=self.pick([1, 3, 4, "4", 5, 5, 5, 5, 5, 5, 0, 7]),
            sum=self.pick(AMOUNTS),
            tip_sum=self.pick([0, 0, 33.33, "10.10", -40]),
        )

    def payment_line(self) -> object:
        choices = (PRODUCTS, [1, 1, "2", 0], AMOUNTS, [0, 0, 0, 90], [0, 7.5])
        fields = [self.pick(values) for values in choices]
        return self.element(make_payment_line(*fields, price=self.pick(AMOUNTS)))

    def menu_item(self) -> object:
        return self.element(
            item(*map(self.pick, (PRODUCTS, [100, 100, "100.00", 2000, -1], NAMES[:2])))
        )

    def list_entry(self, keys: list[str], names: list[str]) -> dict:
        return {"_id": self.pick(keys), "name": self.pick(names)}

    def event(self) -> None:
        pick = self.pick
        lines = [self.payment_line() for _ in range(pick([0, 1, 1, 1, 2, 4]))] + [
            make_payment_line("unlisted")
        ] * self.chance(0.05)
        record = {
            "user_id": pick([1, 1, 1, "2", 3, 4, 99]),
            "order_id": pick(ORDERS),
            "order_date": self.time_text(),
        }
        for attempt in range(pick([1, 1, 1, 1, 2])):
            self.event_id += pick([1, 1, 1000])
            payload = self.text(
                {**record, "product_payments": lines[::-1] if attempt else lines}
            )
            event_type = (
                pick(["user_rank", "Bonus_Transaction"])
                if self.chance(0.1)
                else "bonus_transaction"
            )
            for event_ts in [self.moment()] * pick([1, 1, 1, 3]):
                self.feeds.add(
                    "bonus_outbox",
                    id=self.event_id,
                    event_ts=event_ts,
                    event_type=event_type,
                    event_value=payload,
                )

    def scan(self, scan_id: int) -> None:
        endpoint = self.pick(["couriers", "restaurants", "deliveries", "deliveries"])
        from_ts = self.pick([None, str(self.feeds.now)])
        keys = [*DELIVERIES, *(f"unseen{n}" for n in range(20))]

        def make_record() -> object:
            return self.element(
                self.delivery(keys)
                if endpoint == "deliveries"
                else self.list_entry(COURIERS, NAMES)
            )

        bodies = [
            [make_record() for _ in range(4)] for _ in range(self.pick([1, 2, 4]))
        ]
        for page_index, body in enumerate([*bodies[1:], [], bodies[0]]):
            for _ in range(self.pick([0, 2]) if self.chance(0.2) else 1):
                response_body = (
                    self.pick([None, "{}", '[{"_id": "cut', "[] more"])
                    if self.chance(0.06)
                    else body
                )
                self.feeds.page(
                    scan_id,
                    page_index * 50,
                    response_body,
                    endpoint,
                    500 if self.chance(0.06) else 200,
                    from_ts,
                )
        self.feeds.page(
            scan_id, self.pick([-50, 25]), bodies[0], endpoint, 200, from_ts
        )

    def poll(self, poll_index: int) -> None:
        pick = self.pick
        self.feeds.now = POLL_TIMES[poll_index]
        for _ in range(8):
            self.document(
                "user_docs", pick(USERS), {"name": pick(NAMES), "login": pick(LOGINS)}
            )
        for _ in range(6):
            menu = [self.menu_item() for _ in range(pick([0, 5, 9]))]
            self.document(
                "restaurant_docs",
                pick(RESTAURANTS),
                {"name": pick(NAMES), "menu": menu},
            )
            self.feeds.polled(
                "api_couriers", self.text(self.list_entry(COURIERS, NAMES[:3]))
            )
            self.feeds.polled(
                "api_restaurants",
                self.text(self.list_entry([*RESTAURANTS[:5], "r9"], NAMES[:2])),
            )
        for _ in range(25):
            parent_refs = {
                "restaurant": {"id": pick([*RESTAURANTS * 2, "nowhere"])},
                "user": self.spoil({"id": pick([*USERS, "nobody"])}, 0.03),
            }
            status = pick(["CLOSED"] * 6 + ["OPEN", "CANCELLED", "closed"])
            order_ts = self.time_text()
            extra = pick([None, True, [1, {"b": 1, "a": 2}]])
            record = {
                "date": order_ts,
                "final_status": status,
                "extra": extra,
                **parent_refs,
            }
            self.document(
                "order_docs",
                pick(ORDERS),
                record,
                shard_key=pick([None, "", "r1", "r2"]),
            )
            self.feeds.polled("api_deliveries", self.text(self.delivery(DELIVERIES)))
            self.event()
        for scan_index in range(4):
            self.scan(poll_index * 4 + scan_index)


def generate_messy_feeds(output_dir: Path, seed: int) -> FeedBuilder:
    """Generate random feeds, writing one landing file per poll."""
    feeds = FeedBuilder(output_dir)
    for rank_id, threshold, percent in [
        (-1, 10**7, 1),
        (0, 1, 1),
        (1, 20000, 2),
        (2, 20000, 3),
        (3, 60000, -1),
    ]:
        feeds.rank(rank_id, threshold, percent)
    feeds.rank(4, 10**8, name="x" * 2049)
    for account_id, user_id in [
        (-1, "u1"),
        (1, "u1"),
        (1, "u1"),
        (2, "u1"),
        (3, "nobody"),
        (4, "63"),
        (5, ""),
    ]:
        feeds.add("bonus_users", id=account_id, order_user_id=user_id)
    generator = _MessyFeedGenerator(feeds, seed)
    for poll_index in range(len(POLL_TIMES)):
        generator.poll(poll_index)
        feeds.write()
    return feeds
