"""Record schemas and validation rules for each feed."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from tallyhouse.functions.json import AMOUNT, FRACTIONAL_TIME, INT, LONG, TEXT, TIME
from tallyhouse.operators.payloads import PayloadField, conform, first_fault
from tallyhouse.sources import landing
from tallyhouse.sources.landing import Feed

# Initial values for time and id cursors, marking the start of the warehouse's history.
INITIAL_CURSOR_TIME = datetime(2022, 1, 1)
INITIAL_CURSOR_ID = -1
ORDER_YEARS = "BETWEEN 2022 AND 2499"
UPDATED_SINCE_START = f"update_ts > TIMESTAMP_NTZ'{INITIAL_CURSOR_TIME}'"

# Rejection reason for an otherwise valid record that precedes the starting point of staging.
BEFORE_FIRST_LOAD = "before_first_load"

# Ordering columns that determine the latest version of a record.
DOCUMENT_VERSION = ("update_ts", "arrival_id")
API_VERSION = ("arrival_id",)

MENU_ITEM = (
    PayloadField("product_id", TEXT, "_id"),
    PayloadField("product_name", TEXT, "name"),
    PayloadField("product_price", AMOUNT, "price"),
)
LINE_NUMBERS = (
    PayloadField("price", AMOUNT),
    PayloadField("quantity", INT),
    PayloadField("product_cost", AMOUNT),
    PayloadField("bonus_payment", AMOUNT),
    PayloadField("bonus_grant", AMOUNT),
)
PAYMENT_LINE = (
    PayloadField("product_id", TEXT),
    PayloadField("product_name", TEXT, kept=False),
    *LINE_NUMBERS,
)


@dataclass(frozen=True)
class RecordType:
    """Schema and validation rules for the records of one feed.

    `scope` filters the feed to rows of this type, and `envelope` lists the columns kept alongside the payload `fields`.
    `row_id` is the envelope column that identifies an ingested row, and `rule` is a predicate valid records must meet.
    """

    feed: Feed
    envelope: tuple[str, ...]
    fields: tuple[PayloadField, ...]
    rule: str = "true"
    scope: str = "true"
    row_id: str = "arrival_id"
    arrives_twice: bool = False

    def pick(self, *field_names: str) -> tuple[PayloadField, ...]:
        """Return the payload fields with the given names."""
        return tuple(field for field in self.fields if field.name in field_names)

    def parse(self, df: DataFrame, in_place: bool = False) -> DataFrame:
        """Filter the feed to rows of this type and parse their payloads into `fields`."""
        return conform(df.where(self.scope), self.feed.text, self.fields, in_place)

    def check(self, df: DataFrame) -> DataFrame:
        """Return all records, typed and deduplicated. Invalid records have a `reason` and keep their `raw_text`."""
        return self._once(self._checked(df))

    def check_staged(self, parsed: DataFrame, is_staged: Column) -> DataFrame:
        """Validate distinct parsed rows as `check` does, adding a `staged` flag. Unstaged rows also get a `reason`."""
        reason = coalesce(
            first_fault(self.fields, self.rule), when(~is_staged, BEFORE_FIRST_LOAD)
        )
        return self._judged(parsed.withColumn("staged", is_staged), reason, "staged")

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the valid records, typed and deduplicated, including older versions."""
        return self._once(
            self._checked(df).where("reason IS NULL").drop("reason", "raw_text")
        )

    def invalid(self, df: DataFrame) -> DataFrame:
        """Return the id, `reason` and `raw_text` of each distinct invalid record."""
        return self._once(
            self._checked(df)
            .where("reason IS NOT NULL")
            .select(self.row_id, "reason", "raw_text")
        )

    def readable(self, df: DataFrame, *field_names: str) -> DataFrame:
        """Return all rows with a parseable payload, valid or not, with their envelope, raw text and named fields."""
        parsed = conform(
            df.where(self.scope), self.feed.text, self.pick(*field_names)
        ).where("readable")
        return parsed.selectExpr(*self.envelope, self.feed.text, *field_names)

    def _checked(self, df: DataFrame) -> DataFrame:
        return self._judged(self.parse(df), first_fault(self.fields, self.rule))

    def _judged(self, parsed: DataFrame, reason: Column, *extra_cols: str) -> DataFrame:
        return parsed.withColumn("reason", reason).selectExpr(
            *self.envelope,
            *(field.name for field in self.fields),
            "reason",
            f"IF(reason IS NULL, NULL, {self.feed.text}) AS raw_text",
            *extra_cols,
        )

    def _once(self, records: DataFrame) -> DataFrame:
        return records.dropDuplicates([self.row_id]) if self.arrives_twice else records


USER = RecordType(
    landing.USER_DOCS,
    envelope=("object_id AS user_id", "update_ts", "arrival_id"),
    fields=(
        PayloadField("user_name", TEXT, "name"),
        PayloadField("user_login", TEXT, "login"),
    ),
    rule=UPDATED_SINCE_START,
)
RESTAURANT = RecordType(
    landing.RESTAURANT_DOCS,
    envelope=("object_id AS restaurant_id", "update_ts", "arrival_id"),
    fields=(
        PayloadField("restaurant_name", TEXT, "name"),
        PayloadField("menu", MENU_ITEM, required=False),
    ),
    rule=UPDATED_SINCE_START,
)
# Same as RESTAURANT without the large menu field, for jobs that do not need it.
RESTAURANT_NAME = replace(RESTAURANT, fields=RESTAURANT.fields[:1])
ORDER = RecordType(
    landing.ORDER_DOCS,
    envelope=("object_id AS order_key", "update_ts", "arrival_id", "fetched_at"),
    fields=(
        PayloadField("order_status", TEXT, "final_status"),
        PayloadField("order_ts", TIME, "date"),
        PayloadField("restaurant_id", TEXT, "restaurant.id"),
        PayloadField("user_id", TEXT, "user.id"),
    ),
    rule=f"{UPDATED_SINCE_START} AND year(order_ts) {ORDER_YEARS}",
)
PAYMENT = RecordType(
    landing.BONUS_OUTBOX,
    envelope=("id AS event_id", "event_ts"),
    fields=(
        PayloadField("account_id", LONG, "user_id"),
        PayloadField("order_key", TEXT, "order_id"),
        PayloadField("order_date", TIME),
        PayloadField("lines", PAYMENT_LINE, "product_payments"),
    ),
    rule=f"forall(lines, _line -> {' AND '.join(f'_line.{field.name} >= 0' for field in LINE_NUMBERS)})",
    scope=f"event_type = 'bonus_transaction' AND id > {INITIAL_CURSOR_ID}",
    row_id="event_id",
    arrives_twice=True,
)
COURIER = RecordType(
    landing.API_COURIERS,
    envelope=("arrival_id", "fetched_at"),
    fields=(
        PayloadField("courier_id", TEXT, "_id"),
        PayloadField("courier_name", TEXT, "name"),
    ),
)
LISTED_RESTAURANT = RecordType(
    landing.API_RESTAURANTS,
    envelope=("arrival_id", "fetched_at"),
    fields=(
        PayloadField("restaurant_id", TEXT, "_id"),
        PayloadField("restaurant_name", TEXT, "name"),
    ),
)
DELIVERY = RecordType(
    landing.API_DELIVERIES,
    envelope=("arrival_id", "fetched_at"),
    fields=(
        PayloadField("delivery_key", TEXT, "delivery_id"),
        PayloadField("order_key", TEXT, "order_id"),
        PayloadField("courier_id", TEXT),
        PayloadField("delivery_ts", FRACTIONAL_TIME),
        PayloadField("address", TEXT),
        PayloadField("rate", INT),
        PayloadField("sum", AMOUNT),
        PayloadField("tip_sum", AMOUNT),
    ),
    rule=f"delivery_ts >= TIMESTAMP_NTZ'{INITIAL_CURSOR_TIME}'",
)
