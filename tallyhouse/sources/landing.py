"""The landing zone: one append-only Parquet table of raw records per feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.times import timestamp
from tallyhouse.runtime import configure


@dataclass(frozen=True)
class Feed:
    """A landing table definition: its schema, monotonically increasing cursor columns and JSON payload column."""

    name: str
    schema: str
    position: tuple[str, ...]
    text: str | None = None


_POLL_CURSOR_COLUMNS = ("arrival_id", "fetched_at")
_ARRIVAL_SCHEMA = "arrival_id bigint, fetched_at timestamp_ntz"
_DOCUMENT_SCHEMA = (
    f"{_ARRIVAL_SCHEMA}, object_id string, update_ts timestamp_ntz, payload string"
)
_API_RECORD_SCHEMA = f"{_ARRIVAL_SCHEMA}, payload string"

USER_DOCS = Feed("user_docs", _DOCUMENT_SCHEMA, _POLL_CURSOR_COLUMNS, "payload")
RESTAURANT_DOCS = Feed(
    "restaurant_docs", _DOCUMENT_SCHEMA, _POLL_CURSOR_COLUMNS, "payload"
)
ORDER_DOCS = Feed(
    "order_docs",
    f"{_DOCUMENT_SCHEMA}, shard_key string",
    _POLL_CURSOR_COLUMNS,
    "payload",
)

BONUS_RANKS = Feed(
    "bonus_ranks",
    "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    ("id",),
)
BONUS_USERS = Feed("bonus_users", "id bigint, order_user_id string", ("id",))
BONUS_OUTBOX = Feed(
    "bonus_outbox",
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    ("id",),
    "event_value",
)

API_COURIERS = Feed("api_couriers", _API_RECORD_SCHEMA, _POLL_CURSOR_COLUMNS, "payload")
API_RESTAURANTS = Feed(
    "api_restaurants", _API_RECORD_SCHEMA, _POLL_CURSOR_COLUMNS, "payload"
)
API_DELIVERIES = Feed(
    "api_deliveries", _API_RECORD_SCHEMA, _POLL_CURSOR_COLUMNS, "payload"
)
API_PAGES = Feed(
    "api_pages",
    "response_id bigint, scan_id bigint, fetched_at timestamp_ntz, endpoint string, from_ts timestamp_ntz, "
    "page_offset bigint, http_status int, body string",
    ("response_id", "fetched_at"),
    "body",
)

POLLED_FEEDS = (
    USER_DOCS,
    RESTAURANT_DOCS,
    ORDER_DOCS,
    API_COURIERS,
    API_RESTAURANTS,
    API_DELIVERIES,
    API_PAGES,
)
FEEDS = (*POLLED_FEEDS, BONUS_RANKS, BONUS_USERS, BONUS_OUTBOX)


class Landing:
    """Reader for feeds stored at `<path>/<feed>.parquet`.

    `elsewhere` overrides individual feeds with other sources, such as a JDBC table. `as_of` restricts reads to
    rows that arrived before the start of that day, which lets a backfill replay history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of: date | None = None,
        elsewhere: Mapping[Feed, DataFrame] | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.path = path
        self.as_of = as_of
        self._elsewhere = dict(elsewhere or {})

    def location(self, feed: Feed) -> str:
        """Return the path of a feed's Parquet file or directory."""
        return f"{self.path}/{feed.name}.parquet"

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed with its declared schema, applying the `as_of` cutoff to polled feeds and the outbox."""
        df = self._landed(feed)
        if self.as_of is None:
            return df
        if feed in POLLED_FEEDS:
            return df.where(col("fetched_at") < timestamp(self.as_of))
        return _filter_committed_before(df, self.as_of) if feed == BONUS_OUTBOX else df

    def first_withheld(self, feed: Feed) -> int | None:
        """Return the lowest ID that the `as_of` cutoff excludes from a polled feed, or None if there is none."""
        if self.as_of is None or feed not in POLLED_FEEDS:
            return None
        excluded = self._landed(feed).where(col("fetched_at") >= timestamp(self.as_of))
        return excluded.agg(F.min(feed.position[0])).collect()[0][0]

    def read_stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed's directory as a streaming file source."""
        reader = self.spark.readStream.schema(feed.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.location(feed))

    def _landed(self, feed: Feed) -> DataFrame:
        if feed in self._elsewhere:
            return self._elsewhere[feed]
        return self.spark.read.schema(feed.schema).parquet(self.location(feed))


def _filter_committed_before(outbox: DataFrame, cutoff_date: date) -> DataFrame:
    """Return outbox rows with an ID below that of the first event on or after `cutoff_date`.

    The outbox has no arrival timestamp, but rows with a higher ID cannot have been committed before the cutoff.
    """
    [(cutoff_id,)] = (
        outbox.where(col("event_ts") >= timestamp(cutoff_date))
        .agg(F.min("id"))
        .collect()
    )
    return outbox if cutoff_id is None else outbox.where(col("id") < cutoff_id)
