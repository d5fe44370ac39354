"""Read feeds in a single streaming query and process each micro-batch with the batch loaders.

There is no watermark, because payments must be counted however late they arrive. State is therefore kept in the
warehouse tables rather than the executors' state stores, where it would grow unbounded. Spark's checkpoint tracks
processed files; if a batch is replayed after a failure, the keyed merges make the replay idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import case_when
from tallyhouse.operators.merges import union_all
from tallyhouse.plans.tables import VALIDATED
from tallyhouse.plans.validation import validate_batch
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.landing import Feed, Landing
from tallyhouse.store.files import COMPRESSION, temporary_folder
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings: `every` is a processing-time interval (such as "15 minutes"); the default is `availableNow`.

    `files_per_batch` limits the files read per feed in one micro-batch; the rest are read in later batches.
    """

    every: str | None = None
    files_per_batch: int | None = None


CATCH_UP_TRIGGER = Pace()


class FeedBatch(NamedTuple):
    """The rows of a micro-batch that belong to one feed."""

    rows: DataFrame
    row_count: int


def start_feed_stream(
    name: str,
    warehouse: Warehouse,
    landing_zone: Landing,
    feeds: Sequence[Feed],
    batch_handler: Callable[[Mapping[Feed, FeedBatch]], None],
    trigger_config: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Start or resume the stream `name`, calling `batch_handler` with the non-empty feeds of each micro-batch.

    All feeds share one query, so the warehouse has a single writer regardless of arrival order. The DataFrames
    passed to `batch_handler` are valid only until it returns.
    """

    def process_batch(rows: DataFrame, _batch_id: int) -> None:
        with _split_by_feed(rows, feeds) as batches:
            if batches:
                batch_handler(batches)

    combined_df = union_all(
        landing_zone.read_stream(feed, trigger_config.files_per_batch).select(
            struct("*").alias(feed.name)
        )
        for feed in feeds
    )
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = combined_df.writeStream.foreachBatch(process_batch).trigger(
        **trigger_options
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/streams/{name}")


def start_validated_stream(
    name: str,
    warehouse: Warehouse,
    landing_zone: Landing,
    tables: Sequence[Table],
    refresh: Callable[[], None],
    trigger_config: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Validate and load each micro-batch into `tables`, quarantine invalid rows once, then call `refresh`."""
    table_by_feed = {VALIDATED[table].feed: table for table in tables}

    def validate_and_refresh(batches: Mapping[Feed, FeedBatch]) -> None:
        jobs = (
            partial(validate_batch, warehouse, table_by_feed[feed], *batch)
            for feed, batch in batches.items()
        )
        run_concurrently(warehouse.spark, *jobs)
        refresh()

    return start_feed_stream(
        name,
        warehouse,
        landing_zone,
        list(table_by_feed),
        validate_and_refresh,
        trigger_config,
    )


@contextmanager
def _split_by_feed(
    rows: DataFrame, feeds: Sequence[Feed]
) -> Iterator[dict[Feed, FeedBatch]]:
    """Split a micro-batch by feed, omitting feeds with no rows.

    Predicate pushdown and column pruning do not apply to a micro-batch's source files, so each action on one feed
    would scan all feeds. Multiple feeds are instead read once and written to a temporary copy partitioned by feed.
    """
    if len(feeds) == 1:
        [feed], row_count = feeds, rows.count()
        yield (
            {feed: FeedBatch(rows.select(f"{feed.name}.*"), row_count)}
            if row_count
            else {}
        )
        return
    observation = Observation()
    labelled_df = rows.withColumn(
        "feed", case_when((isnotnull(feed.name), feed.name) for feed in feeds)
    )
    with temporary_folder(rows.sparkSession) as temp_dir:
        observed_df = labelled_df.observe(
            observation, *(count(feed.name).alias(feed.name) for feed in feeds)
        )
        observed_df.write.parquet(temp_dir, partitionBy="feed", compression=COMPRESSION)
        staged_df = rows.sparkSession.read.schema(labelled_df.schema).parquet(temp_dir)
        row_counts = observation.get
        yield {
            feed: FeedBatch(
                staged_df.where(col("feed") == feed.name).select(f"{feed.name}.*"),
                row_counts[feed.name],
            )
            for feed in feeds
            if row_counts[feed.name]
        }
