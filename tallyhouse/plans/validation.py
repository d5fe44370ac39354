"""Validation: store every valid record in typed columns, and quarantine the rest with a reject reason.

The raw staging tables hold only the latest parseable version of each key. That is not enough for the detail
layer, where an invalid version must not overwrite a valid one and products are retained after their removal
from a menu. Staging therefore also keeps every valid version, and the detail layer reads only those. Raw and
validated tables share the same ingestion filter: rows that the raw table excludes are rejected here too.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse.functions.times import lookback_start
from tallyhouse.model import envelopes
from tallyhouse.model.envelopes import EnvelopeType
from tallyhouse.operators.merges import find_new_rows, additions, matching, union_all
from tallyhouse.plans.tables import (
    FEED_BY_TABLE,
    STG_API_DELIVERIES,
    VALID_DELIVERIES,
    VALIDATED,
)
from tallyhouse.runtime import is_broadcastable
from tallyhouse.sources import landing as feeds
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Load, Warehouse

# With this run date, the initial load's lookback window begins at the start of the warehouse's history.
FIRST_RUN_DATE = date(2022, 1, 8)

# Set once a stream has written to the table. From then on, rows past the cursor may already have been processed.
_STREAMED = "streamed"
_LOWER_BOUND_CURSOR = "reaches_back_to"

_ENVELOPE_TYPES = {
    **dict.fromkeys(
        (feeds.USER_DOCS, feeds.RESTAURANT_DOCS, feeds.ORDER_DOCS), envelopes.DOCUMENTS
    ),
    feeds.API_COURIERS: envelopes.COURIERS,
    feeds.API_RESTAURANTS: envelopes.LISTED_RESTAURANTS,
}


def get_envelope_type(
    load: Load, run_date: date = FIRST_RUN_DATE
) -> EnvelopeType | None:
    """Return the envelope type that selects which feed rows are staged, or None for a table copied as is.

    The initial load of either delivery table permanently sets the lookback lower bound for both.
    """
    if FEED_BY_TABLE[load.table] != feeds.API_DELIVERIES:
        return _ENVELOPE_TYPES.get(FEED_BY_TABLE[load.table])
    saved_progress = map(
        load.warehouse.progress, (STG_API_DELIVERIES, VALID_DELIVERIES)
    )
    lower_bounds = (
        progress.cursors.get(_LOWER_BOUND_CURSOR) for progress in saved_progress
    )
    load.cursors[_LOWER_BOUND_CURSOR] = next(
        filter(None, lower_bounds), str(lookback_start(run_date))
    )
    return envelopes.build_delivery_envelope_type(load.cursors[_LOWER_BOUND_CURSOR])


def validate_batch(
    warehouse: Warehouse, table: Table, batch: DataFrame, row_count: int
) -> None:
    """Validate and store a batch that may contain out-of-order or replayed rows, such as a streaming micro-batch."""
    with warehouse.load(table) as load:
        load.receive(row_count)
        load.cursors[_STREAMED] = True
        store_validated_records(load, batch, parse_once(load, batch, in_place=True))


def parse_once(load: Load, feed_df: DataFrame, in_place: bool = False) -> DataFrame:
    """Parse feed rows into the target table's fields, deduplicating first if the feed can redeliver records."""
    record_type = VALIDATED[load.table]
    if record_type.arrives_twice:
        feed_df = load.without_copies(
            feed_df.where(record_type.scope), record_type.feed.position[0]
        )
    return record_type.parse(feed_df, in_place)


def store_validated_records(
    load: Load, batch: DataFrame, parsed: DataFrame, run_date: date = FIRST_RUN_DATE
) -> None:
    """Validate `parsed`, the typed records of `batch`, and append each to the validated table or its rejects table."""
    record_type = VALIDATED[load.table]
    envelope_type = get_envelope_type(load, run_date)
    checked = record_type.check_staged(
        parsed, envelope_type.takes() if envelope_type else lit(True)
    )
    if load.cursors.get(_STREAMED) and not load.is_first:
        batch_ids = (
            batch.where(record_type.scope)
            .select(record_type.feed.position[0])
            .toDF(record_type.row_id)
        )
        seen_ids = union_all(
            load.with_keys_of(part, batch_ids).select(record_type.row_id)
            for part in load.table.parts
        )
        checked = _filter_unseen_records(load, checked, batch_ids, seen_ids)
    load.write(additions(checked))


def _filter_unseen_records(
    load: Load, records: DataFrame, batch_ids: DataFrame, seen_ids: DataFrame
) -> DataFrame:
    """Drop records that have already been processed.

    In most batches, either few or all records are replays. Comparing only the ids distinguishes these cases
    and avoids shuffling the full records.
    """
    if not load.is_small and not is_broadcastable(seen_ids):
        flagged_ids = batch_ids.join(
            seen_ids.withColumn("seen", lit(True)), batch_ids.columns, "left"
        )
        [(total_count, seen_count)] = flagged_ids.agg(
            count("*"), count("seen")
        ).collect()
        if seen_count in (0, total_count):
            return records.limit(0) if seen_count else records
        seen_ids = load.shortlist(matching(seen_ids, batch_ids, batch_ids.columns))
    return find_new_rows(seen_ids, records, load.table.key)
