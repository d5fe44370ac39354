"""Cursor-based incremental reads and batch planning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, row_number

from tallyhouse.functions.times import timestamp
from tallyhouse.operators.ordered import number_rows

# Maps each monotonically increasing column to its high-water mark: an id or a timestamp string.
Cursor = Mapping[str, int | str]


def filter_after_cursor(df: DataFrame, cursor: Cursor) -> DataFrame:
    """Return the rows that exceed `cursor` in any of its columns. The predicate is pushed down to the source scan."""
    return df.where(_build_cursor_predicate(cursor)) if cursor else df


def read_incremental_batch(
    df: DataFrame,
    cursor_cols: Sequence[str],
    cursor: Cursor,
    snapshot_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, int, Cursor]:
    """Return all rows after `cursor`, their count, and the updated cursor.

    The batch is bounded by the new cursor, so rows added to a live source in the meantime go into the next batch.
    If given, `snapshot_fn` writes the rows out and reads them back; the count and cursor come from that same pass.
    """
    new_rows = filter_after_cursor(df, cursor)
    aggregates = [
        count("*").alias("rows"),
        *(F.max(name).alias(name) for name in cursor_cols),
    ]
    if snapshot_fn is None:
        [(row_count, *max_values)] = new_rows.agg(*aggregates).collect()
    else:
        observation = Observation()
        new_rows = snapshot_fn(new_rows.observe(observation, *aggregates))
        row_count, *max_values = observation.get.values()
    if row_count == 0:
        return new_rows.limit(0), 0, cursor
    max_values = [
        value if isinstance(value, int) else str(value) for value in max_values
    ]
    next_cursor = {
        name: max(value, cursor.get(name, value))
        for name, value in zip(cursor_cols, max_values, strict=True)
    }
    return new_rows.where(~_build_cursor_predicate(next_cursor)), row_count, next_cursor


def read_batch_by_id(
    df: DataFrame, id_col: str, after_id: int, batch_size: int
) -> DataFrame:
    """Return one row for each of the `batch_size` lowest ids above `after_id`, with a 1-based `batch_position`.

    The upper bound is computed from the id column alone, so the other columns are read only for that range.
    """
    new_rows = filter_after_cursor(df, {id_col: after_id})
    [(last_id,)] = (
        new_rows.select(id_col)
        .distinct()
        .orderBy(id_col)
        .limit(batch_size)
        .agg(F.max(id_col))
        .collect()
    )
    return _take_top_n(
        new_rows.where(col(id_col) <= last_id).dropDuplicates([id_col]),
        [id_col],
        batch_size,
    )


def read_batch_by_time(
    df: DataFrame,
    time_col: str,
    key_col: str,
    cursor: tuple[datetime, str],
    batch_size: int,
) -> DataFrame:
    """Return the `batch_size` oldest rows after a (time, key) cursor, with a 1-based `batch_position`.

    The key breaks ties, so rows with the same timestamp can be split across batches without any being skipped.
    """
    cursor_ts = timestamp(cursor[0])
    is_after_cursor = (col(time_col) > cursor_ts) | (
        (col(time_col) == cursor_ts) & (col(key_col) > cursor[1])
    )
    return _take_top_n(df.where(is_after_cursor), [time_col, key_col], batch_size)


def plan_batches(
    df: DataFrame, id_col: str, after_id: int, batch_size: int, *aggregates: Column
) -> DataFrame:
    """Return one row per batch that a cursor at `after_id` would read from `df`. Ids must be unique.

    Each row has `batch_no`, the start and end cursors (`after_id`, `last_id`), `row_count` and the given `aggregates`.
    """
    numbered = number_rows(
        filter_after_cursor(df, {id_col: after_id}), [id_col], "position"
    )
    batch_no = ceil(col("position") / batch_size)
    batches = numbered.groupBy(batch_no.alias("batch_no")).agg(
        F.max(id_col).alias("last_id"), count("*").alias("row_count"), *aggregates
    )
    batch_ends = numbered.where(col("position") % batch_size == 0)
    start_cursors = batch_ends.select(
        (batch_no + 1).alias("batch_no"), col(id_col).alias("after_id")
    )
    return batches.join(start_cursors, "batch_no", "left").select(
        "batch_no",
        coalesce("after_id", lit(after_id)).alias("after_id"),
        *batches.columns[1:],
    )


def _build_cursor_predicate(cursor: Cursor) -> Column:
    literals = {
        name: value if isinstance(value, int) else timestamp(value)
        for name, value in cursor.items()
    }
    return reduce(or_, (col(name) > literal for name, literal in literals.items()))


def _take_top_n(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows, numbered. Each task keeps only its local top `n`, so only one batch is numbered."""
    position = row_number().over(Window.orderBy(*order_cols)).alias("batch_position")
    return df.orderBy(*order_cols).limit(n).select(position, "*")
