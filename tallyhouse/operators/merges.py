"""Keyed merges: deduplicate the versions of a key, and compute the changes a batch makes to a stored table.

A change set has the table's columns plus `change`: 1 for a row to add, -1 for a stored row to retract.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.lookups import lookup
from tallyhouse.runtime import estimate_size_bytes

CHANGE_COL = "change"
ADDED = 1
RETRACTED = -1
STORED_COL = "_stored"
DUE_COL = "_due"
OUTDATED_COL = "_outdated"

# A key set below this size cannot overload a task, even if all the keys are identical.
SMALL_KEY_SET_BYTES = 4 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest(
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[ColumnOrName],
    *totals: Column,
) -> DataFrame:
    """Return the row with the highest `version` per key, plus any `totals` aggregated over all of the key's rows.

    Uses an aggregate rather than a window: each task keeps one candidate per key before the shuffle, so a key
    with many versions causes no skew.
    """
    return _select_version_per_key(max_by, rows, key, version, totals)


def earliest(
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[ColumnOrName],
    *totals: Column,
) -> DataFrame:
    """Like `latest`, but return the row with the lowest `version` per key."""
    return _select_version_per_key(min_by, rows, key, version, totals)


def matching(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the stored rows whose key occurs in `batch`.

    If the batch's keys are small enough to broadcast, the table is scanned without a shuffle. Larger key sets
    are deduplicated first, because a semi join can split a skewed key only on the stored side.
    """
    keys = batch.select(*key)
    return lookup(
        stored,
        keys if estimate_size_bytes(keys) < SMALL_KEY_SET_BYTES else keys.distinct(),
        key,
        "left_semi",
    )


def filter_matching_any(stored: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Return the stored rows that match any of `key_dfs`, each of which must be distinct. `stored` is read once."""
    flagged = stored
    keys_by_flag = {f"_in_list_{index}": keys for index, keys in enumerate(key_dfs)}
    for flag_col, keys in keys_by_flag.items():
        flagged = lookup(
            flagged, keys.withColumn(flag_col, lit(True)), keys.columns, "left"
        )
    return flagged.where(coalesce(*keys_by_flag)).select(*stored.columns)


def find_new_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `batch` rows whose key is not stored, for a first-wins insert. `stored` must be unique on `key`."""
    return batch.join(stored.select(*key), list(key), "left_anti")


def additions(rows: DataFrame) -> DataFrame:
    """Convert `rows` to a change set that adds them."""
    return rows.withColumn(CHANGE_COL, lit(ADDED))


def to_retractions(rows: DataFrame) -> DataFrame:
    """Convert stored `rows` to a change set that retracts them."""
    return rows.withColumn(CHANGE_COL, lit(RETRACTED))


def union_with_stored(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union `batch` and `stored` on the batch's columns, keeping a copy of each full stored row in `STORED_COL`.

    The copy lets `diff_against_stored` detect changes after later transformations without rereading the table.
    """
    return union_all(
        [batch, stored.select(*batch.columns, struct("*").alias(STORED_COL))]
    )


def keep_latest_version(
    candidates: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate merge candidates to the latest version per key, preserving the key's stored row in `STORED_COL`."""
    return latest(
        candidates, key, version, first(STORED_COL, ignorenulls=True).alias(STORED_COL)
    )


def select_merge_candidates(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest and stored row of each key that is new or newer in `batch`, or flagged by `DUE_COL`.

    Both sides must be unique on `key`. If they were just grouped by it, no further shuffle is needed.
    """
    source = batch.select(*key, struct("*").alias("_offered"))
    target = stored.select(
        *key, DUE_COL, struct(*stored.drop(DUE_COL).columns).alias(STORED_COL)
    )
    new, old = (
        struct(*(f"{side}.{name}" for name in version))
        for side in ("_offered", STORED_COL)
    )
    is_newer = isnull(STORED_COL) | (isnotnull("_offered") & (new > old))
    latest_row = when(is_newer, col("_offered")).otherwise(
        struct(*(f"{STORED_COL}.{name}" for name in batch.columns))
    )
    candidates = source.join(target, list(key), "full").where(is_newer | col(DUE_COL))
    return candidates.select(latest_row.alias("_row"), STORED_COL).select(
        "_row.*", STORED_COL
    )


def diff_against_stored(
    resolved: DataFrame, derived_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a change set that adds each new or modified row and retracts its stored version, if any.

    `derived_cols` are computed from the other columns. Stored rows are read without them, so they are null
    in retractions.
    """
    row = struct(*resolved.schema[STORED_COL].dataType.names)
    stored = col(STORED_COL)
    change_map = create_map(lit(ADDED), row, lit(RETRACTED), stored)
    changes = resolved.where(~row.eqNullSafe(stored)).select(
        *derived_cols, explode(change_map).alias(CHANGE_COL, "_row")
    )
    derived_if_added = (
        when(col(CHANGE_COL) == ADDED, col(name)).alias(name) for name in derived_cols
    )
    return changes.where("_row IS NOT NULL").select(
        "_row.*", *derived_if_added, CHANGE_COL
    )


def compute_upsert_changes(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the change set that upserts `batch` into `stored`. Both must be unique on `key`.

    A row replaces the stored one only if its `version` is higher, so replays and late-arriving older versions
    never overwrite newer data.
    """
    is_newer = struct(*version) > struct(*(f"{STORED_COL}.{name}" for name in version))
    return diff_against_stored(
        _join_stored(batch, stored, key).where(isnull(STORED_COL) | is_newer)
    )


def find_matched_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in `batch`, with `OUTDATED_COL` true where the batch has a higher version.

    Both sides must be unique on `key`. Only the key and version columns of the batch are read.
    """
    batch_versions = batch.select(*key, struct(*version).alias("_offered"))
    is_outdated = col("_offered") > struct(*version)
    return stored.join(batch_versions, list(key)).select(
        *stored.columns, is_outdated.alias(OUTDATED_COL)
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the change set that turns `old` into `new`, omitting unchanged rows. Each side must be distinct."""
    changes = union_all([additions(new), to_retractions(old)])
    return (
        changes.groupBy(*old.columns)
        .agg(F.sum(CHANGE_COL).cast("int").alias(CHANGE_COL))
        .where(col(CHANGE_COL) != 0)
    )


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like `diff_rows`, for inputs that have the same column types and are unique on `key`.

    If they were just grouped by `key`, no further shuffle is needed.
    """
    row = struct(*old.columns)
    before = old.select(*key, row.alias("old"))
    after = new.select(*key, row.alias("new"))
    changed = before.join(after, list(key), "full").where(
        ~col("old").eqNullSafe(col("new"))
    )
    change_map = create_map(lit(ADDED), col("new"), lit(RETRACTED), col("old"))
    return (
        changed.select(explode(change_map).alias(CHANGE_COL, "_row"))
        .where("_row IS NOT NULL")
        .select("_row.*", CHANGE_COL)
    )


def update_measures(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the merged row for each key in `batch`, updating only `measures` for existing keys.

    An existing key keeps its other columns, including nulls; a new key takes all columns from the batch.
    The `outcome` column is `matched` or `inserted` accordingly.
    """
    is_new = isnull(STORED_COL)
    attribute_cols = {
        name: when(is_new, col(name)).otherwise(col(STORED_COL)[name])
        for name in stored.columns
        if name not in (*key, *measures)
    }
    outcome = when(is_new, "inserted").otherwise("matched").alias("outcome")
    return (
        _join_stored(batch, stored, key)
        .withColumns(attribute_cols)
        .select(*stored.columns, outcome)
    )


def _join_stored(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.join(
        stored.select(*key, struct("*").alias(STORED_COL)), list(key), "left"
    )


def _select_version_per_key(
    agg_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[ColumnOrName],
    totals: Sequence[Column],
) -> DataFrame:
    value_struct = struct(
        *(name for name in rows.columns if name not in (*key, STORED_COL))
    )
    deduplicated = rows.groupBy(*key).agg(
        agg_fn(value_struct, struct(*version)).alias("_row"), *totals
    )
    return deduplicated.select(
        *("_row.*" if name == "_row" else name for name in deduplicated.columns)
    )
