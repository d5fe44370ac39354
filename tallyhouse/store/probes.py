"""Key filters that use predicate pushdown to look up rows in a large table without a full scan.

Unlike a join, a predicate is pushed down to the Parquet reader, which prunes monthly partitions and skips files and
pages using their statistics. Keys are therefore expressed as a few ranges, split at the largest gaps, so a correction
to months-old data gets its own range instead of widening the others. Spark does not push down predicates on
timestamp_ntz columns, so lookups use ids, strings and dates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length, zeroifnull

from tallyhouse.operators.merges import matching

# Maximum number of keys to inline in a predicate.
MOST_LISTED_KEYS = 2_000
MOST_RANGES = 24

# Size limit for broadcasting keys to avoid a shuffle, and the session setting that overrides it.
KEY_BROADCAST_BYTES = 256 * 1024 * 1024
KEY_BROADCAST_SETTING = "spark.tallyhouse.keyBroadcastBytes"
# Per-entry overhead of a broadcast hash table, excluding the key itself.
_HASH_ENTRY_BYTES = 96

# Filters a DataFrame based only on each row's own values.
RowFilter = Callable[[DataFrame], DataFrame]


def build_key_filter(keys_df: DataFrame, num_broadcasts: int = 1) -> RowFilter:
    """Build a filter that keeps the rows of any table that match `keys_df` on all common columns.

    An empty key set skips the scan, and a small one is inlined as a predicate. Larger sets use a broadcast join if
    `num_broadcasts` sets of that size fit within the broadcast limit, and a shuffle join otherwise.
    """
    collected_keys = _collect_smallest_keys(keys_df)
    if len(collected_keys) <= MOST_LISTED_KEYS:
        return lambda rows: rows.where(
            _build_exact_predicate(
                [pair for pair in keys_df.dtypes if pair[0] in rows.columns],
                collected_keys,
            )
        )

    smallest_keys = {
        name: (
            collected_keys
            if len(keys_df.columns) == 1
            else _collect_smallest_keys(keys_df.select(name))
        )
        for name in keys_df.columns
    }
    range_predicates = {
        name: _build_range_predicate(
            name, kind, [value for (value,) in smallest_keys[name]]
        )
        for name, kind in keys_df.dtypes
    }
    [(size_bytes,)] = keys_df.agg(estimate_broadcast_bytes(keys_df)).collect()
    can_broadcast = size_bytes * num_broadcasts <= get_broadcast_limit(
        keys_df.sparkSession
    )

    def filter_by_semi_join(rows: DataFrame) -> DataFrame:
        join_keys = get_common_columns(keys_df, rows)
        pruned_df = rows.where(
            " AND ".join(range_predicates[name] for name in join_keys)
        )
        return (
            pruned_df.join(broadcast(keys_df), join_keys, "left_semi")
            if can_broadcast
            else matching(pruned_df, keys_df, join_keys)
        )

    return filter_by_semi_join


def estimate_broadcast_bytes(keys_df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the memory needed to broadcast `keys_df`."""
    return zeroifnull(
        F.sum(octet_length(concat_ws("", *keys_df.columns)) + _HASH_ENTRY_BYTES)
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's key broadcast limit in bytes."""
    return int(spark.conf.get(KEY_BROADCAST_SETTING, str(KEY_BROADCAST_BYTES)))


def get_common_columns(keys_df: DataFrame, rows: DataFrame) -> list[str]:
    """Return the columns of `keys_df` that are also in `rows`."""
    return [name for name in keys_df.columns if name in rows.columns]


def _collect_smallest_keys(keys_df: DataFrame) -> list[Row]:
    """Collect up to `MOST_LISTED_KEYS + 1` distinct non-null keys in ascending order, cast to strings."""
    smallest_df = (
        keys_df.dropna()
        .distinct()
        .orderBy(*keys_df.columns)
        .limit(MOST_LISTED_KEYS + 1)
    )
    return smallest_df.selectExpr(
        *(f"CAST({name} AS string)" for name in keys_df.columns)
    ).collect()


def _build_exact_predicate(
    columns: Sequence[tuple[str, str]], keys: Sequence[Row]
) -> str:
    if not keys:
        return "false"
    conditions = []
    for name, kind in columns:
        sorted_values = sorted(
            {key[name] for key in keys}, key=int if kind.endswith("int") else None
        )
        conditions += [
            _build_range_predicate(name, kind, sorted_values),
            f"{name} IN ({_to_sql_literals(sorted_values, kind)})",
        ]
    if len(columns) > 1:
        key_columns_sql = ", ".join(f"CAST({name} AS string)" for name, _ in columns)
        composite_keys = dict.fromkeys(
            f"array({_to_sql_literals([key[name] for name, _ in columns])})"
            for key in keys
        )
        conditions.append(f"array({key_columns_sql}) IN ({', '.join(composite_keys)})")
    return " AND ".join(conditions)


def _build_range_predicate(name: str, kind: str, sorted_values: Sequence[str]) -> str:
    """Build a range predicate covering all values. If the list was truncated, the last range has no upper bound.

    Keys mostly increase over time, so the smallest are corrections to old data and most of a batch lies above them.
    """
    width = max(len(value.encode()) for value in sorted_values)
    ordinals = [
        (
            int(v)
            if kind.endswith("int")
            else int.from_bytes(v.encode().ljust(width, b"\0"))
        )
        for v in sorted_values
    ]
    split_indices = sorted(
        range(1, len(ordinals)), key=lambda i: ordinals[i - 1] - ordinals[i]
    )[: MOST_RANGES - 1]
    ranges = [
        f"{name} >= {_to_sql_literals([sorted_values[start]], kind)} AND {name} <= {_to_sql_literals([sorted_values[stop - 1]], kind)}"
        for start, stop in pairwise([0, *sorted(split_indices), len(sorted_values)])
    ]
    if len(sorted_values) > MOST_LISTED_KEYS:
        ranges.append(f"{name} > {_to_sql_literals(sorted_values[-1:], kind)}")
    return f"({' OR '.join(ranges)})"


def _to_sql_literals(values: Sequence[str], kind: str = "string") -> str:
    """Format `values` as SQL literals of type `kind`, hex-encoded so that they never need escaping."""
    return ", ".join(
        f"CAST(CAST(X'{value.encode().hex()}' AS string) AS {kind})" for value in values
    )
