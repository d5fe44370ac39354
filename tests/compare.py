"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.landing import FEEDS

# Disable partition coalescing and automatic broadcast joins, so even tiny inputs shuffle across multiple tasks.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def collect_as_strings(df: DataFrame, *columns: str) -> list[str]:
    """Like `rows`, with each row's values joined by spaces."""
    return [" ".join(map(str, row)) for row in rows(df, *columns)]


def run_duckdb_query(source_dir: str | Path, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the feeds in `source_dir`."""
    connection = duckdb.connect()
    for feed in FEEDS:
        path = Path(source_dir, f"{feed.name}.parquet")
        connection.execute(
            f"CREATE VIEW {feed.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(query)


def assert_matches_sql(df: DataFrame, source_dir: str | Path, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result, ignoring row order."""
    assert_rows_match_sql(df.columns, rows(df), source_dir, query)


def assert_rows_match_sql(
    columns: list[str], actual_rows: list[tuple], source_dir: str | Path, query: str
) -> None:
    """Like `assert_matches_sql`, for rows that have already been collected."""
    expected = run_duckdb_query(source_dir, query)
    assert columns == list(expected.columns)
    actual_counts = Counter(actual_rows)
    expected_counts = Counter(expected.fetchall())
    assert (
        list(actual_counts - expected_counts),
        list(expected_counts - actual_counts),
    ) == ([], [])


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
