"""Many-to-one joins that tolerate skew, where one parent key accounts for a large share of the child rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, lit, when

from tallyhouse.functions.columns import case_when

# Higher than any job's partition count, so coalescing to this number merges no partitions.
_ANY_PARTITION_COUNT = 10_000_000


class ParentTable(NamedTuple):
    """A table referenced by a foreign key: its name in reports, its rows, and the join key.

    The `inherited` columns are copied to child rows. If `as_gaps` is set, `rows` holds the missing keys
    (see `gaps`) instead of the table's rows.
    """

    name: str
    rows: DataFrame
    key: str
    inherited: tuple[str, ...] = ()
    as_gaps: bool = False

    @property
    def flag(self) -> str:
        """The name of the flag column that `flag_missing_parents` adds for this parent."""
        return f"lacks_{self.name}"

    def gaps(self, child_df: DataFrame) -> DataFrame:
        """Return the distinct non-null keys in `child_df` that are missing from this table."""
        return (
            child_df.select(self.key)
            .dropna()
            .distinct()
            .join(self.rows.select(self.key), self.key, "left_anti")
        )


# Returns a parent table in the form that is cheapest to check foreign keys against.
ParentFilter = Callable[[ParentTable], ParentTable]


def lookup(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `child_df` to `parent_df`, which must be unique on `key`.

    Spark broadcasts the parent side if it is small enough and otherwise splits skewed keys adaptively. That
    requires both sides to come directly from a shuffle, which is not the case for a side just aggregated by
    the join key. The `coalesce` moves no rows; it only hides that partitioning from the planner.
    """
    return child_df.join(
        parent_df.coalesce(_ANY_PARTITION_COUNT),
        key if isinstance(key, str) else list(key),
        how,
    )


def flag_missing_parents(child_df: DataFrame, *parents: ParentTable) -> DataFrame:
    """Add a `lacks_<name>` column per parent, true if the foreign key has no match. Null keys are not flagged."""
    for parent in parents:
        keys_df = parent.rows.select(parent.key, *parent.inherited).withColumn(
            parent.flag, lit(parent.as_gaps)
        )
        is_missing = coalesce(
            parent.flag, lit(False) if parent.as_gaps else isnotnull(parent.key)
        )
        child_df = lookup(child_df, keys_df, parent.key, "left").withColumn(
            parent.flag, is_missing
        )
    return child_df


def resolve_parents(child_df: DataFrame, *parents: ParentTable) -> DataFrame:
    """Add `reason`, the name of the first missing parent, and `missing_key`, the unmatched foreign key.

    Both are null for a row whose parents all exist. No row is dropped.
    """
    flags = [(col(parent.flag), parent) for parent in parents]
    return flag_missing_parents(child_df, *parents).select(
        *child_df.columns,
        *(name for parent in parents for name in parent.inherited),
        case_when((is_missing, parent.name) for is_missing, parent in flags).alias(
            "reason"
        ),
        case_when(
            (is_missing, col(parent.key).cast("string")) for is_missing, parent in flags
        ).alias("missing_key"),
    )


def resolve_parents_by_group(
    lines_df: DataFrame, group_col: str, *parents: ParentTable
) -> DataFrame:
    """Add `reason`, the first parent missing for any line in the group, so each group loads in full or not at all.

    A group holds the lines of one source record, so its size is bounded by that record.
    """
    group_window = Window.partitionBy(group_col)
    reason = case_when(
        (bool_or(parent.flag).over(group_window), parent.name) for parent in parents
    )
    return flag_missing_parents(lines_df, *parents).select(
        *lines_df.columns, reason.alias("reason")
    )


def with_canonical_id(
    df: DataFrame, content_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the lowest `id_col` among rows with the same `content_col`; null where the content is null.

    Only duplicated content is joined back. `df` is read twice, so it should already be materialized.
    """
    groups_df = df.groupBy(content_col).agg(
        F.min(id_col).alias(output_col), count("*").alias("copies")
    )
    duplicates_df = groups_df.where("copies > 1").drop("copies")
    canonical_id = when(isnotnull(content_col), coalesce(output_col, id_col))
    return lookup(df, duplicates_df, content_col, "left").withColumn(
        output_col, canonical_id
    )
