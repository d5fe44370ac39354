"""Order-dependent operations (running totals, lag/lead, row numbers, as-of joins) for groups of any size.

A plain window sorts each group in one task. Here the rows are range-partitioned into slices of roughly equal
size instead, regardless of group skew. Windows run within a slice, and one summary per slice carries a
group's state into the next. Only one group can span each slice boundary, so there are fewer carry-over
rows than slices, which makes them safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.operators.merges import union_all
from tallyhouse.runtime import checkpoint

AggregateName = Literal["sum", "min", "max"]
CombineFn = Callable[[Column, Column], Column]

# Each aggregate function, paired with the function that combines two of its partial results.
_AGGREGATES: dict[AggregateName, tuple[Callable[[ColumnOrName], Column], CombineFn]] = {
    "sum": (F.sum, lambda local, carried: coalesce(local + carried, local, carried)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}

# The number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `key` and sorted by `order`, which must be unique within a group.

    `straddling` holds a copy of the rows of groups that reach a slice boundary. Only those rows are needed
    to compute the carry-over values.
    """

    sliced: DataFrame
    straddling: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition `df` into slices. Boundaries are sampled, so a checkpoint keeps them stable on retry."""
        checkpointed = checkpoint(
            df.repartitionByRange(*key, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
        # Hash partitioning could send several slices of one large group back to the same task.
        sliced = straddling = checkpointed.repartitionById(
            max(checkpointed.rdd.getNumPartitions(), 1), "_slice"
        )
        if key:
            group_key = struct(*key)
            boundary_keys = (
                checkpointed.groupBy("_slice")
                .agg(F.max(group_key).alias("_last"))
                .drop("_slice")
            )
            straddling = sliced.join(
                broadcast(boundary_keys), group_key == col("_last"), "left_semi"
            )
        return cls(sliced, straddling, tuple(key), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows by `condition`; later steps see only the remaining rows."""
        return replace(
            self,
            sliced=self.sliced.where(condition),
            straddling=self.straddling.where(condition),
        )

    def running(
        self, output_col: str, agg_name: AggregateName, value: ColumnOrName
    ) -> OrderedGroups:
        """Add the running sum, min or max of `value` within the group, including the current row."""
        return self._fold(output_col, agg_name, value, through=Window.currentRow)

    def before(
        self, output_col: str, agg_name: AggregateName, value: ColumnOrName
    ) -> OrderedGroups:
        """Like `running`, but excluding the current row; null for a group's first row."""
        return self._fold(output_col, agg_name, value, through=-1)

    def previous(self, output_col: str, value: ColumnOrName) -> OrderedGroups:
        """Add `value` from the group's previous row (lag)."""
        return self._neighbour(output_col, value, lag, max_by)

    def following(self, output_col: str, value: ColumnOrName) -> OrderedGroups:
        """Add `value` from the group's next row (lead)."""
        return self._neighbour(output_col, value, lead, min_by)

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.key).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy("_slice")

    def _fold(
        self,
        output_col: str,
        agg_name: AggregateName,
        value: ColumnOrName,
        through: int,
    ) -> OrderedGroups:
        agg_fn, combine_fn = _AGGREGATES[agg_name]
        local = agg_fn(value).over(
            self._within_slice.rowsBetween(Window.unboundedPreceding, through)
        )
        carried = agg_fn(agg_fn(value)).over(
            self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._add(output_col, local, carried, combine_fn)

    def _neighbour(
        self,
        output_col: str,
        value: ColumnOrName,
        offset_fn: Callable,
        agg_fn: Callable,
    ) -> OrderedGroups:
        # Wrap the value in a struct to distinguish a null in the adjacent row from having no adjacent row.
        wrapped = struct(as_column(value).alias("value"))
        local = offset_fn(wrapped).over(self._within_slice)
        carried = offset_fn(agg_fn(wrapped, struct(*self.order))).over(
            self._across_slices
        )
        return self._add(
            output_col,
            local,
            carried,
            lambda *candidates: coalesce(*candidates)["value"],
        )

    def _add(
        self, output_col: str, local: Column, carried: Column, combine_fn: CombineFn
    ) -> OrderedGroups:
        """Combine `local`, a window over a slice's rows, with `carried`, a window over the group's other slices."""
        join_key = struct("_slice", *self.key)
        summaries = self.straddling.groupBy("_slice", *self.key).agg(
            carried.alias("_carried")
        )
        carry_over = broadcast(
            summaries.where("_carried IS NOT NULL").select(
                join_key.alias("_part"), "_carried"
            )
        )
        join_condition = join_key == col("_part")
        combined = combine_fn(col("_local"), col("_carried"))

        def add_column(df: DataFrame) -> DataFrame:
            joined = df.withColumn("_local", local).join(
                carry_over, join_condition, "left"
            )
            return joined.withColumn(output_col, combined).drop(
                "_local", "_part", "_carried"
            )

        return replace(
            self, sliced=add_column(self.sliced), straddling=add_column(self.straddling)
        )


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add `output_col` with consecutive row numbers from `start` in the given order, without a single-task sort."""
    position_cols = {
        "_slice": spark_partition_id(),
        "_local": monotonically_increasing_id() % (1 << _ROW_BITS),
    }
    indexed = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )
    preceding_count = F.sum("count").over(Window.orderBy("_slice")) - col("count")
    offsets = (
        indexed.groupBy("_slice")
        .count()
        .select("_slice", preceding_count.alias("_offset"))
    )
    row_number = col("_offset") + col("_local") + start
    return indexed.join(broadcast(offsets), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    at: str,
    since: str,
    probe_id: Sequence[str],
) -> DataFrame:
    """Join each probe row to the latest version of its key whose `since` is at or before the probe's `at`.

    The version columns are null if there is no match. `versions` must be unique on `key` and `since`.
    `probe_id` breaks ties, so even probes with the same timestamp can be distributed across tasks. Both
    sides are unioned into one sorted sequence, which avoids a pairwise join of probes and versions.
    """
    value_cols = [column for column in versions.columns if column not in (*key, since)]
    tagged_probes = probes.withColumns({"_at": col(at), "_is_probe": lit(True)})
    tagged_versions = versions.where(isnotnull(since)).select(
        *key,
        col(since).alias("_at"),
        lit(False).alias("_is_probe"),
        struct(since, *value_cols).alias("_version"),
    )
    ordered = OrderedGroups.of(
        union_all([tagged_probes, tagged_versions]),
        key,
        ["_at", "_is_probe", *probe_id],
    )
    matched = ordered.running("_match", "max", "_version").where("_is_probe").rows
    return matched.select(
        *probes.columns, *(f"_match.{column}" for column in value_cols)
    )
