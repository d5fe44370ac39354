"""Merge-on-read tables and the incremental loads that update them.

Parquet cannot be updated in place, and rewriting a table for every batch does not scale. Each load therefore
writes only its added and retracted rows, to a new folder:

    <root>/dds/dm_orders/_load=000000002-<attempt>/_part=dm_orders.added/
                                                   _part=dm_orders.retracted/
                                                   _part=dm_orders_pending.retracted/
                         _progress/000000002.json

The commit log entry is written last. It records the workflow's cursors and active folders, so data and state
are committed atomically: a partial load is never visible to readers and can simply be rerun.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, count, expr, lit, when

from tallyhouse.operators import merges
from tallyhouse.operators.cursors import (
    Cursor,
    filter_after_cursor,
    read_incremental_batch,
)
from tallyhouse.operators.lookups import ParentTable, ParentFilter
from tallyhouse.operators.merges import ADDED, CHANGE_COL, OUTDATED_COL, RETRACTED
from tallyhouse.runtime import configure, is_broadcastable, new_scratch_path
from tallyhouse.sources.landing import POLLED_FEEDS, Feed, Landing
from tallyhouse.store.files import (
    COMPRESSION,
    CommitLog,
    list_directory,
    temporary_copy,
)
from tallyhouse.store.probes import (
    RowFilter,
    estimate_broadcast_bytes,
    get_broadcast_limit,
    build_key_filter,
    get_common_columns,
)
from tallyhouse.store.table import Folders, WorkflowState, Table

log = logging.getLogger(__name__)

# Recent loads are compacted once a table spans more than this many loads.
MOST_LOADS = 48
# A load is small if the tables it uses hold more than this many times its input rows.
SMALL_LOAD_RATIO = 10
# Limits on input rows and stored rows for running a small load in a single task, which avoids shuffles.
SINGLE_TASK_MAX_ROWS = 10_000
SINGLE_TASK_MAX_PROBE_ROWS = 1_000_000
# A Parquet page is the smallest unit a reader can skip, so its size sets the cost of a point lookup in a file.
PAGE_ROWS = 512
# A large load holds up to this many key sets at once, all sharing the broadcast limit.
MAX_KEY_LISTS = 4

# Field of a feed's cursor holding the id up to which every row has been read.
_READ_THROUGH = "read_through"
# Joins two single-partition inputs in place; a broadcast would need a separate job.
_SHUFFLE_HASH_HINT = "shuffle_hash"
# Flags rows whose key may be duplicated.
_MAYBE_DUPLICATE_COLUMN = "_may_repeat"


@dataclass(frozen=True)
class _SingleTaskFilter:
    """A row filter that coalesces its small result to a single partition."""

    keep: RowFilter

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.keep(rows).coalesce(1)


class Warehouse:
    """Manages the tables under `root`, by default a new folder in the shared scratch area. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure(spark)
        self.root = root or new_scratch_path(spark, "warehouse")
        self._journals: dict[str, CommitLog] = {}

    def progress(self, table: Table) -> WorkflowState:
        """Return the latest committed state of the workflow that writes `table`."""
        return WorkflowState(**(self._journal(table).latest() or {}))

    def history(self, table: Table, after: int = 0) -> list[WorkflowState]:
        """Return the workflow's state for each load after load number `after`, oldest first."""
        latest_state = self.progress(table)
        earlier_states = [
            WorkflowState(**self._journal(table).entry(load_number))
            for load_number in range(after + 1, latest_state.load)
        ]
        return [*earlier_states, latest_state] if latest_state.load > after else []

    def save_progress(self, table: Table, state: WorkflowState) -> None:
        """Commit a load by appending its state to the commit log."""
        self._journal(table).append(state.load, asdict(state))
        log.info("%s: load %d saved, %s", table.workflow, state.load, state.counts)

    def read(self, table: Table, only: RowFilter | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally filtered by `only`. Later loads don't affect the result."""
        return self._surviving(table, self.progress(table).folders, only)

    def read_all(self, table: Table, only: RowFilter | None = None) -> DataFrame:
        """Like `read`, but include the side table. Only side table rows have a non-null `reason`."""
        folders = self.progress(table).folders
        return merges.union_all(
            self._surviving(part, folders, only) for part in table.parts
        )

    def read_by_key(self, table: Table, exclude_cols: Iterable[str] = ()) -> DataFrame:
        """Like `read_all`, but drop `exclude_cols`. Keys must be unique across the table and its side table.

        A single shuffle both applies the retractions and partitions the rows by key, ready for a merge.
        """
        folders = self.progress(table).folders
        added_df, retracted_df = (
            merges.union_all(
                self._scan(part, part.pick_folders(folders, change_type))
                for part in table.parts
            )
            for change_type in ("added", "retracted")
        )
        projected_df = added_df.drop("_part", *exclude_cols)
        tombstones_df = retracted_df.select(*table.key, "_load")
        changes_df = merges.union_all(
            [merges.additions(projected_df), merges.to_retractions(tombstones_df)]
        )
        return (
            merges.latest(changes_df, table.key, ["_load", CHANGE_COL])
            .where(col(CHANGE_COL) == ADDED)
            .drop("_load", CHANGE_COL)
        )

    def written_since(self, table: Table, load_number: int) -> Folders:
        """Return the folders with the workflow's changes after `load_number`, or all active folders if it is 0."""
        if load_number == 0:
            return self.progress(table).folders
        return {
            folder: row_count
            for state in self.history(table, load_number)
            for folder, row_count in state.written.items()
        }

    def changes(self, table: Table, folders: Folders) -> DataFrame:
        """Read the table's additions (`change` = 1) and retractions (-1) from `folders`."""
        df = self._scan(table, table.pick_folders(folders, "added", "retracted"))
        change = when(col("_part").endswith(".added"), ADDED).otherwise(RETRACTED)
        return df.withColumn(CHANGE_COL, change).drop("_load", "_part")

    def added(self, table: Table, folders: Folders) -> DataFrame:
        """Read the table's added rows from `folders`."""
        return self._scan(table, table.pick_folders(folders, "added")).drop(
            "_load", "_part"
        )

    @contextmanager
    def load(self, table: Table) -> Iterator[Load]:
        """Start a load and commit it on successful exit if it wrote data or advanced a cursor."""
        load = Load(self, table)
        with load.cleanup:
            yield load
        if load.written or load.cursors != load.before.cursors:
            state = load.progress()
            self.save_progress(table, state)
            if len(state.folders_by_load) > MOST_LOADS:
                self.compact(table, keep=state.bulk(MOST_LOADS // 2))

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows`, writing only the differences, and read it back."""
        with self.load(table) as load:
            load.replace_all(rows)
        return self.read_all(table)

    def compact(self, table: Table, keep: Folders | None = None) -> None:
        """Compact a workflow's loads into one, excluding the oldest folders listed in `keep`.

        Each new file covers a narrow key range, so lookups can skip the others. The data is unchanged, so
        downstream workflows have nothing to reprocess.
        """
        load, keep = Load(self, table), keep or {}
        folders = {
            folder: row_count
            for folder, row_count in load.before.folders.items()
            if folder not in keep
        }
        if not folders:
            return
        change_dfs = [
            merges.additions(self._surviving(part, folders)) for part in table.parts
        ]
        if keep:
            # Only a key's earliest retraction can apply to a row in the retained folders.
            for part in table.parts:
                retracted_df = self._scan(part, part.pick_folders(folders, "retracted"))
                change_dfs.append(
                    merges.to_retractions(
                        merges.earliest(retracted_df, part.key, ["_load"])
                    )
                )
        range_cols = dict.fromkeys(
            [*table.layout, *(column for part in table.parts for column in part.key)]
        )
        load.write(merges.union_all(change_dfs).repartitionByRange(*range_cols))
        self.save_progress(
            table, WorkflowState(load.number, load.cursors, folders=keep | load.written)
        )

    def unused_folders(
        self, table: Table, consumers: Iterable[WorkflowState]
    ) -> list[str]:
        """List the folders of failed and compacted loads that all `consumers` have read past. They can be deleted."""
        state = self.progress(table)
        base_path = f"{self.root}/{table.workflow}"
        if state.load == 0:
            return []
        min_consumed_load = min(
            (
                consumer.cursors.get(table.workflow, state.load)
                for consumer in consumers
            ),
            default=0,
        )
        active_folders = {folder.partition("/")[0] for folder in state.folders}
        load_folders = (
            name
            for name in list_directory(self.spark, base_path)
            if name.startswith("_load=")
        )
        return [
            f"{base_path}/{name}"
            for name in load_folders
            if name not in active_folders and name < _load_prefix(min_consumed_load + 1)
        ]

    def _journal(self, table: Table) -> CommitLog:
        if table.workflow not in self._journals:
            self._journals[table.workflow] = CommitLog(
                self.spark, f"{self.root}/{table.workflow}"
            )
        return self._journals[table.workflow]

    def _surviving(
        self, table: Table, folders: Folders, only: RowFilter | None = None
    ) -> DataFrame:
        """Return the rows added in `folders` and not retracted by a later load in `folders`.

        A retraction is a copy of the original row, so `only` can filter both sides before the join.
        """

        def scan_changes(change_type: str) -> DataFrame:
            df = self._scan(table, table.pick_folders(folders, change_type))
            return only(df) if only else df

        added_df = scan_changes("added")
        if table.pick_folders(folders, "retracted"):
            retracted_df, (first_key, *other_keys) = (
                scan_changes("retracted"),
                table.key,
            )
            key_conditions = [
                added_df[first_key] == retracted_df[first_key],
                *(added_df[name].eqNullSafe(retracted_df[name]) for name in other_keys),
            ]
            join_conditions = [
                *key_conditions,
                added_df["_load"] < retracted_df["_load"],
            ]
            if isinstance(only, _SingleTaskFilter):
                # Use a left join because the optimizer would push an anti join below the coalesce.
                joined_df = added_df.join(
                    retracted_df.hint(_SHUFFLE_HASH_HINT), join_conditions, "left"
                )
                added_df = joined_df.where(retracted_df["_load"].isNull()).select(
                    added_df["*"]
                )
            else:
                added_df = added_df.join(retracted_df, join_conditions, "left_anti")
        return added_df.drop("_load", "_part")

    def _scan(self, table: Table, folders: Folders) -> DataFrame:
        schema = f"{table.schema}, _load string, _part string"
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        base_path = f"{self.root}/{table.workflow}"
        df = self.spark.read.load(
            [f"{base_path}/{folder}" for folder in folders],
            "parquet",
            schema,
            basePath=base_path,
        )
        return (
            df.selectExpr(*table.columns, "_load", "_part")
            if table.partitioned_by
            else df
        )


class Load:
    """A single workflow run that reads new input, looks up the affected rows and writes once.

    Read all inputs first, because their size determines the lookup strategy. A backfill joins full tables,
    while a small load reads only the partitions, files and pages that may contain its keys.
    """

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self.warehouse = warehouse
        self.table = table
        self.before = warehouse.progress(table)
        self.number = self.before.load + 1
        self.cursors = dict(self.before.cursors)
        self.counts: dict[str, int] = {}
        self.written: Folders = {}
        self.cleanup = ExitStack()
        self._new_rows: dict[str, int] = {}
        self._stored_rows = {table.workflow: sum(self.before.folders.values())}
        self._routes = (
            {table: "reason IS NULL", table.aside: "reason IS NOT NULL"}
            if table.aside
            else {table: "true"}
        )

    @property
    def is_first(self) -> bool:
        """Whether the workflow's tables are still empty, so that there is nothing to merge with."""
        return not self.before.folders

    @property
    def has_input(self) -> bool:
        """Whether any input read so far has new rows."""
        return any(self._new_rows.values())

    @property
    def is_small(self) -> bool:
        """Whether the input is small relative to the stored data (see `SMALL_LOAD_RATIO`)."""
        return not self.is_first and sum(
            self._new_rows.values()
        ) * SMALL_LOAD_RATIO < sum(self._stored_rows.values())

    @property
    def in_one_task(self) -> bool:
        """Whether the load and its tables are so small that using multiple tasks would only add shuffles."""
        tables_are_small = max(self._stored_rows.values()) <= SINGLE_TASK_MAX_PROBE_ROWS
        return (
            self.is_small
            and tables_are_small
            and sum(self._new_rows.values()) <= SINGLE_TASK_MAX_ROWS
        )

    def progress(self) -> WorkflowState:
        """Return the workflow state to commit for this load."""
        return WorkflowState(
            self.number,
            self.cursors,
            self.counts,
            self.before.folders | self.written,
            self.written,
        )

    def take(
        self,
        landing: Landing,
        feed: Feed,
        initial_cursor: Cursor | None = None,
        copy_as: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the feed incrementally from the workflow's cursor, or from `initial_cursor` if there is none yet.

        Ids increase in arrival order, so a lower bound on the id lets the scan skip all older files. Only a replay can
        defer rows with lower ids, in which case the bound stays below them.

        If `copy_as` is given (it may add columns), its result is materialized and the new cursor is computed in the
        same pass. A replay of a polled feed computes the cursor first, to avoid reading deferred payloads.
        """
        cursor = dict(self.cursors.get(feed.name, initial_cursor or {}))
        id_column = feed.position[0]
        unread_df = filter_after_cursor(
            landing.read(feed),
            {id_column: cursor.pop(_READ_THROUGH)} if _READ_THROUGH in cursor else {},
        )
        if copy_as and not (landing.as_of and feed in POLLED_FEEDS):
            batch_df, row_count, new_cursor = read_incremental_batch(
                copy_as(unread_df), feed.position, cursor, self.materialize
            )
        else:
            batch_df, row_count, new_cursor = read_incremental_batch(
                unread_df, feed.position, cursor
            )
            batch_df = (
                self.materialize(copy_as(batch_df))
                if copy_as and row_count
                else batch_df
            )
        self.counts["rows_read"] = self._new_rows[feed.name] = row_count
        if row_count:
            first_deferred_id = landing.first_withheld(feed)
            read_through_id = (
                new_cursor[id_column]
                if first_deferred_id is None
                else min(new_cursor[id_column], first_deferred_id - 1)
            )
            self.cursors[feed.name] = {**new_cursor, _READ_THROUGH: read_through_id}
        return batch_df

    def take_same(self, other: Load, feed: Feed) -> None:
        """Copy the input row count and new cursor from another load that read `feed` from the same starting cursor."""
        self.receive(other.counts["rows_read"])
        self.cursors[feed.name] = other.cursors[feed.name]

    def receive(self, row_count: int) -> None:
        """Record the size of input not tracked by this workflow's cursors, such as a streaming micro-batch."""
        self.counts["rows_read"] = self._new_rows["received"] = row_count

    def changes(self, source: Table) -> DataFrame:
        """Return the changes to an upstream table since this workflow last read it."""
        return self._follow(source, self.warehouse.changes)

    def arrivals(self, source: Table) -> DataFrame:
        """Return the rows added to an upstream table since this workflow last read it."""
        return self._follow(source, self.warehouse.added)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in temporary files that are deleted when the load ends."""
        observation = Observation()
        materialized_df = self.cleanup.enter_context(
            temporary_copy(rows.observe(observation, count("*").alias("rows")))
        )
        return self._sized(materialized_df, observation.get["rows"])

    def pin(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if the load is small, since small loads reread it to collect its keys."""
        return self.materialize(rows) if self.is_small else rows

    def shortlist(self, keys_df: DataFrame) -> DataFrame:
        """Prepare a typically small key set for a large load's join: measure it and broadcast it if it fits.

        Otherwise Spark only discovers that it is small after shuffling the other side.
        """
        if self.is_small or is_broadcastable(keys_df):
            return keys_df
        materialized_df, can_broadcast = self._measure(keys_df)
        return broadcast(materialized_df) if can_broadcast else materialized_df

    def repeats(
        self, keys_df: DataFrame, *existing_key_dfs: DataFrame
    ) -> DataFrame | None:
        """Return the keys in `keys_df` that are duplicated or already exist, broadcast so only their rows are shuffled.

        Returns None if there are too many to broadcast or the load is too small to benefit.
        """
        if self.is_small or is_broadcastable(keys_df):
            return None
        all_keys_df = merges.union_all(
            [keys_df.withColumn("is_new", lit(True)), *existing_key_dfs]
        )
        flagged_df = all_keys_df.groupBy(*keys_df.columns).agg(
            (bool_or("is_new") & (count("*") > 1)).alias("repeats")
        )
        duplicate_keys_df, can_broadcast = self._measure(
            flagged_df.where("repeats").drop("repeats")
        )
        return broadcast(duplicate_keys_df) if can_broadcast else None

    def mark_copies(self, rows: DataFrame, key: str, shared: bool = False) -> DataFrame:
        """Flag the rows whose `key` may be duplicated, for use by `without_copies`.

        Set `shared` if several loads use the result, so that the flagged rows are materialized once, up front.
        """
        duplicate_keys_df = self.repeats(rows.select(key))
        if duplicate_keys_df is None:
            return rows.withColumn(_MAYBE_DUPLICATE_COLUMN, lit(True))
        unique_df = merges.find_new_rows(duplicate_keys_df, rows, [key])
        duplicates_df = merges.matching(rows, duplicate_keys_df, [key])
        duplicates_df = self.materialize(duplicates_df) if shared else duplicates_df
        return unique_df.withColumn(_MAYBE_DUPLICATE_COLUMN, lit(False)).unionByName(
            duplicates_df.withColumn(_MAYBE_DUPLICATE_COLUMN, lit(True))
        )

    def without_copies(self, rows: DataFrame, key: str) -> DataFrame:
        """Deduplicate on `key`, assuming rows that share a key are identical. Large loads shuffle only duplicates."""
        flagged_df = (
            rows
            if _MAYBE_DUPLICATE_COLUMN in rows.columns
            else self.mark_copies(rows, key)
        )
        unique_df = flagged_df.where(~col(_MAYBE_DUPLICATE_COLUMN))
        duplicates_df = flagged_df.where(_MAYBE_DUPLICATE_COLUMN)
        return merges.union_all([unique_df, duplicates_df.dropDuplicates([key])]).drop(
            _MAYBE_DUPLICATE_COLUMN
        )

    def screen(self, child_df: DataFrame) -> ParentFilter:
        """Build a filter that swaps a large parent for the unmatched keys of `child_df`, so only keys are shuffled."""

        def reduce_to_missing_keys(parent: ParentTable) -> ParentTable:
            if (
                self.is_small
                or parent.inherited
                or is_broadcastable(parent.rows.select(parent.key))
            ):
                return parent
            return parent._replace(
                rows=self.shortlist(parent.gaps(child_df)), as_gaps=True
            )

        return reduce_to_missing_keys

    def among(self, keys_df: DataFrame) -> RowFilter:
        """Build a filter that keeps the rows matching `keys_df` on all common columns."""
        if not self.is_small:
            return lambda rows: merges.matching(
                rows, keys_df, get_common_columns(keys_df, rows)
            )
        key_filter = build_key_filter(keys_df)
        return _SingleTaskFilter(key_filter) if self.in_one_task else key_filter

    def around(self, keys_df: DataFrame) -> RowFilter:
        """Like `among`, but keep all rows in a large load, where a full scan is cheaper."""
        return self.among(keys_df) if self.is_small else lambda rows: rows

    def matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows of `table` that match `keys_df`."""
        return self.warehouse.read(table, only=self.among(keys_df))

    def matching_few(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Like `matching`, but always use predicate pushdown. Suits key sets that tend to be small in any load."""
        return self.warehouse.read(table, only=build_key_filter(keys_df, MAX_KEY_LISTS))

    def candidates(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows of `table` that match `keys_df` (see `around`)."""
        return self.warehouse.read(table, only=self.around(keys_df))

    def with_keys_of(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read a superset of the rows of `table` whose key occurs in `rows`."""
        return self.candidates(table, rows.select(*table.key))

    def parents_of(self, rows: DataFrame, *parents: Table) -> list[DataFrame]:
        """Like `with_keys_of` for several parent tables, building the key filter from `rows` only once."""
        key_filter = self.around(
            rows.select(*(name for parent in parents for name in parent.key))
        )
        return [self.warehouse.read(parent, only=key_filter) for parent in parents]

    def insert_absent(
        self,
        rows: DataFrame,
        derived_cols: Mapping[str, Column] | None = None,
        beyond: Cursor | None = None,
    ) -> None:
        """Insert rows (one per key) whose key is new, and append side table rows. Existing rows are never updated.

        `derived_cols` are computed last, so they are never shuffled. If all keys are known to be after the `beyond`
        cursor, earlier files are skipped.
        """

        def compute_changes(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
            return merges.additions(
                merges.find_new_rows(
                    filter_after_cursor(existing_df, beyond or {}),
                    batch_df,
                    self.table.key,
                )
            )

        self._merge(rows, compute_changes, derived_cols)

    def upsert(
        self, rows: DataFrame, version_cols: Sequence[str], bulky: Iterable[str] = ()
    ) -> None:
        """Upsert rows (one per key) that are new or have a higher version, and append side table rows.

        The `bulky` columns of existing rows are never read, so they are null in retractions. A large load also
        leaves them out of `rows` when comparing `version_cols`, and therefore reads `rows` twice.
        """
        null_cols = {name: lit(None).cast(self.table.columns[name]) for name in bulky}
        key = self.table.key

        def compute_changes(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
            existing_df = existing_df.withColumns(null_cols)
            if not null_cols or self.is_small or is_broadcastable(existing_df):
                return merges.compute_upsert_changes(
                    existing_df, batch_df, key, version_cols
                )
            matched_df = self.materialize(
                merges.find_matched_rows(existing_df, batch_df, key, version_cols)
            )
            upserts_df = merges.find_new_rows(
                self.shortlist(matched_df.where(~col(OUTDATED_COL)).select(*key)),
                batch_df,
                key,
            )
            return merges.union_all(
                [
                    merges.additions(upserts_df),
                    merges.to_retractions(
                        matched_df.where(OUTDATED_COL).drop(OUTDATED_COL)
                    ),
                ]
            )

        self._merge(rows, compute_changes)

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the existing rows in `old_df` with `new_df`. Unchanged rows are not rewritten."""
        self.write(
            merges.additions(new_df)
            if self.is_first
            else merges.diff_rows(old_df, new_df)
        )

    def replace_all(self, rows: DataFrame) -> None:
        """Replace the contents of the table and its side table with `rows`."""
        if self.is_first:
            self.write(merges.additions(rows))
        else:
            self.replace(self.warehouse.read_all(self.table), rows)

    def replace_groups(self, grouped_df: DataFrame) -> None:
        """Like `replace_all`, for rows that were just grouped by the table's key and so need no further shuffle."""
        if self.is_first:
            self.replace_all(grouped_df)
        else:
            existing_df = self.warehouse.read_by_key(self.table)
            typed_df = grouped_df.select(
                *(col(name).cast(dtype) for name, dtype in existing_df.dtypes)
            )
            self.write(merges.diff_by_key(existing_df, typed_df, self.table.key))

    def write(self, changes_df: DataFrame) -> None:
        """Write the load's changes to a new folder, casting columns to their declared types."""
        if self.written:
            raise RuntimeError(
                f"Load {self.number} of {self.table.workflow} has written already"
            )
        column_types = {
            name: dtype
            for table in self._routes
            for name, dtype in table.columns.items()
        }
        part_conditions = {
            f"{table.name}.{change_type}": f"{route_condition} AND {CHANGE_COL} = {change}"
            for table, route_condition in self._routes.items()
            for change_type, change in (("added", ADDED), ("retracted", RETRACTED))
        }
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{part}'"
            for part, condition in part_conditions.items()
        )
        select_exprs = [
            *(f"CAST({name} AS {dtype})" for name, dtype in column_types.items()),
            f"CASE {when_clauses} END AS _part",
        ]
        count_exprs = [
            expr(f"count_if(_part = '{part}') AS `{part}`") for part in part_conditions
        ]
        folder = _load_prefix(self.number) + uuid.uuid4().hex[:12]
        path = f"{self.warehouse.root}/{self.table.workflow}/{folder}"

        observation = Observation()
        self._writer(
            changes_df.selectExpr(*select_exprs).observe(observation, *count_exprs)
        ).parquet(path)
        self.counts.update(observation.get)
        output_names = list_directory(self.warehouse.spark, path)
        self.written = {
            f"{folder}/_part={part}": self.counts[part]
            for part in part_conditions
            if f"_part={part}" in output_names
        }

    def _merge(
        self,
        rows: DataFrame,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
        derived_cols: Mapping[str, Column] | None = None,
    ) -> None:
        """Merge accepted rows into the table and append side table rows.

        Side table rows need no merge: they are keyed by arrival id, and the cursor reads each id only once.
        """
        if self.is_first:
            changes_df = merges.additions(rows)
        else:
            accepted_df, *side_dfs = (
                rows.where(route_condition) for route_condition in self._routes.values()
            )
            existing_df = self.with_keys_of(self.table, accepted_df)
            merged_df = compute_changes(
                (
                    existing_df.hint(_SHUFFLE_HASH_HINT)
                    if self.in_one_task
                    else existing_df
                ),
                accepted_df,
            )
            changes_df = merges.union_all([merged_df, *map(merges.additions, side_dfs)])
        self.write(
            changes_df.withColumns(dict(derived_cols)) if derived_cols else changes_df
        )

    def _measure(self, keys_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return a materialized copy of `keys_df` and whether it is small enough to broadcast."""
        observation = Observation()
        materialized_df = self.materialize(
            keys_df.observe(
                observation, estimate_broadcast_bytes(keys_df).alias("bytes")
            )
        )
        return materialized_df, observation.get[
            "bytes"
        ] * MAX_KEY_LISTS <= get_broadcast_limit(self.warehouse.spark)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Configure a Parquet writer for the table's layout.

        Numeric ids already arrive sorted. Tables clustered by another column get a Bloom filter for string key lookups.
        """
        table = self.table
        options = {
            "compression": COMPRESSION,
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        if table.columns[table.layout[0]] != "bigint":
            rows = rows.sortWithinPartitions("_part", *table.layout)
        if table.clustered_by and table.columns[table.key[0]] == "string":
            options[f"parquet.bloom.filter.enabled#{table.key[0]}"] = True
            options["parquet.bloom.filter.adaptive.enabled"] = True
        return rows.write.options(**options).partitionBy("_part", *table.partitioning)

    def _follow(
        self, source: Table, read: Callable[[Table, Folders], DataFrame]
    ) -> DataFrame:
        new_folders = self.warehouse.written_since(
            source, self.before.cursors.get(source.workflow, 0)
        )
        source_state = self.warehouse.progress(source)
        if source_state.load:
            self.cursors[source.workflow] = source_state.load
        self._new_rows[source.name] = sum(
            source.pick_folders(new_folders, "added", "retracted").values()
        )
        self._stored_rows[source.workflow] = sum(source_state.folders.values())
        return self._sized(read(source, new_folders), self._new_rows[source.name])

    def _sized(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Optimize the plan using a row count Spark doesn't know: empty input needs no job, small input no shuffle."""
        if row_count == 0:
            return rows.limit(0)
        return (
            rows.coalesce(1)
            if row_count <= SINGLE_TASK_MAX_ROWS and not self.is_first
            else rows
        )


def _load_prefix(load_number: int) -> str:
    """Return the folder prefix shared by a load's attempts, zero-padded so that folders sort in load order."""
    return f"_load={load_number:09d}-"
