"""Table definitions and the state of the workflows that write them."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import groupby
from typing import Any

from pyspark.sql.types import StructType

# Row counts by folder, oldest first. Paths are relative to the workflow's folder.
Folders = dict[str, int]


@dataclass(frozen=True)
class Table:
    """A stored table with a unique `key`. The first key column is never null.

    `workflow` is the folder of the only workflow that writes the table. If `aside` is set, rows with a non-null
    `reason` are routed to that side table in the same pass. Files are sorted by `key`, or by `clustered_by`
    if later loads look rows up by that column, and are partitioned by `partitioned_by`.
    """

    workflow: str
    name: str
    schema: str
    key: tuple[str, ...]
    aside: Table | None = None
    clustered_by: str | None = None
    partitioned_by: str | None = None

    @classmethod
    def of(cls, layer: str, name: str, schema: str, *key: str, **layout: str) -> Table:
        """Define a table with its own workflow in `layer`."""
        return cls(f"{layer}/{name}", name, schema, key, **layout)

    def setting_aside(self, suffix: str, schema: str, *key: str) -> Table:
        """Return a copy with side table `<name>_<suffix>` for rejected or pending rows, by default on the same key."""
        return replace(
            self,
            aside=replace(
                self, name=f"{self.name}_{suffix}", schema=schema, key=key or self.key
            ),
        )

    @property
    def parts(self) -> tuple[Table, ...]:
        """The table itself and its side table, if any."""
        return (self, self.aside) if self.aside else (self,)

    @property
    def partitioning(self) -> tuple[str, ...]:
        """The partition column, if any."""
        return (self.partitioned_by,) if self.partitioned_by else ()

    @property
    def layout(self) -> tuple[str, ...]:
        """The columns that define the on-disk sort order."""
        return (*self.partitioning, self.clustered_by or self.key[0])

    @cached_property
    def columns(self) -> dict[str, str]:
        """The SQL type of each column."""
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.schema)
        }

    def pick_folders(self, folders: Folders, *change_types: str) -> Folders:
        """Return the `folders` that hold this table's rows for the given change types ("added", "retracted")."""
        suffixes = tuple(
            f"/_part={self.name}.{change_type}" for change_type in change_types
        )
        return {
            folder: row_count
            for folder, row_count in folders.items()
            if folder.endswith(suffixes)
        }


@dataclass(frozen=True)
class WorkflowState:
    """A workflow's state as of load number `load`.

    `folders` lists the active data folders, `written` holds this load's changes, and `counts` holds its metrics.
    """

    load: int = 0
    cursors: dict[str, Any] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    folders: Folders = field(default_factory=dict)
    written: Folders = field(default_factory=dict)

    @property
    def folders_by_load(self) -> list[Folders]:
        """`folders`, grouped by the load that wrote them."""
        return [
            dict(group)
            for _, group in groupby(
                self.folders.items(), lambda item: item[0].partition("/")[0]
            )
        ]

    def bulk(self, max_loads: int) -> Folders:
        """Return the folders to exclude from compaction.

        Takes up to `max_loads` of the oldest loads, as long as each has more rows than all later loads combined.
        Compacting only the rest rewrites a row about once each time the table doubles in size.
        """
        retained_folders: Folders = {}
        remaining_rows = sum(self.folders.values())
        for folders in self.folders_by_load[:max_loads]:
            remaining_rows -= sum(folders.values())
            if sum(folders.values()) <= remaining_rows:
                break
            retained_folders.update(folders)
        return retained_folders
