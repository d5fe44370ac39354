"""Commit logs and temporary folders on the file system that Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime import materialize, new_scratch_path

# Tables are mostly ids, hashes and JSON. Snappy has no entropy coding, so its files would be nearly twice as large.
COMPRESSION = "zstd"

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. Nothing from the failed attempt is visible, so it can be retried."""


class CommitLog:
    """A log of JSON entries under `<folder>/_progress`, written atomically and numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = getattr(spark._jvm, _HADOOP_PATH_CLASS)
        self._files = _get_file_system(spark, self._path(folder))
        self._folder = f"{folder}/_progress"
        self._last_seen = 0

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, if any. Uses exponential search because listing years of entries is slow."""
        version, step = self._last_seen, 1
        while step:
            if self._files.exists(self._entry_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        return self.entry(version) if version else None

    def entry(self, version: int) -> dict[str, Any]:
        """Read the entry for the given version."""
        with closing(self._files.open(self._entry_path(version))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def append(self, version: int, entry: dict[str, Any]) -> None:
        """Commit an entry, raising `ConcurrentWriteError` if the version already exists."""
        temp_path = self._path(f"{self._folder}/{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(entry, indent=1).encode())
        final_path = self._entry_path(version)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise ConcurrentWriteError(
                f"Entry {version} of {self._folder} exists already"
            )

    def _entry_path(self, version: int) -> Any:
        return self._path(f"{self._folder}/{version:09d}.json")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and folders directly inside `folder`."""
    path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(folder)
    return sorted(
        status.getPath().getName()
        for status in _get_file_system(spark, path).listStatus(path)
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new path in the shared scratch area and delete it recursively on exit."""
    folder = new_scratch_path(spark, "temporary")
    try:
        yield folder
    finally:
        temp_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(folder)
        _get_file_system(spark, temp_path).delete(temp_path, True)


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of `rows` materialized in a temporary folder that is deleted on exit."""
    with temporary_folder(rows.sparkSession) as folder:
        yield materialize(rows, folder, COMPRESSION)


def _get_file_system(spark: SparkSession, path: Any) -> Any:
    return path.getFileSystem(spark._jsc.hadoopConfiguration())
