"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
T = TypeVar("T")

# Defaults for any session passed to the library. Values already set by the caller take precedence.
QUERY_SETTINGS = {
    # Allow JSON documents with duplicate keys to be parsed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even when the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lower the skew thresholds: rows with the same key compress well, so skewed partitions look smaller than they are.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Let a load write valid and quarantined rows to separate partitions concurrently, without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Applied to sessions created by the library.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Only affects timezone-aware timestamps from document connectors; all stored timestamps are timezone-naive.
    "spark.sql.session.timeZone": "UTC",
    # A warehouse run generates more classes than the default codegen cache holds, and every run needs the same ones.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Incremental loads run many short tasks, each of which would otherwise zero a 64 MB memory page per sort.
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Spark's minimum file split size is 4 MB, but much smaller amounts of compressed JSON justify a separate parsing task.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MIN_PARSE_BYTES = 256 * 1024


def configure(
    spark: SparkSession, settings: Mapping[str, str] = QUERY_SETTINGS
) -> SparkSession:
    """Apply `settings` to an existing session without overriding values that are already set."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it can be reused even after executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` as Parquet to a new `path` and read it back.

    Unlike `checkpoint`, this gives downstream queries column pruning and accurate size statistics.
    """
    path = path or new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on file sizes, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the auto-broadcast threshold, so the other side of a join needs no shuffle."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` to parallelize parsing when the input has too few splits to use the available cores.

    Input that already uses more than half of the cores is returned unchanged, so large raw feeds are never shuffled.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_splits = size_bytes // MIN_SPLIT_BYTES + 1
    target_partitions = min(
        size_bytes // MIN_PARSE_BYTES + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(target_partitions) if target_partitions >= 2 * num_splits else df
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently and return their results."""
    return list(run_in_dependency_order(spark, dict(enumerate(jobs)), {}).values())


def run_in_dependency_order(
    spark: SparkSession,
    jobs: Mapping[K, Callable[[], T]],
    dependencies: Mapping[K, Iterable[K]],
) -> dict[K, T]:
    """Run each job as soon as its dependencies finish. Only dependencies that precede it in `jobs` are awaited.

    If a job fails, its downstream jobs are skipped and the exception is raised after all other jobs finish.
    """

    def run_after(upstream_futures: list[Future], job: Callable[[], T]) -> T:
        for upstream in upstream_futures:
            upstream.result()
        return job()

    futures: dict[K, Future] = {}
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        for name, job in jobs.items():
            upstream_futures = [
                futures[dep] for dep in dependencies.get(name, ()) if dep in futures
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_after), upstream_futures, job
            )
    return {name: future.result() for name, future in futures.items()}
