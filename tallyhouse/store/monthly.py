"""Exports partitioned by month, where republishing a month replaces only that partition.

    <path>/month=2024-01/edition=<version>-<attempt>/

Statements are sent to partners, so superseded editions are retained on disk. The commit log entry is written
after the data and records the current edition of each month.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from tallyhouse.functions.times import month_label
from tallyhouse.store.files import CommitLog


def write_monthly_partitions(
    df: DataFrame, date_col: str, path: str, months: Collection[str] | None = None
) -> None:
    """Write `df` partitioned by the month of `date_col`.

    If `months` (yyyy-MM) is given, only those partitions are replaced; otherwise `df` replaces the whole export.
    In both cases, a replaced month with no remaining rows is unpublished. The data is not repartitioned,
    so a large month is not forced through a single task.
    """
    commit_log = CommitLog(df.sparkSession, path)
    previous_commit = commit_log.latest() or {"number": 0, "editions": {}}
    version = previous_commit["number"] + 1
    edition = f"{version}-{uuid.uuid4().hex[:12]}"
    output_df = df.withColumns(
        {"month": month_label(date_col), "edition": lit(edition)}
    )
    if months is not None:
        output_df = output_df.where(col("month").isin(list(months)))
    observation = Observation()
    output_df.observe(observation, collect_set("month").alias("months")).write.parquet(
        path, mode="append", partitionBy=["month", "edition"]
    )
    editions = {
        month: existing
        for month, existing in previous_commit["editions"].items()
        if months is not None and month not in months
    }
    editions.update(dict.fromkeys(observation.get["months"], edition))
    commit_log.append(
        version, {"number": version, "schema": df.schema.toDDL(), "editions": editions}
    )


def read_monthly_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current edition of every monthly partition."""
    latest_commit = CommitLog(spark, path).latest()
    if latest_commit is None:
        raise FileNotFoundError(f"Nothing has been published under {path}")
    folders = [
        f"{path}/month={month}/edition={edition}"
        for month, edition in latest_commit["editions"].items()
    ]
    return spark.read.load(folders, "parquet", latest_commit["schema"])
