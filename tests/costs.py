"""Helpers for measuring the cost of an action using Spark's job and stage metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    """Job count, input rows read from files, and shuffle write rows and bytes."""

    jobs: int
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run `action` and aggregate the metrics of its jobs, including those submitted from other threads."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in sc.statusTracker().getJobIdsForGroup(group_id)
    ]
    # Spark evicts skipped stages early in long sessions. They add no cost, but all completed stages must be present.
    status_store = sc._jsc.sc().statusStore()
    retained_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    assert all(
        len(retained_ids.intersection(job.stageIds))
        >= status_store.job(job.jobId).numCompletedStages()
        for job in jobs
    )
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in retained_ids]
    shuffle_totals = sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )
    return JobMetrics(len(jobs), sum(s.inputRecords() for s in stages), *shuffle_totals)
