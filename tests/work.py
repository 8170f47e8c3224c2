"""Collect Spark stage metrics for a block of test code without using the Spark UI."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Stage(NamedTuple):
    tasks: int
    rows_scanned: int
    rows_received: int
    rows_sent: int
    bytes_sent: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list, populated on exit with metrics for the stages this thread ran in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            attempt = status_store.lastStageAttempt(stage_id)
            read_metrics = attempt.inputRecords(), attempt.shuffleReadRecords()
            write_metrics = attempt.shuffleWriteRecords(), attempt.shuffleWriteBytes()
            stages.append(
                Stage(stage_info.numCompletedTasks, *read_metrics, *write_metrics)
            )


def rows_per_task(stages: list[Stage]) -> float:
    """Return the highest per-stage average of shuffle records read per task."""
    return max(stage.rows_received / stage.tasks for stage in stages)
