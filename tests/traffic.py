"""Helpers for measuring the rows and bytes that a job shuffles."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ShuffleMetrics:
    rows: int
    size: int


@contextmanager
def capture_shuffle_metrics(spark: SparkSession) -> Iterator[list[ShuffleMetrics]]:
    """Yield a list that is populated with per-stage shuffle write metrics when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = []
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.append(
                ShuffleMetrics(stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
            )


def session_without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
