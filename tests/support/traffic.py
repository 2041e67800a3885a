"""Collect Spark output and shuffle write metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_JOB_GROUP_PROPERTY = "spark.jobGroup.id"


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of bytes ``written`` and ``shuffled`` in the block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    byte_counts = Counter()
    sc.setLocalProperty(_JOB_GROUP_PROPERTY, job_group)
    try:
        yield byte_counts
    finally:
        sc.setLocalProperty(_JOB_GROUP_PROPERTY, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        byte_counts.update(
            written=metrics.outputBytes(), shuffled=metrics.shuffleWriteBytes()
        )
