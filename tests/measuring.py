"""Test helpers for counting the rows that a Spark job reads, shuffles and writes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TaskRowMetrics:
    """Row counts from Spark task metrics. Reads from a cached table count batches, not rows."""

    read: int = 0
    shuffled: int = 0
    written: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskRowMetrics]:
    """Sum row metrics over the stages run inside the block. The metrics are populated when the block exits."""
    metrics = TaskRowMetrics()
    start_stage_id = _run_marker_stage(spark)
    yield metrics
    for stage_id in range(start_stage_id + 1, _run_marker_stage(spark)):
        # Spark may already have evicted skipped stages from the status store.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = (
                spark.sparkContext._jsc.sc().statusStore().lastStageAttempt(stage_id)
            )
            metrics.read += stage.inputRecords()
            metrics.shuffled += stage.shuffleWriteRecords()
            metrics.written += stage.outputRecords()


def _run_marker_stage(spark: SparkSession) -> int:
    """Run a marker stage and return its ID. Stage IDs are sequential across all threads."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    spark.range(1, numPartitions=1).collect()
    sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    return max(sc.statusTracker().getJobInfo(job_id).stageIds)
