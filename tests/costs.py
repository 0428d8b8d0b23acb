"""Collect shuffle and memory metrics from Spark's status store for jobs run in a block."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class CostMetrics:
    """Total shuffle rows written, max shuffle rows read per task, and peak writer task memory."""

    shuffled_rows: int = 0
    task_rows: int = 0
    writer_bytes: int = 0


@contextmanager
def costs_of(spark: SparkSession) -> Iterator[CostMetrics]:
    """Measure the jobs run in the block. The yielded metrics are populated when it exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    costs = CostMetrics()
    sc.addJobTag(tag)
    try:
        yield costs
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 1000)
        for metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            costs.shuffled_rows += metrics.shuffleWriteMetrics().recordsWritten()
            costs.task_rows = max(
                costs.task_rows, metrics.shuffleReadMetrics().recordsRead()
            )
            if metrics.outputMetrics().recordsWritten():
                costs.writer_bytes = max(
                    costs.writer_bytes, metrics.peakExecutionMemory()
                )
