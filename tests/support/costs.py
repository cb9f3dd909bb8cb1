"""Spark task metrics collection and synthetic event generation."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from funnelmart.staging import stage_arrivals


@dataclass
class Costs:
    input_rows: int = 0
    shuffled_rows: int = 0
    task_input_bytes: int = 0
    task_shuffle_rows: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Costs]:
    """Collect input and shuffle totals and per-task maxima for the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Costs()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        for i in range(tasks.size()):
            task_metrics = tasks.apply(i).taskMetrics().get()
            metrics.input_rows += task_metrics.inputMetrics().recordsRead()
            metrics.shuffled_rows += task_metrics.shuffleWriteMetrics().recordsWritten()
            metrics.task_input_bytes = max(
                metrics.task_input_bytes, task_metrics.inputMetrics().bytesRead()
            )
            shuffle_read_rows = task_metrics.shuffleReadMetrics().recordsRead()
            metrics.task_shuffle_rows = max(
                metrics.task_shuffle_rows, shuffle_read_rows
            )


def generate_arrivals(
    spark: SparkSession, num_events: int, accounts: int = 50
) -> DataFrame:
    """Generate distinct staged events spread over the first four months of 2025."""
    return stage_arrivals(
        spark.range(0, num_events, numPartitions=2).selectExpr(
            "md5(string(id)) AS event_id",
            "'k' || id % 7 AS campaign_id",
            "'c1' AS client_id",
            "date_add(DATE '2025-01-01', int(id % 113)) AS event_date",
            "'click' AS event_type",
            f"'a' || id % {accounts} AS account_id",
            "id AS revenue_influenced",
            "CAST(date_add(DATE '2025-01-02', int(id % 113)) AS TIMESTAMP_NTZ) AS loaded_at",
        )
    )
