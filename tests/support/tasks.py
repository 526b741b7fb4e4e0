"""Helpers for measuring Spark task counts and shuffle volume."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rollcall.session import clone_session


def count_tasks_per_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the completed task count of each Spark stage that the action ran, ordered by stage ID."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    return [stage.numCompletedTasks for stage in stages if stage.numCompletedTasks]


def _count_exchange_rows(df: DataFrame) -> int:
    df.collect()
    row_count = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count


def count_shuffled_rows(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> int:
    """Count the rows a job shuffles across its Parquet writes and its returned DataFrame."""
    counts = []
    original_write = DataFrameWriter.parquet

    def counting_write(writer: DataFrameWriter, path: str) -> None:
        counts.append(_count_exchange_rows(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", counting_write)
        result_df = job(
            clone_session(spark, {"spark.sql.adaptive.enabled": False}), data_dir
        )
    return sum(counts) + _count_exchange_rows(result_df)
