"""Helpers for inspecting physical plans and input metrics."""

import io
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output. After an action on the same DataFrame, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_rows_read(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of rows its Spark jobs read from files."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        func()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
