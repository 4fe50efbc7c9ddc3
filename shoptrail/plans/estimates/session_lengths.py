"""Approximate distributions of session duration and step count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, try_divide

from shoptrail.operators.distribution import length_histograms
from shoptrail.operators.sampling import SEED, sample_whole_sessions
from shoptrail.operators.selection import Selection
from shoptrail.operators.sessions import timed_sessions
from shoptrail.sources.tables import read_log, read_tasks, read_users
from shoptrail.sources.tasks import find_task

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def daily_length_quantiles(log: DataFrame) -> DataFrame:
    """Return the count and approximate length quantiles of timestamped sessions per start date and measure."""
    measures = ["visit_length", "step_length"]
    sketches = (
        percentile_approx(name, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(name)
        for name in measures
    )
    return (
        timed_sessions(log)
        .groupBy(col("start_time").cast("date").alias("start_date"))
        .agg(count("*").alias("session_count"), *sketches)
        .unpivot(["start_date", "session_count"], measures, "measure", "values")
        .select(
            "start_date",
            "measure",
            "session_count",
            *(col("values")[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_session_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily percentiles of visit length and step length at a finer resolution than the fixed buckets."""
    return daily_length_quantiles(read_log(spark, source))


def approx_report_preview(
    spark: SparkSession,
    source: str,
    task_id: int | None = None,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Preview a task's distribution report from a session sample (10% by default) taken before any shuffle."""
    selection = Selection([find_task(read_tasks(spark, source), task_id)])
    sampled = selection.sessions(
        sample_whole_sessions(read_log(spark, source), fraction, seed)
    )
    histograms = length_histograms(
        selection.passing(sampled, read_users(spark, source)), selection.tasks
    )
    return histograms.select(
        "task_id",
        "measure",
        "bucket",
        col("total_sessions").alias("sampled_sessions"),
        try_divide("session_count", "total_sessions").alias("approx_share"),
    )
