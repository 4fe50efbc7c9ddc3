"""Visit-length and step-length distributions for all runnable tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators.distribution import length_histograms, length_shares
from shoptrail.plans.tasks.analysis import run_stage_for_all_tasks


def session_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return each task's session count and the share of sessions in each bucket."""
    return run_stage_for_all_tasks(
        spark, source, lambda analysis: length_shares(analysis.passing, analysis.tasks)
    )


def session_length_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Return session counts per visit-length and step-length bucket (fifteen rows per task)."""
    return run_stage_for_all_tasks(
        spark,
        source,
        lambda analysis: length_histograms(analysis.passing, analysis.tasks),
    )


def visit_length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return each task's session counts for the nine duration buckets."""
    return (
        session_length_histograms(spark, source)
        .where(col("measure") == "visit_length")
        .drop("measure")
    )


def step_length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return each task's session counts for the six step-count buckets."""
    return (
        session_length_histograms(spark, source)
        .where(col("measure") == "step_length")
        .drop("measure")
    )
