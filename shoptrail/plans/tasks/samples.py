"""Jobs that expose each stage of session sampling for all runnable tasks."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.sampling import hourly_quotas, sessions_per_hour
from shoptrail.plans.tasks.analysis import SHARED_BY_SAMPLE, run_stage_for_all_tasks


def hourly_session_counts(spark: SparkSession, source: str) -> DataFrame:
    """Counts the sessions that match each task's filters, by start date and hour."""
    return run_stage_for_all_tasks(
        spark, source, lambda analysis: sessions_per_hour(analysis.passing)
    )


def hourly_sample_quotas(spark: SparkSession, source: str) -> DataFrame:
    """Allocates each task's sample size of 100 sessions across days and hours."""
    return run_stage_for_all_tasks(
        spark, source, lambda analysis: hourly_quotas(analysis.passing)
    )


def stratified_session_sample(spark: SparkSession, source: str) -> DataFrame:
    """Returns the sampled session ids for each task."""
    return run_stage_for_all_tasks(
        spark, source, lambda analysis: analysis.sample, SHARED_BY_SAMPLE
    )


def sampled_session_actions(spark: SparkSession, source: str) -> DataFrame:
    """Returns all actions of each task's sampled sessions within its date range."""
    return run_stage_for_all_tasks(
        spark,
        source,
        lambda analysis: analysis.actions_of(analysis.sample),
        SHARED_BY_SAMPLE,
    )
