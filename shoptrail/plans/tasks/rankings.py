"""Category and session rankings, and their intermediate stages, for all runnable tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.actions import is_click, is_order, is_payment
from shoptrail.operators.mentions import COUNTS, popularity_order
from shoptrail.plans.tasks.analysis import (
    SHARED_BY_RANKINGS,
    Analysis,
    run_stage_for_all_tasks,
)


def category_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return click, order and payment counts for every category mentioned in each task's sessions."""
    return run_stage_for_all_tasks(
        spark, source, lambda analysis: analysis.category_counts
    )


def visited_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the categories clicked, ordered or paid for in each task's sessions."""
    return category_metrics(spark, source).select("task_id", "category_id")


def _count_mentions_of_kind(
    spark: SparkSession, source: str, kind_predicate: Column, count_col: str
) -> DataFrame:
    def count_by_category(analysis: Analysis) -> DataFrame:
        session_mentions = analysis.selection.session_mentions(
            analysis.log.where(kind_predicate), analysis.passing
        )
        counts = analysis.selection.category_counts(
            session_mentions.where(col(count_col) > 0)
        )
        return counts.select("task_id", "category_id", count_col)

    return run_stage_for_all_tasks(spark, source, count_by_category)


def category_click_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per task and clicked category."""
    return _count_mentions_of_kind(spark, source, is_click(), "click_count")


def category_order_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count order mentions per task and ordered category."""
    return _count_mentions_of_kind(spark, source, is_order(), "order_count")


def category_pay_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count payment mentions per task and paid category."""
    return _count_mentions_of_kind(spark, source, is_payment(), "pay_count")


def categories_sorted(spark: SparkSession, source: str) -> DataFrame:
    """Return all categories for each task, sorted by descending popularity."""
    return category_metrics(spark, source).orderBy("task_id", *popularity_order())


def top_category_session_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count each filtered session's clicks on each of its task's top ten categories."""
    return run_stage_for_all_tasks(
        spark, source, lambda analysis: analysis.top_category_clicks, SHARED_BY_RANKINGS
    )


def top_session_actions(spark: SparkSession, source: str) -> DataFrame:
    """Return the in-range actions of each task's top sessions, deduplicating sessions ranked in multiple categories."""
    return run_stage_for_all_tasks(
        spark,
        source,
        lambda analysis: analysis.actions_of(analysis.top_sessions),
        SHARED_BY_RANKINGS,
    )


def _rankings(analysis: Analysis) -> DataFrame:
    sessions = analysis.top_sessions.withColumnRenamed("click_count", "session_clicks")
    return (
        analysis.top_categories.join(sessions, ["task_id", "category_id"], "left")
        .fillna({"session_rank": 0, "session_clicks": 0})
        .select(
            "task_id",
            "category_rank",
            "category_id",
            *COUNTS,
            "session_rank",
            "session_id",
            "session_clicks"
        )
    )


def all_tasks_rankings(spark: SparkSession, source: str) -> DataFrame:
    """Return each task's top ten categories with their top ten sessions.

    Categories without clicks get a ``session_rank`` of 0.
    """
    return run_stage_for_all_tasks(spark, source, _rankings, SHARED_BY_RANKINGS)
