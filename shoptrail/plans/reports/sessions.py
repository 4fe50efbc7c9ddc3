"""Session-level reports over the full log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoptrail.functions.actions import is_click
from shoptrail.operators.sampling import flatten_summaries
from shoptrail.operators.sessions import (
    INTEREST_COLUMNS,
    SUMMARY_COLUMNS,
    interest_aggregates,
    aggregate_sessions,
    with_profiles,
)
from shoptrail.schemas import PROFILE_COLUMNS
from shoptrail.sources.tables import read_log, read_users


def session_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per session with its user, times, step count, keywords and clicked categories."""
    return aggregate_sessions(read_log(spark, source), *interest_aggregates()).select(
        *SUMMARY_COLUMNS, *INTEREST_COLUMNS
    )


def session_interest_sets(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct keywords and clicked categories for each session."""
    return session_rollup(spark, source).select("session_id", *INTEREST_COLUMNS)


def flat_session_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Return each session's start time and interests as plain text for export."""
    return flatten_summaries(
        session_rollup(spark, source).select(
            "session_id", "start_time", *INTEREST_COLUMNS
        )
    )


def sessions_with_users(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions of known users, enriched with age, occupation, city and sex."""
    sessions = with_profiles(
        aggregate_sessions(read_log(spark, source)), read_users(spark, source)
    )
    return sessions.select(
        "session_id",
        "user_id",
        "start_time",
        "visit_length",
        "step_length",
        *PROFILE_COLUMNS
    )


def click_profiles(log: DataFrame) -> DataFrame:
    """Count clicks per session and category, with their share of the session's total clicks.

    Clicks are pre-aggregated, so each window partition holds one row per category regardless of session size.
    """
    click_counts = (
        log.where(col("session_id").isNotNull() & is_click())
        .groupBy("session_id", col("click_category_id").alias("category_id"))
        .agg(count("*").alias("click_count"))
    )
    share = col("click_count") / F.sum("click_count").over(
        Window.partitionBy("session_id")
    )
    return click_counts.withColumn("click_share", share)


def session_category_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Return each session's click distribution across categories."""
    return click_profiles(read_log(spark, source))
