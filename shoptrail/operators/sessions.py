"""Aggregates actions into sessions.

A session consists of all rows with the same non-null ``session_id``. Its user is the minimum ``user_id``, its
start and end are the earliest and latest valid timestamps, and its step length is the row count. All of these
can be merged from partial aggregates, so an action is treated as a single-step session, and the same aggregates
work for full logs, single days and late-arriving data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, sort_array

from shoptrail.functions.actions import (
    action_time,
    is_click,
    is_order,
    is_payment,
    is_search,
    is_typed,
    keyword,
)
from shoptrail.functions.clock import seconds_between
from shoptrail.functions.logic import prevent_inlining
from shoptrail.operators.joins import lookup_join
from shoptrail.schemas import PROFILE_COLUMNS

SUMMARY_COLUMNS = (
    "session_id",
    "user_id",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
)
INTEREST_COLUMNS = ("search_keywords", "click_category_ids")
ACTION_COUNTS = ("searches", "clicks", "orders", "payments")


def to_single_step_sessions(log: DataFrame) -> DataFrame:
    """Convert each row with a session ID to a single-step session with a start time, end time and step length."""
    timestamp = col("action_time") if is_typed(log) else action_time()
    return (
        log.where(col("session_id").isNotNull())
        .withColumns({"start_time": timestamp, "step_length": lit(1)})
        .withColumn("end_time", col("start_time"))
    )


def extent_aggregates() -> list[Column]:
    """Return aggregates that merge partial sessions into a user ID, start time, end time and step length."""
    return [
        F.min("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").alias("step_length"),
    ]


def with_visit_length(sessions: DataFrame) -> DataFrame:
    """Add the session duration in seconds, or null if the session has no valid timestamp."""
    return sessions.withColumn(
        "visit_length", seconds_between(col("start_time"), col("end_time"))
    )


def interest_aggregates() -> list[Column]:
    """Return aggregates for a session's distinct keywords and clicked categories, each sorted ascending."""
    return [
        sort_array(collect_set(keyword())).alias("search_keywords"),
        sort_array(collect_set("click_category_id")).alias("click_category_ids"),
    ]


def action_counts() -> list[Column]:
    """Return aggregates that count actions by type, aliased to the names in ``ACTION_COUNTS``."""
    predicates = (is_search(), is_click(), is_order(), is_payment())
    return [
        count_if(predicate).alias(name)
        for name, predicate in zip(ACTION_COUNTS, predicates, strict=True)
    ]


def aggregate_sessions(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per session with ``SUMMARY_COLUMNS`` and any extra ``aggregates``."""
    return with_visit_length(
        to_single_step_sessions(log)
        .groupBy("session_id")
        .agg(*extent_aggregates(), *aggregates)
    )


def timed_sessions(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Like :func:`aggregate_sessions`, but return only sessions with a valid timestamp."""
    return aggregate_sessions(log, *aggregates).where(col("start_time").isNotNull())


def timed_actions(log: DataFrame, *required_columns: str) -> DataFrame:
    """Add the action timestamp as ``time``, dropping rows where it or any of ``required_columns`` is null."""
    for name in required_columns:
        log = log.where(col(name).isNotNull())
    return log.withColumn("time", prevent_inlining(action_time())).where(
        col("time").isNotNull()
    )


def with_profiles(df: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Enrich each row with its user's age, occupation, city and sex.

    Rows with no matching user are dropped unless ``how`` is ``"left"``, in which case ``known`` is null.
    """
    profiles = users.select("user_id", *PROFILE_COLUMNS, lit(True).alias("known"))
    return lookup_join(df, profiles, ["user_id"], how)
