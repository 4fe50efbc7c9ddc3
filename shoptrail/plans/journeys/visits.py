"""Sessionize user activity into visits by inactivity gap, regardless of the site's session ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.stretches import (
    IDLE_SECONDS,
    idle_time_bucket,
    sessionize_intervals,
)
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize


def _time_range_aggregates(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("start_time"), F.max(end_col).alias("end_time")]


def sessionize_visits(log: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return one row per user and visit, with its time range, action count and number of distinct session ids."""
    partial_aggs = materialize(
        timed_actions(log, "user_id")
        .groupBy("user_id", idle_time_bucket(col("time"), idle_seconds), "session_id")
        .agg(*_time_range_aggregates("time", "time"), count("*").alias("action_count"))
    )
    intervals = partial_aggs.groupBy("user_id", "slot").agg(
        *_time_range_aggregates("start_time", "end_time")
    )
    numbered = sessionize_intervals(
        intervals, "user_id", "visit_no", idle_seconds
    ).select("user_id", "slot", "visit_no")
    return (
        lookup_join(partial_aggs, numbered, ["user_id", "slot"])
        .groupBy("user_id", "visit_no")
        .agg(
            *_time_range_aggregates("start_time", "end_time"),
            F.sum("action_count").alias("action_count"),
            count_distinct("session_id").alias("session_ids"),
        )
    )


def user_visits_by_gap(spark: SparkSession, source: str) -> DataFrame:
    """Split each user's activity into visits at 30-minute inactivity gaps, including rows with no session id."""
    return sessionize_visits(read_log(spark, source))
