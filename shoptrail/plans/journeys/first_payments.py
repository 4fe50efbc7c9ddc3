"""Survival analysis of the time to each user's first payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expm1,
    floor,
    isnotnull,
    log1p,
    when,
)

from shoptrail.functions.actions import is_payment
from shoptrail.functions.clock import HOUR, seconds_between
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.timeline import Timeline
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize


def payment_wait_times(log: DataFrame) -> DataFrame:
    """Return each user's ``wait_seconds`` from first action to first payment, or to the log's end if not ``paid``."""
    time = col("time")
    aggs = (
        F.min(time).alias("first"),
        F.min(when(is_payment(), time)).alias("paid_at"),
        F.max(time).alias("last"),
    )
    users = materialize(timed_actions(log).groupBy("user_id").agg(*aggs))
    wait = seconds_between(
        col("first"), coalesce("paid_at", users.agg(F.max("last")).scalar())
    )
    return users.where(isnotnull("user_id")).select(
        wait.alias("wait_seconds"), isnotnull("paid_at").alias("paid")
    )


def kaplan_meier_curve(wait_times: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the paid share at each wait time with at least one payment.

    Users are counted per second of wait time, and both running totals are partitioned into one-hour slices.
    """
    counts = wait_times.groupBy("wait_seconds").agg(
        count("*").alias("users"), count_if("paid").alias("new_payers")
    )
    timeline = Timeline([], ["wait_seconds"], floor(col("wait_seconds") / HOUR))
    at_risk = timeline.backwards().running_total(
        materialize(counts), col("users"), "waiting_users"
    )
    hazard = col("new_payers") / col("waiting_users")
    event_times = materialize(at_risk.where(col("new_payers") > 0))
    curve = timeline.running_total(event_times, log1p(-hazard), "log_unpaid", "double")
    share = when(hazard < 1, -expm1("log_unpaid")).otherwise(1.0)
    return curve.select(
        "wait_seconds", "waiting_users", "new_payers", share.alias("paid_share")
    )


def time_to_first_payment(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cumulative share of users who have paid, by time since their first action.

    Users who have not paid are right-censored at the end of the log.
    """
    return kaplan_meier_curve(payment_wait_times(read_log(spark, source)))
