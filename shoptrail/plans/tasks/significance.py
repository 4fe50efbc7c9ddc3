"""Tests whether the pay rate of a task's audience differs significantly from that of everyone else."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    least,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shoptrail.functions.actions import is_payment
from shoptrail.functions.logic import all_of
from shoptrail.operators.selection import Selection, filter_predicates
from shoptrail.operators.sessions import with_profiles
from shoptrail.sources.tables import read_log, read_tasks, read_users
from shoptrail.sources.tasks import Task, run_for_all_tasks, create_task_id_df
from shoptrail.storage.scratch import materialize

# Two-sided critical z-value at the 95% confidence level.
CRITICAL_VALUE = 1.96

# Minimum users per group for the normal approximation to hold.
MIN_USERS = 30

_GROUPS = ("audience", "other")


def _count_sessions_per_user(
    log: DataFrame, users: DataFrame, selection: Selection
) -> DataFrame:
    """Counts total ``sessions`` and ``paid`` sessions in each group, per task and known user."""
    sessions = selection.sessions(
        log.withColumn("paid", is_payment()), bool_or("paid").alias("paid")
    )
    matches_filters = all_of(filter_predicates().values()).eqNullSafe(True)
    counts = (
        struct(
            count_if(in_group).alias("sessions"),
            count_if(in_group & col("paid")).alias("paid"),
        ).alias(group)
        for group, in_group in zip(
            _GROUPS, (col("passes"), ~col("passes")), strict=True
        )
    )
    flagged_sessions = selection.by_task(with_profiles(sessions, users)).withColumn(
        "passes", matches_filters
    )
    return flagged_sessions.groupBy("task_id", "user_id").agg(*counts)


def _group_aggregates(group: str) -> list[Column]:
    total_sessions = F.sum(f"{group}.sessions")
    return [
        zeroifnull(total_sessions).alias(f"{group}_sessions"),
        try_divide(F.sum(f"{group}.paid"), total_sessions).alias(f"{group}_rate"),
        count_if(col(f"{group}.sessions") > 0).alias(f"{group}_users"),
    ]


def _residual(group: str) -> Column:
    expected = col(f"{group}_rate") * col(f"{group}.sessions")
    return try_divide(col(f"{group}.paid") - expected, f"{group}_sessions")


def compare_pay_rates(
    log: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Returns one z-test result per task in a batch. The log is scanned once and aggregated by task and user."""
    per_user = materialize(_count_sessions_per_user(log, users, Selection(tasks)))
    per_user = per_user.unionByName(
        create_task_id_df(log.sparkSession, tasks), allowMissingColumns=True
    )
    totals = per_user.groupBy("task_id").agg(
        *_group_aggregates("audience"), *_group_aggregates("other")
    )
    clustered_std_error = sqrt(F.sum((_residual("audience") - _residual("other")) ** 2))
    std_error = when(
        least("audience_users", "other_users") >= MIN_USERS, clustered_std_error
    ).alias("std_error")
    is_significant = F.abs(
        col("audience_rate") - col("other_rate")
    ) > CRITICAL_VALUE * col("std_error")
    metric_columns = (
        f"{group}_{metric}" for metric in ("sessions", "rate") for group in _GROUPS
    )
    task_stats = (
        per_user.join(broadcast(totals), "task_id")
        .groupBy(totals.columns)
        .agg(std_error)
    )
    return task_stats.select(
        "task_id", *metric_columns, "std_error", is_significant.alias("significant")
    )


def audience_pay_significance(spark: SparkSession, source: str) -> DataFrame:
    """Tests whether the pay rate of each task's matching sessions differs from that of known users' other sessions.

    A user's sessions are correlated, so the standard error is clustered by user: a shared account with thousands of
    sessions is one cluster. ``std_error`` and ``significant`` are null unless both groups have at least 30 users.
    """
    log = read_log(spark, source)
    users = read_users(spark, source)
    return run_for_all_tasks(
        read_tasks(spark, source), lambda tasks: compare_pay_rates(log, users, tasks)
    )
