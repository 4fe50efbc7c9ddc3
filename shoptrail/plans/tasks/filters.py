"""Task filter results and per-filter diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shoptrail.functions.logic import all_of
from shoptrail.operators.selection import (
    SESSION_KEY,
    Selection,
    filter_predicates,
    active_filters,
)
from shoptrail.operators.sessions import with_profiles
from shoptrail.operators.skew import SkewBranch, SessionSkewSplit
from shoptrail.plans.tasks.analysis import Analysis, run_stage_for_all_tasks
from shoptrail.schemas import ACTION_COLUMNS
from shoptrail.sources.tables import read_log, read_tasks, read_users
from shoptrail.sources.tasks import Task, decode_tasks, find_task, create_task_id_df

SELECTED_COLUMNS = ("task_id", "session_id", "user_id", "visit_length", "step_length")


def decode_task_params(spark: SparkSession, source: str) -> DataFrame:
    """Parse each task's parameters into typed columns, or report why the task is invalid."""
    return decode_tasks(read_tasks(spark, source))


def filter_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per runnable task and session that passes all of the task's filters."""
    return run_stage_for_all_tasks(
        spark, source, lambda analysis: analysis.passing.select(*SELECTED_COLUMNS)
    )


def actions_in_date_range(
    spark: SparkSession, source: str, task_id: int | None = None
) -> DataFrame:
    """Return the log rows in a task's date range, with no other filters applied."""
    return Selection([find_task(read_tasks(spark, source), task_id)]).in_any_range(
        read_log(spark, source)
    )


def actions_of_task(log: DataFrame, users: DataFrame, task: Task) -> DataFrame:
    """Return the in-range log rows of sessions that pass a task's filters."""
    selection = Selection([task])
    log = selection.in_any_range(log)

    def filter_actions(branch_log: DataFrame, branch: SkewBranch) -> DataFrame:
        filtered_sessions = selection.passing(selection.sessions(branch_log), users)
        return selection.actions(
            branch_log, filtered_sessions.select("task_id", *SESSION_KEY), branch.join
        )

    return SessionSkewSplit(log).run(log, filter_actions)


def filtered_session_actions(
    spark: SparkSession, source: str, task_id: int | None = None
) -> DataFrame:
    """Return all in-range actions of a task's filtered sessions, unmodified, for downstream analysis."""
    task = find_task(read_tasks(spark, source), task_id)
    actions = actions_of_task(read_log(spark, source), read_users(spark, source), task)
    return actions.select("task_id", col("date").alias("log_date"), *ACTION_COLUMNS)


def passing_session_detail(
    spark: SparkSession, source: str, task_id: int | None = None
) -> DataFrame:
    """Return the actions of all of a task's filtered sessions in the detail table schema."""
    return filtered_session_actions(spark, source, task_id).drop("log_date")


def _filter_breakdown(analysis: Analysis) -> DataFrame:
    selection, log = analysis.selection, analysis.log
    is_known_user = col("known")
    predicates = filter_predicates()
    session_counts = (
        selection.by_task(
            with_profiles(selection.sessions(log), analysis.users, "left")
        )
        .groupBy("task_id")
        .agg(
            count("*").alias("sessions_in_range"),
            count_if(is_known_user).alias("known_sessions"),
            *(
                count_if(is_known_user & predicate).alias(f"by_{name}")
                for name, predicate in predicates.items()
            ),
            count_if(all_of([is_known_user, *predicates.values()])).alias(
                "passing_sessions"
            ),
        )
    )
    action_counts = (
        selection.by_task(selection.by_range(log.groupBy("date").count()))
        .groupBy("task_id")
        .agg(F.sum("count").alias("actions_in_range"))
    )
    return (
        create_task_id_df(log.sparkSession, analysis.tasks)
        .join(action_counts, "task_id", "left")
        .join(session_counts, "task_id", "left")
        .fillna(0)
    )


def task_filter_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Count the sessions matching each individual filter per task, to diagnose small or empty results."""
    return run_stage_for_all_tasks(spark, source, _filter_breakdown)


def _sessions_matching_filter(
    spark: SparkSession, source: str, filter_name: str
) -> DataFrame:
    """Return known users' sessions matching the named filter for tasks that set it, ignoring other filters."""

    def apply_filter(analysis: Analysis) -> DataFrame:
        selection = Selection(
            [task for task in analysis.tasks if filter_name in active_filters(task)]
        )
        return selection.passing(
            selection.sessions(analysis.log), analysis.users, [filter_name]
        ).select(*SELECTED_COLUMNS)

    return run_stage_for_all_tasks(spark, source, apply_filter)


def sessions_by_age(spark: SparkSession, source: str) -> DataFrame:
    """Filter sessions using only each task's age range."""
    return _sessions_matching_filter(spark, source, "age")


def sessions_by_profession(spark: SparkSession, source: str) -> DataFrame:
    """Filter sessions using only each task's list of occupations."""
    return _sessions_matching_filter(spark, source, "professional")


def sessions_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Filter sessions using only each task's list of cities."""
    return _sessions_matching_filter(spark, source, "city")


def sessions_by_sex(spark: SparkSession, source: str) -> DataFrame:
    """Filter sessions using only each task's ``sex`` parameter."""
    return _sessions_matching_filter(spark, source, "sex")


def sessions_by_keyword(spark: SparkSession, source: str) -> DataFrame:
    """Filter sessions using only each task's list of keywords."""
    return _sessions_matching_filter(spark, source, "keywords")


def sessions_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Filter sessions using only each task's list of clicked categories."""
    return _sessions_matching_filter(spark, source, "categories")
