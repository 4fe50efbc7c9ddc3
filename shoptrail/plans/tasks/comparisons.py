"""Compare task results against the shop-wide baseline, the previous period and point-in-time user profiles."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    sqrt,
    try_divide,
)

from shoptrail.functions.actions import is_click
from shoptrail.functions.logic import sums
from shoptrail.operators.accounts import with_profile_at_start
from shoptrail.operators.mentions import TOP_SIZE
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.selection import Selection
from shoptrail.plans.tasks.analysis import Analysis, run_stage_for_all_tasks
from shoptrail.sources.tables import read_user_changes
from shoptrail.sources.tasks import Task, create_task_id_df
from shoptrail.storage.scratch import materialize


def _with_task_totals(counts: DataFrame, name: str) -> DataFrame:
    """Sum column ``name`` per task and category, and add the task-level total as ``all_<name>``."""
    totals = materialize(counts.groupBy("task_id", "category_id").agg(*sums(name)))
    return totals.join(
        broadcast(totals.groupBy("task_id").agg(F.sum(name).alias(f"all_{name}"))),
        "task_id",
    )


def _distinctive_categories(analysis: Analysis) -> DataFrame:
    selection = analysis.selection
    daily_clicks = (
        analysis.log.where(is_click())
        .groupBy("date", col("click_category_id").alias("category_id"))
        .agg(count("*").alias("shop_clicks"))
    )
    baseline = _with_task_totals(
        selection.by_task(selection.by_range(daily_clicks)), "shop_clicks"
    )
    observed = col("click_count")
    expected = col("expected_clicks")
    scored = (
        _with_task_totals(analysis.category_counts, "click_count")
        .join(baseline, ["task_id", "category_id"])
        .withColumn(
            "expected_clicks",
            col("shop_clicks") / col("all_shop_clicks") * col("all_click_count"),
        )
        .where(observed > expected)
        .select(
            "task_id",
            "category_id",
            observed,
            expected,
            ((observed - expected) / sqrt(expected)).alias("surprise"),
        )
    )
    return top_per_group(
        scored,
        ["task_id"],
        [desc("surprise"), "category_id"],
        TOP_SIZE,
        "category_rank",
    )


def distinctive_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten categories per task whose clicks most exceed the shop-wide baseline for the same dates.

    Rankings by raw count are similar across segments. ``surprise`` is the Pearson residual (excess clicks
    in standard deviations), so a rare category does not rank first on only a few clicks.
    """
    return run_stage_for_all_tasks(spark, source, _distinctive_categories)


def _previous_period(task: Task) -> Task:
    """Return a copy of the task shifted to the immediately preceding period of equal length."""
    start_ordinal = task.start_date.toordinal()
    end_ordinal = task.end_date.toordinal()
    period_days = max(end_ordinal - start_ordinal + 1, 0)
    start_date, end_date = (
        date.fromordinal(max(day - period_days, 1))
        for day in (start_ordinal, end_ordinal)
    )
    return replace(task, start_date=start_date, end_date=end_date)


def _top_category_growth(analysis: Analysis) -> DataFrame:
    previous_analysis = Analysis(
        analysis.log,
        analysis.users,
        [_previous_period(task) for task in analysis.tasks],
    )
    previous_clicks = previous_analysis.category_counts.select(
        "task_id", "category_id", col("click_count").alias("clicks_before")
    )
    return (
        analysis.top_categories.select(
            "task_id", "category_id", "category_rank", "click_count"
        )
        .join(previous_clicks, ["task_id", "category_id"], "left")
        .fillna({"clicks_before": 0})
        .withColumn("growth", try_divide("click_count", "clicks_before") - 1)
    )


def top_category_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return period-over-period click growth for each task's top categories, using the same filters in both periods."""
    return run_stage_for_all_tasks(spark, source, _top_category_growth)


def profile_drift(
    log: DataFrame, users: DataFrame, user_changes: DataFrame, selection: Selection
) -> DataFrame:
    """Count sessions per task that match on the user snapshot, on the profile as of session start, and on only one."""
    sessions = materialize(selection.sessions(log))
    snapshot_matches = selection.passing(sessions, users).select(
        "task_id", "session_id", lit(True).alias("snapshot")
    )
    historic_matches = selection.meeting(
        with_profile_at_start(sessions, users, user_changes)
    ).select("task_id", "session_id", lit(True).alias("historic"))
    return (
        snapshot_matches.join(historic_matches, ["task_id", "session_id"], "full")
        .unionByName(
            create_task_id_df(log.sparkSession, selection.tasks),
            allowMissingColumns=True,
        )
        .groupBy("task_id")
        .agg(
            count("snapshot").alias("snapshot_sessions"),
            count("historic").alias("historic_sessions"),
            count_if(col("historic") & isnull("snapshot")).alias("missed_sessions"),
            count_if(col("snapshot") & isnull("historic")).alias("wrongly_included"),
        )
    )


def tasks_on_historic_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Rerun each task's filters on point-in-time user profiles to count sessions the snapshot misclassifies."""
    user_changes = read_user_changes(spark, source)
    return run_stage_for_all_tasks(
        spark,
        source,
        lambda analysis: profile_drift(
            analysis.log, analysis.users, user_changes, analysis.selection
        ),
    )
