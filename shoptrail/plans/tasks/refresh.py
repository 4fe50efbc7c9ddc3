"""Recomputes stored results only for tasks whose date range received late-arriving actions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from shoptrail.functions.logic import sums
from shoptrail.operators.mentions import ranking_as_text
from shoptrail.operators.selection import Selection
from shoptrail.operators.task_size import double_shuffle_partitions
from shoptrail.operators.versions import LATE, after_late_actions, before_late_actions
from shoptrail.plans.tasks.analysis import Analysis, Stages, store_results
from shoptrail.schemas import SESSION_STATS, TOP_CATEGORIES
from shoptrail.sources.feed import parse_deduplicated_actions
from shoptrail.sources.tables import (
    read_feed,
    read_log,
    read_tasks,
    read_users,
    create_small_df,
)
from shoptrail.sources.tasks import Task, run_for_all_tasks, task_batches
from shoptrail.storage.results import TaskTable, result_tables
from shoptrail.storage.scratch import (
    MaterializeFn,
    materialize,
    resolve_output_folder,
    scratch_tables,
)


def count_late_actions(late_actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Counts ``late_actions`` per stale task: late rows with a session id and a date in the task's range."""
    selection = Selection(tasks)
    daily_counts = (
        late_actions.where(col("session_id").isNotNull())
        .groupBy("date")
        .agg(count("*").alias("late_actions"))
    )
    return (
        selection.by_task(selection.by_range(daily_counts))
        .groupBy("task_id")
        .agg(*sums("late_actions"))
    )


def refresh(
    log: DataFrame,
    late_actions: DataFrame,
    users: DataFrame,
    tasks: DataFrame,
    tables: Mapping[str, TaskTable],
    precomputed_stages: Stages | None = None,
) -> dict[int, int]:
    """Overwrites the results of stale tasks, recomputed over the union of the log and the late actions.

    Reuses any ``precomputed_stages`` of that analysis. Returns the late action count for each stale task.
    """
    complete_log = log.unionByName(late_actions.select(log.columns))
    late_counts = {}
    for batch in task_batches(tasks):
        late_counts |= {
            row.task_id: row.late_actions
            for row in count_late_actions(late_actions, batch).collect()
        }
        if stale_tasks := [task for task in batch if task.task_id in late_counts]:
            store_results(
                complete_log, users, stale_tasks, tables, at_hand=precomputed_stages
            )
    return late_counts


def _build_versioned_stages(
    log: DataFrame,
    late_actions: DataFrame,
    users: DataFrame,
    tasks: Sequence[Task],
    materialize_fn: MaterializeFn,
) -> Stages:
    """Builds stages covering both before and after the late actions. Only affected sessions are evaluated twice."""
    flagged_log = log.withColumn(LATE, lit(False)).union(
        late_actions.select(*log.columns, lit(True))
    )
    analysis = Analysis(
        flagged_log,
        users,
        tasks,
        shared=["passing"],
        keep=materialize_fn,
        versioned=True,
    )
    with double_shuffle_partitions(flagged_log):
        return Stages(analysis.passing, materialize_fn(analysis.category_counts))


def _summary_metrics(tables: Mapping[str, TaskTable], suffix: str) -> DataFrame:
    counts = (
        tables[SESSION_STATS]
        .read()
        .select("task_id", col("session_count").alias(f"sessions_{suffix}"))
    )
    rankings = (
        tables[TOP_CATEGORIES]
        .read()
        .groupBy("task_id")
        .agg(ranking_as_text().alias(f"top_{suffix}"))
    )
    return counts.join(rankings, "task_id", "left")


def refresh_stale_tasks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stores each task's stats and ranking from the log, refreshes them from the feed, and compares both versions."""
    tasks = read_tasks(spark, source)
    log = read_log(spark, source)
    users = read_users(spark, source)
    late_actions = materialize(parse_deduplicated_actions(read_feed(spark, source)))
    all_tables = result_tables(spark, resolve_output_folder(spark, output))
    tables = {name: all_tables[name] for name in (SESSION_STATS, TOP_CATEGORIES)}

    def store_and_refresh(batch: Sequence[Task]) -> DataFrame:
        if not batch:
            return _summary_metrics(tables, "before").withColumn(
                "late_actions", lit(0).cast("long")
            )
        in_batch = col("task_id").isin([task.task_id for task in batch])
        with scratch_tables(spark) as materialize_fn:
            stages = _build_versioned_stages(
                log, late_actions, users, batch, materialize_fn
            )
            store_results(
                log, users, batch, tables, at_hand=stages.where(before_late_actions())
            )
            metrics_before = materialize(
                _summary_metrics(tables, "before").where(in_batch)
            )
            late_counts = refresh(
                log,
                late_actions,
                users,
                tasks.where(in_batch),
                tables,
                stages.where(after_late_actions()),
            )
        return metrics_before.join(
            create_small_df(
                spark, late_counts.items(), "task_id long, late_actions long"
            ),
            "task_id",
            "left",
        )

    refreshed = run_for_all_tasks(tasks, store_and_refresh)
    # The tables may also contain tasks from earlier runs, whose rows are unchanged.
    filled_before_columns = {
        f"{name}_before": when(
            isnull("sessions_before"), col(f"{name}_after")
        ).otherwise(col(f"{name}_before"))
        for name in ("sessions", "top")
    }
    return (
        _summary_metrics(tables, "after")
        .join(refreshed, "task_id", "left")
        .withColumns(filled_before_columns)
        .fillna({"late_actions": 0})
        .withColumn("stale", col("late_actions") > 0)
        .select(
            "task_id",
            "late_actions",
            "stale",
            "sessions_before",
            "sessions_after",
            "top_before",
            "top_after",
        )
    )
