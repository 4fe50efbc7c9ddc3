"""End-to-end nightly warehouse pipeline over a single action table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shoptrail.functions.logic import sums
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.selection import Selection
from shoptrail.operators.task_size import limit_task_size
from shoptrail.plans.tasks.analysis import store_results
from shoptrail.plans.tasks.single import summarise_results
from shoptrail.plans.upkeep.accounts import UserTable
from shoptrail.plans.upkeep.action_table import ActionTable
from shoptrail.plans.upkeep.day_files import TARGET_FILE_BYTES
from shoptrail.schemas import SESSION_DETAIL, TOP_SESSIONS
from shoptrail.sources.tables import (
    read_feed,
    read_log,
    read_tasks,
    read_user_changes,
    read_users,
)
from shoptrail.sources.tasks import (
    Task,
    run_for_all_tasks,
    task_batches,
    create_task_id_df,
)
from shoptrail.storage.results import result_tables
from shoptrail.storage.scratch import materialize, resolve_output_folder


def _count_actions_in_range(
    daily_counts: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    selection = Selection(tasks)
    task_counts = selection.by_task(
        selection.by_range(daily_counts.withColumnRenamed("count", "action_rows"))
    )
    zero_counts = create_task_id_df(daily_counts.sparkSession, tasks).withColumn(
        "action_rows", lit(0)
    )
    return (
        zero_counts.union(task_counts.select(zero_counts.columns))
        .groupBy("task_id")
        .agg(*sums("action_rows"))
    )


def run_nightly_cycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Ingest the feed, apply account changes, erase closed accounts, compact small files and rerun every task.

    The first run bootstraps the tables from the log and the user snapshot. Each stage is idempotent and starts only
    after the previous one succeeds, so an interrupted run is recovered by rerunning it. Returns summary metrics for
    each runnable task, read back from the stored tables.
    """
    folder = resolve_output_folder(spark, output)
    tasks = read_tasks(spark, source)
    actions = ActionTable(spark, folder)
    users = UserTable(spark, folder)
    results = result_tables(spark, folder)

    if not actions.holds_log():
        actions.load(read_log(spark, source))
    actions.add_feed(read_feed(spark, source))

    users.load(read_users(spark, source))
    users.apply(read_user_changes(spark, source))
    users.rewrite()

    actions.erase(users.closed(), file_bytes)
    actions.compact(file_bytes=file_bytes)

    log = actions.active.log().union(actions.archive.log())
    daily_counts = materialize(actions.rows_per_date())
    with limit_task_size(
        log, shuffled_rows=daily_counts.agg(F.sum("count")).first()[0] or 0
    ):
        for batch in task_batches(tasks):
            store_results(log, users.read(), batch, results)

    result_dfs = {name: table.read() for name, table in results.items()}
    top_detail = lookup_join(
        result_dfs[SESSION_DETAIL],
        result_dfs[TOP_SESSIONS],
        ["task_id", "session_id"],
        "left_semi",
    )
    metrics = summarise_results(result_dfs, top_detail_rows=top_detail).drop(
        "top_session_rows"
    )
    return run_for_all_tasks(
        tasks, lambda batch: _count_actions_in_range(daily_counts, batch)
    ).join(metrics, "task_id")
