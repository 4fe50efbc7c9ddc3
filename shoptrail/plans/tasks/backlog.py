"""Process the task backlog in batches that share a pass over the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail import schemas
from shoptrail.plans.tasks.analysis import store_results
from shoptrail.plans.tasks.single import summarise_results
from shoptrail.sources.tables import read_log, read_tasks, read_users
from shoptrail.sources.tasks import (
    TASKS_PER_PASS,
    decode_tasks,
    task_batches,
    create_task_id_df,
)
from shoptrail.storage.files import read_or_empty
from shoptrail.storage.results import result_tables
from shoptrail.storage.scratch import resolve_output_folder

FINISHED = "finished_task"
REJECTED = "rejected_task"

_FINISHED_SCHEMA = schemas.schema_of(task_id=schemas.LONG)


def run_task_backlog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tasks_per_pass: int = TASKS_PER_PASS,
) -> DataFrame:
    """Run all pending tasks and return every task's outcome and summary metrics.

    Invalid tasks are written to ``rejected_task`` with the reason and do not block other tasks. A task is
    recorded in ``finished_task`` only after all five of its results are written, so a restart skips
    completed tasks and overwrites partial results.
    """
    tasks = read_tasks(spark, source)
    log = read_log(spark, source)
    users = read_users(spark, source)
    output = resolve_output_folder(spark, output)
    tables = result_tables(spark, output)

    rejected = decode_tasks(tasks).where(~col("runnable")).select("task_id", "problem")
    rejected.write.mode("overwrite").parquet(f"{output}/{REJECTED}")

    finished_ids = read_or_empty(spark, f"{output}/{FINISHED}", _FINISHED_SCHEMA)
    for batch in task_batches(
        tasks.join(finished_ids, "task_id", "left_anti"), tasks_per_pass
    ):
        store_results(log, users, batch, tables)
        create_task_id_df(spark, batch).write.mode("append").parquet(
            f"{output}/{FINISHED}"
        )

    rejected_ids = read_or_empty(spark, f"{output}/{REJECTED}", rejected.schema).select(
        "task_id"
    )
    runnable_ids = tasks.select("task_id").join(rejected_ids, "task_id", "left_anti")
    metrics = summarise_results({name: table.read() for name, table in tables.items()})
    completed = runnable_ids.withColumn("outcome", lit("done")).join(metrics, "task_id")
    return completed.unionByName(
        rejected_ids.withColumn("outcome", lit("rejected")), allowMissingColumns=True
    )


def _rebuild_result_table(
    spark: SparkSession, source: str, output: str | None, table_name: str
) -> DataFrame:
    """Recompute one result table for all runnable tasks, including finished ones, and read it back."""
    log = read_log(spark, source)
    users = read_users(spark, source)
    table = result_tables(spark, resolve_output_folder(spark, output))[table_name]
    for batch in task_batches(read_tasks(spark, source)):
        store_results(log, users, batch, {table_name: table})
    return table.read()


def rebuild_session_stats(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the session length distributions for all runnable tasks."""
    return _rebuild_result_table(spark, source, output, schemas.SESSION_STATS)


def rebuild_session_samples(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the session samples for all runnable tasks."""
    return _rebuild_result_table(spark, source, output, schemas.SESSION_SAMPLE)


def rebuild_session_details(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the actions of the sampled and top sessions for all runnable tasks."""
    return _rebuild_result_table(spark, source, output, schemas.SESSION_DETAIL)


def rebuild_top_categories(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the top categories for all runnable tasks."""
    return _rebuild_result_table(spark, source, output, schemas.TOP_CATEGORIES)


def rebuild_top_sessions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the top sessions per top category for all runnable tasks."""
    return _rebuild_result_table(spark, source, output, schemas.TOP_SESSIONS)
