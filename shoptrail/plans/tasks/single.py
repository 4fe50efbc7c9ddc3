"""Runs one task and stores its results as Parquet.

Every job looks up the task first, so an unknown or unrunnable task fails before anything is written.
``task_id`` defaults to the runnable task with the lowest id. Rerunning a job, even after an
interruption, overwrites that task's rows and leaves other tasks' rows unchanged.

Set ``typed_log`` to an output folder of ``load_action_log`` to read its typed table instead of the raw log.
Jobs that store detail rows do not accept it, because detail rows preserve the raw text.
"""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from shoptrail.functions.clock import hour_label
from shoptrail.functions.logic import sums
from shoptrail.operators.mentions import (
    rank_top_categories,
    leading_sessions,
    ranking_as_text,
)
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.sampling import SAMPLE_SIZE, SEED, sampling_order
from shoptrail.plans.tasks.analysis import Settings, store_results
from shoptrail.plans.upkeep.typed_log import read_typed_log
from shoptrail.schemas import (
    RESULT_SCHEMAS,
    SESSION_DETAIL,
    SESSION_SAMPLE,
    SESSION_STATS,
    TOP_CATEGORIES,
    TOP_SESSIONS,
)
from shoptrail.sources.tables import read_log, read_tasks, read_users
from shoptrail.sources.tasks import find_task
from shoptrail.storage.results import result_tables
from shoptrail.storage.scratch import resolve_output_folder


def _run_task(
    spark: SparkSession,
    source: str,
    output: str | None,
    task_id: int | None,
    names: Iterable[str],
    seed: int = SEED,
    typed_log: str | None = None,
) -> dict[str, DataFrame]:
    """Writes the task's rows to the named result tables and reads them back."""
    task = find_task(read_tasks(spark, source), task_id)
    log = (
        read_log(spark, source)
        if typed_log is None
        else read_typed_log(spark, typed_log)
    )
    users = read_users(spark, source)
    all_tables = result_tables(spark, resolve_output_folder(spark, output))
    tables = {name: all_tables[name] for name in names}
    store_results(log, users, [task], tables, Settings(seed=seed))
    return {name: table.read([task.task_id]) for name, table in tables.items()}


def top_session_detail(results: Mapping[str, DataFrame]) -> DataFrame:
    """Returns the stored detail rows for one task's top sessions (at most 100 sessions)."""
    detail = results[SESSION_DETAIL]
    top_sessions = broadcast(results[TOP_SESSIONS])
    return detail.join(top_sessions, ["task_id", "session_id"], "left_semi").select(
        detail.columns
    )


def summarise_results(
    results: Mapping[str, DataFrame], **dfs_to_count: DataFrame
) -> DataFrame:
    """Returns one row of summary metrics per stored task, including its row count in each of ``dfs_to_count``."""
    one = lit(1)
    metric_dfs = [
        results[SESSION_STATS].select("task_id", "session_count"),
        results[SESSION_SAMPLE].select("task_id", one.alias("sampled_sessions")),
        results[TOP_CATEGORIES],
        results[TOP_SESSIONS].select(
            "task_id",
            one.alias("top_session_rows"),
            col("click_count").alias("top_session_clicks"),
        ),
        *(df.select("task_id", one.alias(name)) for name, df in dfs_to_count.items()),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("task_id")
        .agg(
            *sums("session_count", "sampled_sessions"),
            ranking_as_text().alias("top_category_ids"),
            *sums("top_session_rows", "top_session_clicks", *dfs_to_count),
        )
        .fillna(0)
    )


def run_task(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    task_id: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Writes all five result tables for a task and returns one row of summary metrics read back from them."""
    results = _run_task(spark, source, output, task_id, RESULT_SCHEMAS, seed)
    return summarise_results(
        results,
        top_detail_rows=top_session_detail(results),
        detail_rows=results[SESSION_DETAIL],
    )


def session_stats_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    task_id: int | None = None,
    typed_log: str | None = None,
) -> DataFrame:
    """Stores and returns the distribution of a task's sessions over nine visit-length and six step-length buckets."""
    return _run_task(
        spark, source, output, task_id, [SESSION_STATS], typed_log=typed_log
    )[SESSION_STATS]


def session_sample_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    task_id: int | None = None,
    seed: int = SEED,
    typed_log: str | None = None,
) -> DataFrame:
    """Stores and returns a random sample of up to 100 of a task's sessions, proportionally stratified by hour."""
    sample = _run_task(
        spark, source, output, task_id, [SESSION_SAMPLE], seed, typed_log
    )[SESSION_SAMPLE]
    with_start_hour = sample.withColumn("start_hour", hour_label(col("start_time")))
    ranked = top_per_group(
        with_start_hour, ["start_hour"], sampling_order(seed), SAMPLE_SIZE, "draw_no"
    )
    return ranked.select(
        "task_id", "start_hour", "draw_no", *sample.drop("task_id").columns
    )


def top_categories(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    task_id: int | None = None,
    typed_log: str | None = None,
) -> DataFrame:
    """Stores and returns the top ten categories in a task's sessions, ranked by clicks, orders and payments."""
    categories = _run_task(
        spark, source, output, task_id, [TOP_CATEGORIES], typed_log=typed_log
    )[TOP_CATEGORIES]
    return rank_top_categories(categories, ["task_id"])


def top_sessions_per_category(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    task_id: int | None = None,
    typed_log: str | None = None,
) -> DataFrame:
    """Stores and returns the top ten sessions by click count in each of a task's top ten categories."""
    return leading_sessions(
        _run_task(spark, source, output, task_id, [TOP_SESSIONS], typed_log=typed_log)[
            TOP_SESSIONS
        ]
    )


def session_detail_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    task_id: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Stores every action of a task's sampled and top sessions, and returns the top sessions' actions."""
    return top_session_detail(
        _run_task(spark, source, output, task_id, [SESSION_DETAIL, TOP_SESSIONS], seed)
    )
