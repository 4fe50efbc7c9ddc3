"""Incrementally maintain the results of a single task from the log stream.

A session can start matching the task's filters long after its first action, and can stop matching when a smaller
``user_id`` arrives. Every in-range session is therefore retained in the streaming state, and late rows are never
dropped. Each batch updates the stored totals by retracting its sessions' previous contributions and adding the new ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
)

from shoptrail.functions.buckets import BUCKETS
from shoptrail.functions.logic import sums
from shoptrail.operators.distribution import to_histograms, bucket_counts
from shoptrail.operators.mentions import COUNTS, rank_top_categories, mentions
from shoptrail.operators.selection import Selection, session_merge_aggregates
from shoptrail.operators.sessions import with_visit_length
from shoptrail.schemas import LOG, LONG, TEXT, TOP_CATEGORIES, schema_of
from shoptrail.sources.tables import read_tasks, read_users, stream_table
from shoptrail.sources.tasks import Task, find_task
from shoptrail.storage.batch_table import BatchTable
from shoptrail.storage.results import TaskTable, result_tables
from shoptrail.storage.scratch import MaterializeFn, resolve_output_folder
from shoptrail.streaming.keyed_state import run_with_state
from shoptrail.streaming.runner import CATCH_UP, StreamOptions

_HISTOGRAM_SCHEMA = schema_of(
    task_id=LONG, measure=TEXT, bucket=TEXT, session_count=LONG, total_sessions=LONG
)

# Per-session state schema.
_SESSION_FACTS_SCHEMA = """
    user_id long, start_time timestamp_ntz, end_time timestamp_ntz, step_length long, keyword_hits long,
    category_hits long
"""
_MENTIONS_SCHEMA = "mentions array<struct<category_id: long, click_count: long, order_count: long, pay_count: long>>"


def _create_totals_table(
    spark: SparkSession, folder: str, keys: Sequence[str], counts: Sequence[str]
) -> BatchTable:
    """Create a table that sums the ``counts`` columns by ``keys`` across batches."""
    schema = ", ".join(f"{name} long" for name in (*keys, *counts))
    return BatchTable(
        spark,
        f"{folder}/total",
        schema,
        lambda rows: rows.groupBy(*keys).agg(*sums(*counts)),
    )


def _with_mentions(
    sessions: DataFrame, before: DataFrame, rows: DataFrame
) -> DataFrame:
    previous_mentions = before.select("session_id", inline("mentions"))
    all_mentions = previous_mentions.union(
        mentions(rows).select(previous_mentions.columns)
    )
    counts = all_mentions.groupBy("session_id", "category_id").agg(*sums(*COUNTS))
    session_mentions = counts.groupBy("session_id").agg(
        collect_list(struct("category_id", *COUNTS)).alias("mentions")
    )
    return sessions.join(session_mentions, "session_id", "left")


def _stream_session_changes(
    spark: SparkSession,
    source: str,
    task: Task,
    state: str,
    folder: str,
    count: Callable[[int, DataFrame], None],
    options: StreamOptions,
) -> None:
    """Call ``count`` with each batch ID and the versions of the batch's updated sessions that match the task's filters.
    The ``sign`` column is -1 for previous versions (retractions) and 1 for current versions.
    """
    selection = Selection([task])
    users = read_users(spark, source)

    def update_state(
        batch_id: int, rows: DataFrame, before: DataFrame, materialize: MaterializeFn
    ) -> DataFrame:
        facts = before.drop("mentions")
        after = (
            facts.union(selection.steps(rows).select(facts.columns))
            .groupBy("session_id")
            .agg(*session_merge_aggregates())
        )
        after = materialize(
            _with_mentions(after, before, rows)
            if "mentions" in before.columns
            else after
        )
        session_changes = before.withColumn("sign", lit(-1)).unionByName(
            after.withColumn("sign", lit(1))
        )
        count(batch_id, selection.passing(with_visit_length(session_changes), users))
        return after

    log = selection.in_any_range(
        stream_table(spark, source, LOG, options.files_per_batch)
    )
    unused_cols = "page_id", "click_product_id", "order_product_ids", "pay_product_ids"
    session_actions = log.where(isnotnull("session_id")).drop(*unused_cols)
    run_with_state(
        session_actions,
        lambda rows: rows.select("session_id"),
        state,
        folder,
        update_state,
        options,
    )


def stream_task_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
    task_id: int | None = None,
) -> DataFrame:
    """Incrementally update a task's stored visit-length and step-length histograms, and return them."""
    task = find_task(read_tasks(spark, source), task_id)
    output = resolve_output_folder(spark, output)
    job_dir = f"{output}/live_report/{task.task_id}"
    totals = _create_totals_table(
        spark,
        job_dir,
        ["task_id"],
        ["total_sessions", *(bucket.name for bucket in BUCKETS)],
    )
    report = TaskTable(spark, f"{output}/session_length_histogram", _HISTOGRAM_SCHEMA)

    def update_histograms(batch_id: int, session_changes: DataFrame) -> None:
        totals.add(batch_id, bucket_counts(session_changes, [task], col("sign")))
        report.replace(to_histograms(totals.read()), [task.task_id])

    _stream_session_changes(
        spark, source, task, _SESSION_FACTS_SCHEMA, job_dir, update_histograms, options
    )
    return report.read([task.task_id])


def stream_task_top_categories(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions = CATCH_UP,
    task_id: int | None = None,
) -> DataFrame:
    """Incrementally update a task's rows in ``top10_category``, and return them with their ranks."""
    task = find_task(read_tasks(spark, source), task_id)
    output = resolve_output_folder(spark, output)
    job_dir = f"{output}/live_categories/{task.task_id}"
    totals = _create_totals_table(spark, job_dir, ["task_id", "category_id"], COUNTS)
    ranking = result_tables(spark, output)[TOP_CATEGORIES]

    def update_ranking(batch_id: int, session_changes: DataFrame) -> None:
        delta_cols = (F.sum(col(name) * col("sign")).alias(name) for name in COUNTS)
        category_mentions = session_changes.select(
            "task_id", "sign", inline("mentions")
        )
        totals.add(
            batch_id,
            category_mentions.groupBy("task_id", "category_id").agg(*delta_cols),
        )
        ranking.replace(
            rank_top_categories(
                totals.read().where(greatest(*COUNTS) > 0), ["task_id"]
            ),
            [task.task_id],
        )

    _stream_session_changes(
        spark,
        source,
        task,
        f"{_SESSION_FACTS_SCHEMA}, {_MENTIONS_SCHEMA}",
        job_dir,
        update_ranking,
        options,
    )
    return rank_top_categories(ranking.read([task.task_id]), ["task_id"])
