"""Data quality checks and deduplication for the action log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shoptrail.functions.actions import (
    action_time,
    is_click,
    is_order,
    is_payment,
    is_search,
    log_date,
)
from shoptrail.functions.lists import has_junk
from shoptrail.functions.logic import any_of, sums, sum_columns
from shoptrail.operators.sessions import with_profiles
from shoptrail.operators.task_size import limit_task_size
from shoptrail.schemas import ACTION_COLUMNS, ID_LIST_COLUMNS
from shoptrail.sources.tables import read_log, read_users
from shoptrail.storage.files import read_or_empty
from shoptrail.storage.scratch import materialize, resolve_output_folder

COLLAPSED_LOG = "collapsed_action"


def count_defects(log: DataFrame, users: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per log date. A row can fail multiple checks."""
    row_count, time = col("count"), col("time")
    action_type_count = sum_columns(
        flag.cast("int") for flag in (is_search(), is_click(), is_order(), is_payment())
    )
    metrics = {
        "row_count": row_count,
        "no_session": when(col("session_id").isNull(), row_count),
        "no_user": when(col("user_id").isNull(), row_count),
        "unknown_user": when(col("user_id").isNotNull(), row_count),
        "bad_time": when(time.isNull(), row_count),
        "late_rows": when(time.cast("date") < col("log_date"), row_count),
        "bad_lists": when(
            any_of(has_junk(col(name)) for name in ID_LIST_COLUMNS), row_count
        ),
        "several_kinds": when(action_type_count > 1, row_count),
        "repeated_rows": row_count - 1,
    }
    user_metrics = (
        log.groupBy(log.columns)
        .count()
        .withColumns({"log_date": log_date(), "time": action_time()})
        .groupBy("log_date", "user_id")
        .agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
    )
    # Every row with a user_id initially counts as unknown, so the user join can run on the much smaller daily aggregate.
    return (
        with_profiles(user_metrics, users, "left")
        .withColumn("unknown_user", when(col("known").isNull(), col("unknown_user")))
        .groupBy("log_date")
        .agg(*sums(*metrics))
        .fillna(0)
    )


def action_log_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the defects that would distort task results, per log date. Rows without a valid date form one group."""
    log = read_log(spark, source)
    with limit_task_size(log):
        return materialize(count_defects(log, read_users(spark, source)))


def deduplicate_actions(log: DataFrame) -> DataFrame:
    """Deduplicate actions and count their ``copies``. Keep the earliest date, as a resend can be logged a day later."""
    deduplicated = log.groupBy(*ACTION_COLUMNS).agg(
        F.min("date").alias("log_date"), count("*").alias("copies")
    )
    return deduplicated.select("log_date", *ACTION_COLUMNS, "copies")


def collapse_resent_actions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the deduplicated log. Resent rows would otherwise inflate step lengths and category counts."""
    log = read_log(spark, source)
    path = f"{resolve_output_folder(spark, output)}/{COLLAPSED_LOG}"
    deduplicated = deduplicate_actions(log)
    with limit_task_size(log):
        deduplicated.write.mode("overwrite").parquet(path)
    return read_or_empty(spark, path, deduplicated.schema)
