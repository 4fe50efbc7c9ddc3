"""Estimates distinct user and session counts using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from shoptrail.operators.mentions import TOP_SIZE, count_mentions, popularity_order
from shoptrail.operators.selection import Selection
from shoptrail.sources.tables import read_log, read_tasks, create_small_df
from shoptrail.sources.tasks import Task, run_for_all_tasks
from shoptrail.storage.scratch import materialize, resolve_output_folder

# Sketches have 2**14 entries, which gives a standard error of about 0.8%.
SKETCH_BITS = 14

_SKETCHED_COLUMNS = {"users": "user_id", "sessions": "session_id"}


def _hash_id(name: str) -> Column:
    """Hash non-null IDs so that empty strings are counted. Sketches would otherwise skip them like nulls."""
    return when(col(name).isNotNull(), xxhash64(name))


def daily_sketches(log: DataFrame) -> DataFrame:
    """Return one row per ``date`` string with HyperLogLog sketches of its ``users`` and ``sessions``."""
    sketches = (
        hll_sketch_agg(_hash_id(column), SKETCH_BITS).alias(name)
        for name, column in _SKETCHED_COLUMNS.items()
    )
    return log.where(col("date").isNotNull()).groupBy("date").agg(*sketches)


def estimate_task_reach(sketches: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Estimate the distinct users and sessions in each task's date range using only the daily sketches."""
    selection = Selection(tasks)
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCHED_COLUMNS
    )
    ranges = create_small_df(
        sketches.sparkSession,
        [
            (selection.range_id(task), task.task_id, task.start_date, task.end_date)
            for task in tasks
        ],
        "range_id int, task_id long, start_date date, end_date date",
    )
    reach = selection.by_range(sketches).groupBy("range_id").agg(*estimates)
    return ranges.join(reach, "range_id", "left").drop("range_id").fillna(0)


def approx_task_reach(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct users and sessions in each task's date range."""
    path = f"{resolve_output_folder(spark, output)}/daily_reach_sketch"
    sketches = daily_sketches(read_log(spark, source))
    sketches.write.mode("overwrite").parquet(path)
    stored_sketches = spark.read.schema(sketches.schema).parquet(path)
    return run_for_all_tasks(
        read_tasks(spark, source),
        lambda tasks: estimate_task_reach(stored_sketches, tasks),
    )


def audience_overlap(log: DataFrame, top_n: int = TOP_SIZE) -> DataFrame:
    """For each pair of top categories, estimate how many users clicked either and both, using theta sketches."""
    top_categories = materialize(
        count_mentions(log)
        .orderBy(*popularity_order())
        .limit(top_n)
        .select("category_id")
    )
    clicks = log.select(col("click_category_id").alias("category_id"), "user_id")
    audiences = (
        clicks.join(broadcast(top_categories), "category_id")
        .unionByName(top_categories, allowMissingColumns=True)
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )
    pairs = (
        audiences.agg(collect_list(struct("category_id", "users")).alias("leaders"))
        .withColumn("a", explode("leaders"))
        .select("a", explode("leaders").alias("b"))
        .where(col("a.category_id") < col("b.category_id"))
    )
    union_size = theta_sketch_estimate(theta_union("a.users", "b.users", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return pairs.select(
        col("a.category_id").alias("category_a"),
        col("b.category_id").alias("category_b"),
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )


def approx_category_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the pairwise audience overlap of the top ten categories."""
    return audience_overlap(read_log(spark, source))
