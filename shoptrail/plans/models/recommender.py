"""Recommend categories to users with item-based collaborative filtering on clicks.

The model is a sparse table of weights from each category to its nearest neighbours. It is trained with a tiled
self-join of user histories and applied with a join, so it scales to any number of categories.
"""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log1p,
    sequence,
)

from shoptrail.functions.clock import start_of_day
from shoptrail.operators.joins import fits_broadcast, join_in_tiles, lookup_join
from shoptrail.operators.ranking import rank_all, top_per_group
from shoptrail.operators.sessions import timed_actions
from shoptrail.operators.skew import shuffle_partitions
from shoptrail.operators.task_size import limit_task_size
from shoptrail.plans.models import DEFAULT_CUTOFF
from shoptrail.sources.tables import read_log
from shoptrail.storage.files import overwrite_table
from shoptrail.storage.scratch import materialize, resolve_output_folder, scratch_tables

# Sums use integer multiples of 1 / _FIXED_POINT_SCALE, so totals and ties do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24

# Shrinks a category's weights toward zero by adding this multiple of the mean evidence to the denominator.
SHRINKAGE = 1.0

# Target number of history rows per scoring task. Each row fans out to all neighbours of its category.
_HISTORY_PER_TASK = 100_000


def click_history(log: DataFrame, cutoff: date) -> DataFrame:
    """Return each user's ``interest`` per category: the log-scaled count of their clicks before the cutoff."""
    return (
        timed_actions(log, "user_id", "click_category_id")
        .where(col("time") < start_of_day(cutoff))
        .groupBy("user_id", col("click_category_id").alias("category_id"))
        .agg(log1p(count("*")).alias("interest"))
    )


def _count_categories_per_user(history: DataFrame) -> DataFrame:
    return history.groupBy("user_id").agg(count("*").alias("seen"))


def fit_weights(history: DataFrame, neighbours: int) -> DataFrame:
    """For each ``category_id``, return the top ``neighbours`` other categories by weighted co-occurrence.

    ``weight`` is the regression slope of interest in the neighbour on interest in the category. Contributions
    are normalized per user, so a shared account that has clicked everything has almost no effect.
    """
    interest = col("interest")
    normalized = lookup_join(
        history, _count_categories_per_user(history), ["user_id"]
    ).withColumn("voice", interest / col("seen") * _FIXED_POINT_SCALE)
    evidence = normalized.groupBy("category_id").agg(
        F.sum(F.ceil(col("voice") * interest)).alias("evidence")
    )
    cooccurrence = (
        join_in_tiles(
            normalized.drop("interest"),
            history.withColumnRenamed("category_id", "other_id"),
            "user_id",
        )
        .where(col("category_id") != col("other_id"))
        .groupBy("category_id", "other_id")
        .agg(F.sum(F.ceil(col("voice") * interest)).alias("together"))
    )
    top_neighbours = top_per_group(
        cooccurrence,
        ["category_id"],
        [desc("together"), "other_id"],
        neighbours,
        "rank",
    )
    weight = col("together") / (
        col("evidence") + SHRINKAGE * evidence.agg(avg("evidence")).scalar()
    )
    return lookup_join(top_neighbours, evidence, ["category_id"]).select(
        "category_id", "other_id", weight.alias("weight")
    )


def recommend_unseen_categories(
    history: DataFrame, weights: DataFrame, popularity: DataFrame, size: int
) -> DataFrame:
    """Return each user's top ``size`` unclicked categories by ``score``, using popularity as tie-breaker and fallback.

    All three inputs should be materialized. If the model can be broadcast, rows are repartitioned by user before the
    join to avoid shuffling its output. Even a user who has clicked everything only fans out to about the model's size.
    """
    can_broadcast = fits_broadcast(
        weights.select("category_id").union(popularity.select("category_id"))
    )

    def join_model(df: DataFrame, model_df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.join(broadcast(model_df), list(keys))
            if can_broadcast
            else lookup_join(df, model_df, keys)
        )

    fallback_ranks = _count_categories_per_user(history).select(
        "user_id", explode(sequence(lit(1), col("seen") + size)).alias("place")
    )
    fallbacks = join_model(fallback_ranks, popularity, "place").select(
        "user_id", "category_id"
    )
    user_categories = history.unionByName(fallbacks, allowMissingColumns=True)
    if can_broadcast:
        num_partitions = max(
            shuffle_partitions(history), ceil(history.count() / _HISTORY_PER_TASK)
        )
        user_categories = user_categories.repartition(num_partitions, "user_id")

    # Unweighted self-loops mark clicked categories for exclusion and keep popular ones as fallback candidates.
    clicked_flags = explode(lit([True, False])).alias("clicked")
    self_loops = popularity.select(
        "category_id", col("category_id").alias("other_id"), clicked_flags
    )
    edges = weights.withColumn("clicked", lit(True)).unionByName(
        self_loops, allowMissingColumns=True
    )
    contribution = coalesce(
        F.ceil(col("interest") * col("weight") * _FIXED_POINT_SCALE),
        -col("clicked").cast("long"),
    )
    scored = (
        join_model(
            user_categories.withColumn("clicked", isnotnull("interest")),
            edges,
            "category_id",
            "clicked",
        )
        .select(
            "user_id", col("other_id").alias("category_id"), contribution.alias("vote")
        )
        .groupBy("user_id", "category_id")
        .agg(
            (F.sum("vote") / _FIXED_POINT_SCALE).alias("score"),
            (F.min("vote") >= 0).alias("is_new"),
        )
        .where("is_new")
    )
    order_by = [desc("score"), "place"]
    ranked = top_per_group(
        join_model(scored, popularity, "category_id"),
        ["user_id"],
        order_by,
        size,
        "rec_rank",
    )
    return ranked.select("user_id", "rec_rank", "category_id", "score")


def recommend_categories(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    size: int = 10,
    neighbours: int = 50,
) -> DataFrame:
    """Train on clicks before the cutoff, save the model, and recommend ``size`` unclicked categories per user."""
    log = read_log(spark, source)
    model_path = f"{resolve_output_folder(spark, output)}/category_recommender"
    with limit_task_size(log), scratch_tables(spark) as save_scratch:
        history = save_scratch(click_history(log, cutoff))
        ranked_categories = rank_all(
            history.groupBy("category_id").count(),
            [desc("count"), "category_id"],
            "place",
        )
        popularity = overwrite_table(
            ranked_categories.select("category_id", "place"), f"{model_path}/popularity"
        )
        weights = overwrite_table(
            fit_weights(history, neighbours), f"{model_path}/weight"
        )
        return materialize(
            recommend_unseen_categories(history, weights, popularity, size)
        )
