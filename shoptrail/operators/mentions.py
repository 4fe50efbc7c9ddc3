"""Count and rank category and product mentions.

A mention is one click, or one occurrence in an order or payment list. Duplicate ids are counted each time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.actions import (
    ACTION_TYPES,
    is_typed,
    log_date,
    ids_by_action_type,
)
from shoptrail.functions.lists import join_with_commas
from shoptrail.functions.logic import sums
from shoptrail.operators.ranking import first_per_group, top_per_group

COUNTS = tuple(f"{action_type}_count" for action_type in ACTION_TYPES)
TOP_SIZE = 10


def mentions(log: DataFrame, subject: str = "category") -> DataFrame:
    """Explode the log to one row per mention, adding ``<subject>_id``, ``kind`` and ``COUNTS`` as 0/1 indicators."""
    type_index = col("_kind")
    return (
        log.select(
            "*",
            posexplode(ids_by_action_type(subject, is_typed(log))).alias(
                "_kind", "_ids"
            ),
        )
        .withColumn(f"{subject}_id", explode("_ids"))
        .withColumn("kind", get(lit(list(ACTION_TYPES)), type_index))
        .withColumns(
            {
                name: (type_index == index).cast("long")
                for index, name in enumerate(COUNTS)
            }
        )
        .drop("_kind", "_ids")
    )


def count_mentions(
    log: DataFrame, *group_cols: str | Column, subject: str = "category"
) -> DataFrame:
    """Compute all three ``COUNTS`` per group and mentioned id in a single pass."""
    return (
        mentions(log, subject).groupBy(*group_cols, f"{subject}_id").agg(*sums(*COUNTS))
    )


def count_daily_mentions(log: DataFrame) -> DataFrame:
    """Count mentions per ``log_date`` and category, excluding rows without a valid date."""
    counts = count_mentions(log, "date").select(
        log_date().alias("log_date"), "category_id", *COUNTS
    )
    return counts.where(col("log_date").isNotNull())


def popularity_order(subject: str = "category") -> list[Column]:
    """Return ascending sort keys that rank by most clicks, then most orders, then most payments, then lowest id."""
    return [*(-col(name) for name in COUNTS), col(f"{subject}_id")]


def rank_top_categories(
    counts: DataFrame, group_cols: Sequence[str], size: int = TOP_SIZE
) -> DataFrame:
    """Sum partial counts and return each group's most popular categories, with ``category_rank``."""
    totals = counts.groupBy(*group_cols, "category_id").agg(*sums(*COUNTS))
    return top_per_group(totals, group_cols, popularity_order(), size, "category_rank")


def leading_sessions(clicks: DataFrame, size: int = TOP_SIZE) -> DataFrame:
    """Return the top sessions by clicks per task and category, with ``session_rank``. Break ties by lowest id."""
    order_by = [desc("click_count"), "session_id"]
    return top_per_group(
        clicks, ["task_id", "category_id"], order_by, size, "session_rank"
    )


def ranking_as_text() -> Column:
    """Aggregate a group's top category ids into a comma-separated string in rank order. Intended for small groups."""
    entries = collect_list(
        when(col("category_id").isNotNull(), struct(*popularity_order()))
    )
    return join_with_commas(sort_array(entries)["category_id"])


def primary_categories(log: DataFrame) -> DataFrame:
    """Return the category in which each product is clicked most. Break ties by lowest category id."""
    click_counts = (
        log.select(
            col("click_product_id").alias("product_id"),
            col("click_category_id").alias("category_id"),
        )
        .where(col("product_id").isNotNull() & col("category_id").isNotNull())
        .groupBy("product_id", "category_id")
        .count()
    )
    return first_per_group(
        click_counts, ["product_id"], [desc("count"), "category_id"]
    ).drop("count")
