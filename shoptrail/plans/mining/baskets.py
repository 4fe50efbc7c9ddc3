"""Market basket analysis. A basket is the set of products, or categories, ordered in one session."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, sort_array

from shoptrail.functions.lists import join_with_commas, ids
from shoptrail.operators.cooccurrence import MIN_COOCCURRENCES, top_cooccurring_items
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.mentions import TOP_SIZE
from shoptrail.operators.skew import shuffle_partitions
from shoptrail.plans.mining.support import to_min_support
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize, scratch_tables


def _basket_items(log: DataFrame, column: str) -> DataFrame:
    orders = log.where(col("session_id").isNotNull() & col(column).isNotNull())
    return orders.select(
        col("session_id").alias("basket"), explode(ids(col(column))).alias("item")
    ).distinct()


def _frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    return (
        items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .where(col("baskets") >= min_baskets)
    )


def product_associations(log: DataFrame, size: int = TOP_SIZE) -> DataFrame:
    """Return each product's most frequently co-occurring products, with confidence and lift."""
    with scratch_tables(log.sparkSession) as checkpoint:
        items = checkpoint(_basket_items(log, "order_product_ids"))
        basket_count = items.select("basket").distinct().count()
        frequent = materialize(_frequent_items(items, MIN_COOCCURRENCES))
        pairs = top_cooccurring_items(
            lookup_join(items, frequent, ["item"], "left_semi"), size
        )
    for side in ("item", "partner"):
        pairs = lookup_join(pairs, frequent.toDF(side, f"{side}_baskets"), [side])
    confidence = col("together") / col("item_baskets")
    return pairs.select(
        col("item").alias("product_id"),
        col("partner").alias("other_product_id"),
        col("rank").alias("pair_rank"),
        "together",
        confidence.alias("confidence"),
        (confidence / (col("partner_baskets") / basket_count)).alias("lift"),
    )


def products_ordered_together(spark: SparkSession, source: str) -> DataFrame:
    """For each product, return the ten products most often ordered in the same session."""
    return product_associations(read_log(spark, source))


def category_sets(
    log: DataFrame, min_support: Fraction = Fraction("0.002"), min_baskets: int = 10
) -> DataFrame:
    """Return the frequent category itemsets that meet both the ``min_support`` and ``min_baskets`` thresholds.

    Infrequent categories are dropped before items are collected into baskets, which bounds the basket size.
    """
    with scratch_tables(log.sparkSession) as checkpoint:
        items = checkpoint(_basket_items(log, "order_category_ids"))
        basket_count = items.select("basket").distinct().count()
        min_count = max(min_baskets, math.ceil(min_support * basket_count))
        frequent = lookup_join(
            items, _frequent_items(items, min_count), ["item"], "left_semi"
        )
        baskets = checkpoint(
            frequent.groupBy("basket")
            .agg(collect_list("item").alias("items"))
            .select("items")
        )
        fp_growth = FPGrowth(
            minSupport=to_min_support(min_count, baskets.count()),
            numPartitions=shuffle_partitions(log),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets.where(col("freq") >= min_count)
        return materialize(
            itemsets.select(
                join_with_commas(sort_array("items")).alias("category_ids"),
                F.size("items").alias("set_size"),
                col("freq").alias("basket_count"),
                (col("freq") / basket_count).alias("support"),
            )
        )


def frequent_category_sets(spark: SparkSession, source: str) -> DataFrame:
    """Mine the sets of categories that are frequently ordered in the same session."""
    return category_sets(read_log(spark, source))
