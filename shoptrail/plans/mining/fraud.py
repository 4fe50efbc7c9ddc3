"""Detect suspiciously similar sessions and linked accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from shoptrail.operators.graphs.components import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.similarity import similar_sets
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize


def find_similar_sessions(
    log: DataFrame, threshold: float = 0.7, min_products: int = 10
) -> DataFrame:
    """Return session pairs whose sets of clicked products have a Jaccard similarity of at least ``threshold``."""
    clicks = log.select(
        col("session_id").alias("owner"), col("click_product_id").alias("item")
    ).dropna()
    pairs = similar_sets(clicks, threshold, min_products)
    return pairs.toDF("session_a", "session_b", "shared_products", "similarity")


def scripted_session_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find sessions that click nearly the same products, a sign of click fraud aimed at the rankings.

    The search has no false positives. It may miss up to 5% of the pairs, but usually misses far fewer.
    """
    return find_similar_sessions(read_log(spark, source))


def account_groups(log: DataFrame) -> DataFrame:
    """Return each account with the lowest user id and the size of its connected component.

    Accounts are connected by shared sessions. Linking a session's accounts to the one with the lowest id yields the
    same components as linking every pair.
    """
    logins = materialize(
        log.where(col("user_id").isNotNull()).select("session_id", "user_id").distinct()
    )
    shared_sessions = (
        logins.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), count("*").alias("accounts"))
        .where(col("accounts") > 1)
    )
    edges = lookup_join(logins, shared_sessions, ["session_id"]).withColumnRenamed(
        "user_id", "source"
    )
    groups = (
        logins.select("user_id")
        .distinct()
        .join(connected_components(edges).toDF("user_id", "lowest"), "user_id", "left")
        .select("user_id", coalesce("lowest", "user_id").alias("group_id"))
    )
    return lookup_join(
        groups,
        groups.groupBy("group_id").agg(count("*").alias("group_size")),
        ["group_id"],
    )


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that are connected through shared sessions, such as households or account rings."""
    return account_groups(read_log(spark, source))
