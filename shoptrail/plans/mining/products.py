"""Centrality and community detection on the graph of product-to-product click transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, when

from shoptrail.operators.graphs.communities import find_communities
from shoptrail.operators.graphs.walks import page_rank
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.mentions import primary_categories
from shoptrail.operators.paths import to_undirected_edges, product_transitions
from shoptrail.operators.ranking import first_per_group
from shoptrail.sources.tables import read_log
from shoptrail.storage.scratch import materialize


def click_centrality(log: DataFrame) -> DataFrame:
    """Return the weighted in-degree and PageRank of each clicked product."""
    transitions = materialize(product_transitions(log))
    is_edge = col("source").isNotNull()
    nodes = transitions.groupBy(col("target").alias("node")).agg(
        F.sum(when(is_edge, col("weight")).otherwise(0)).alias("in_weight")
    )
    return nodes.join(
        page_rank(nodes, transitions.where(is_edge)), "node"
    ).withColumnRenamed("node", "product_id")


def product_click_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score products by their centrality in the click transition graph."""
    return click_centrality(read_log(spark, source))


def browsing_communities(log: DataFrame) -> DataFrame:
    """Return each clicked product's category and community, using the lowest product ID as the community ID.

    ``main_category_id`` is the community's most common category, and ``main_category_share`` is the fraction
    of its products in that category. A low share, or a product outside the main category, indicates a mismatch
    between browsing behaviour and the category taxonomy. An isolated product forms a singleton community.
    """
    transitions = materialize(product_transitions(log))
    memberships = find_communities(to_undirected_edges(transitions)).toDF(
        "product_id", "community"
    )
    products = materialize(
        transitions.select(col("target").alias("product_id"))
        .distinct()
        .join(memberships, "product_id", "left")
        .join(primary_categories(log), "product_id", "left")
        .withColumn("community", coalesce("community", "product_id"))
    )
    category_counts = (
        products.where(col("category_id").isNotNull())
        .groupBy("community", "category_id")
        .count()
    )
    main_categories = first_per_group(
        category_counts, ["community"], [desc("count"), "category_id"]
    )
    communities = (
        products.groupBy("community")
        .agg(
            F.min("product_id").alias("community_id"),
            count("*").alias("community_size"),
        )
        .join(
            main_categories.withColumnRenamed("category_id", "main_category_id"),
            "community",
            "left",
        )
        .withColumn("main_category_share", col("count") / col("community_size"))
    )
    return lookup_join(products, communities, ["community"]).select(
        "product_id",
        "community_id",
        "community_size",
        "category_id",
        "main_category_id",
        "main_category_share",
    )


def product_communities(spark: SparkSession, source: str) -> DataFrame:
    """Group products that are browsed together into communities, to validate the category taxonomy."""
    return browsing_communities(read_log(spark, source))
