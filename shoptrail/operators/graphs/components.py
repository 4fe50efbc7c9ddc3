"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import materialize, scratch_tables


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    flagged_nodes = endpoints.groupBy("node").agg(
        ((count("*") > 1) & (F.min("end") == 0)).alias("tangled")
    )
    return flagged_nodes.where("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component``. The minimum node itself is omitted.

    The number of iterations grows logarithmically, rather than linearly, with the length of the longest chain.
    """
    endpoint_cols = [
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    ]
    with scratch_tables(edges.sparkSession) as checkpoint:
        canonical_edges = checkpoint(
            edges.where(col("source") != col("target")).select(endpoint_cols).distinct()
        )
        while not _is_star_forest(canonical_edges):
            canonical_edges = checkpoint(_small_star(_large_star(canonical_edges)))
        return materialize(
            canonical_edges.select(
                col("high").alias("node"), col("low").alias("component")
            )
        )
