"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community where its edge weight most exceeds the expected weight, for as long as
modularity improves. The communities are then aggregated into the nodes of a smaller graph, and the process repeats
until a level yields no gain.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, max_by, struct, when

from shoptrail.functions.logic import sums
from shoptrail.operators.graphs.adjacency import Adjacency, stored_adjacency
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import MaterializeFn, materialize, scratch_tables

# Minimum modularity gain that counts as an improvement. Modularity is at most 1.
MIN_GAIN = 0.005


def _relabel(df: DataFrame, column: str, membership: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their community ids."""
    communities = membership.select(
        col("node").alias(column), col("community").alias("_community")
    )
    return (
        lookup_join(df, communities, [column])
        .withColumn(column, col("_community"))
        .drop("_community")
    )


def _move_nodes(
    adjacency: Adjacency, membership: DataFrame, total_weight: float, only_upwards: bool
) -> DataFrame:
    """Reassign all nodes to their best community in parallel.

    ``only_upwards`` restricts moves to larger communities, which prevents pairs of nodes from swapping.
    ``gain`` sums to the modularity before the moves, minus the modularity of singleton communities.
    """
    volumes = membership.groupBy("community").agg(F.sum("degree").alias("volume"))
    neighbours = lookup_join(
        membership.select(col("node").alias("target"), "community"),
        volumes,
        ["community"],
    )
    volume = col("volume")
    is_current = col("stays")
    expected_weight = (
        col("degree")
        / total_weight
        * (volume - when(is_current, col("degree")).otherwise(0))
    )
    candidate = struct(volume, "community")
    excess_weight = col("weight") - expected_weight
    destination = greatest("best", "own") if only_upwards else col("best")
    return (
        adjacency.join(neighbours)
        .groupBy("source", "degree", "community", "volume")
        .agg(*sums("weight"), bool_or(col("source") == col("target")).alias("stays"))
        .groupBy(col("source").alias("node"), "degree")
        .agg(
            max_by(candidate, struct(excess_weight, "community")).alias("best"),
            F.max(when(is_current, candidate)).alias("own"),
            F.max(when(is_current, excess_weight / total_weight)).alias("gain"),
        )
        .select("node", "degree", destination["community"].alias("community"), "gain")
    )


def _optimize_level(
    edges: DataFrame, min_gain: float, checkpoint: MaterializeFn
) -> tuple[DataFrame, float]:
    """Return the best community assignment for one Louvain level and its modularity gain.

    Each node starts in a singleton community. A zero-weight self-loop keeps its current community a candidate.
    """
    degrees = checkpoint(edges.groupBy("source").agg(F.sum("weight").alias("degree")))
    (total_weight,) = degrees.agg(F.sum("degree")).first()
    self_loops = degrees.withColumns({"target": col("source"), "weight": lit(0)})
    graph = lookup_join(
        edges.where(col("source") != col("target")), degrees, ["source"]
    ).unionByName(self_loops)

    membership = degrees.select(
        col("source").alias("node"), "degree", col("source").alias("community")
    )
    best_membership, best_gain = membership, 0.0
    with stored_adjacency(graph, "target") as adjacency:
        for iteration in itertools.count():
            next_membership = checkpoint(
                _move_nodes(
                    adjacency, membership, total_weight, only_upwards=iteration % 2 == 0
                )
            )
            gain = next_membership.agg(F.sum("gain")).first()[0] or 0.0
            converged = iteration > 0 and gain < best_gain + min_gain
            if gain > best_gain:
                best_membership, best_gain = membership, gain
            if converged:
                return best_membership, best_gain
            membership = next_membership


def find_communities(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Assign a ``community`` to each ``node``. Edges must have a ``weight`` and be given in both directions."""
    with scratch_tables(edges.sparkSession) as checkpoint:
        assignments = None
        while True:
            edges = checkpoint(edges)
            membership, gain = _optimize_level(edges, min_gain, checkpoint)
            assignments = (
                membership
                if assignments is None
                else _relabel(assignments, "community", membership)
            )
            if gain < min_gain:
                return materialize(assignments.select("node", "community"))
            community_edges = _relabel(
                _relabel(edges, "source", membership), "target", membership
            )
            edges = community_edges.groupBy("source", "target").agg(*sums("weight"))
