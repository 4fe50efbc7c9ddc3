"""Stationary distributions of random walks on weighted graphs (PageRank)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from shoptrail.functions.logic import sums
from shoptrail.operators.graphs.adjacency import Adjacency, stored_adjacency
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import materialize, scratch_tables

# Number of steps chained into one query plan before the result is materialized and checked for convergence.
STEPS_PER_CHECK = 6

# PageRank adjusts its teleport constant only during this many initial checks. After that the error can only shrink,
# which guarantees termination.
RECENTRED_CHECKS = 3


def with_normalized_weights(
    edges: DataFrame, all_edges: DataFrame | None = None
) -> DataFrame:
    """Add each edge's ``share`` of its source's outgoing ``weight``. Totals come from ``all_edges`` if given."""
    totals = (
        (edges if all_edges is None else all_edges)
        .groupBy("source")
        .agg(F.sum("weight").alias("_total"))
    )
    return (
        lookup_join(edges, totals, ["source"])
        .withColumn("share", col("weight") / col("_total"))
        .drop("_total")
    )


def with_self_loops(edges: DataFrame, nodes: DataFrame, share: float) -> DataFrame:
    """Add a self-loop to each ``node`` so that its own values carry over to the next step."""
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(share).alias("share"),
    )
    return edges.select(self_loops.columns).union(self_loops)


def _push_residuals(
    adjacency: Adjacency, active: DataFrame, damping: float, threshold: float
) -> DataFrame:
    """Run several push steps, adding residuals (``pending``) above the threshold to ``score`` and propagating them."""
    residual = col("pending")
    is_self_loop = col("source") == col("target")
    pushed = when(F.abs(residual) > threshold, residual).otherwise(0)
    has_message = is_self_loop | (pushed != 0)
    message_aggs = (
        F.sum(when(is_self_loop, col("score") + pushed).otherwise(0)).alias("score"),
        F.sum(
            when(is_self_loop, residual - pushed).otherwise(
                pushed * damping * col("share")
            )
        ).alias("pending"),
    )
    for _ in range(STEPS_PER_CHECK):
        messages = adjacency.join(active.withColumnRenamed("node", "source")).where(
            has_message
        )
        active = messages.groupBy(col("target").alias("node")).agg(*message_aggs)
    return active


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, within a relative ``tolerance`` of the exact value.

    Dangling nodes and teleportation both distribute mass uniformly, so the scores are proportional to the solution of
    ``x = teleport + damping * inflow(x)`` for any constant ``teleport``. Each node tracks its residual in that
    equation as ``pending``. Once no residual exceeds ``e * teleport``, all scores are within a factor of ``1 +/- e``,
    so later steps only involve the few nodes with larger residuals.
    """
    score, residual = col("score"), col("pending")
    with (
        scratch_tables(nodes.sparkSession) as checkpoint,
        stored_adjacency(
            with_self_loops(with_normalized_weights(edges), nodes, 0.0), "source"
        ) as adjacency,
    ):
        teleport = 1.0
        state = nodes.select(
            "node", lit(0.0).alias("score"), lit(teleport).alias("pending")
        )
        for check in itertools.count():
            # Normalizing the scores to sum to 1 can double their error.
            threshold = teleport * tolerance / (2 + tolerance)
            is_active = F.abs(residual) > threshold / 2
            active = _push_residuals(
                adjacency, state.where(is_active), damping, threshold / 2
            )
            state = checkpoint(
                state.where(~is_active)
                .union(active)
                .groupBy("node")
                .agg(*sums("score", "pending"))
            )
            total, mean_residual, max_residual = state.agg(
                F.sum(score), avg(residual), F.max(F.abs(residual))
            ).first()
            if total is None or max_residual <= threshold:
                return materialize(state.select("node", (score / total).alias("score")))
            if check < RECENTRED_CHECKS:
                # The uniform component of the residual converges slowest, so absorb it into the teleport constant.
                state, teleport = (
                    state.withColumn("pending", residual - mean_residual),
                    teleport - mean_residual,
                )
