"""Split a graph into a few large partitions for passing wide values, such as vectors, along its edges.

Each node has a home partition, and each edge is co-located with its source. A value is therefore shuffled once per
partition that needs it rather than once per edge, and a node's incoming values are aggregated without another shuffle.
The edges of a *hub* (a high-degree node) are co-located with their targets instead, which spreads them across all
partitions and produces a partial sum for the hub in each.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from shoptrail.operators.skew import shuffle_partitions
from shoptrail.session import changed_settings

# Target number of edges per partition. A partition needs at most one value per edge, so this also bounds the size of
# the hash tables that its task builds.
PART_EDGES = 2_000_000

# A hub has more than this many edges per partition, so there are at most PART_EDGES / HUB_EDGES hubs to broadcast.
HUB_EDGES = 4


@dataclass(frozen=True)
class GraphPartitions:
    """A graph partitioning scheme. ``names`` holds the partition keys, each of which maps to a separate Spark task."""

    names: list[int]

    def home(self, node: str) -> Column:
        """Return the key of the node's home partition."""
        return get(lit(self.names), pmod(xxhash64(node), len(self.names)).cast("int"))

    def is_hub(self, edges: Column) -> Column:
        """Return whether a node with the given edge count is a hub."""
        return edges > HUB_EDGES * len(self.names)

    def placed(self, edges: DataFrame, hubs: DataFrame) -> DataFrame:
        """Add the partition key ``part`` to each edge. ``hubs`` must list every hub ``node``."""
        joined = edges.join(
            broadcast(hubs.select("node")), col("source") == col("node"), "left"
        )
        part = when(col("node").isNull(), self.home("source")).otherwise(
            self.home("target")
        )
        return joined.withColumn("part", part).drop("node")

    def sent(self, rows: DataFrame, part: Column) -> DataFrame:
        """Repartition the rows by ``part`` and mark them as the build side of a shuffle hash join."""
        return (
            rows.withColumn("part", part)
            .repartition(len(self.names), "part")
            .hint("shuffle_hash")
        )

    def with_ends(self, pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
        """Join the per-``node`` values to both endpoints of each pair as ``source_<name>`` and ``target_<name>``.

        Assumes that each source has few pairs.
        """
        local_values = self.sent(values, self.home("node"))
        requests = pairs.select(
            col("target").alias("node"), self.home("source").alias("needed_in")
        ).distinct()
        routes = (
            self.sent(requests, self.home("node"))
            .groupBy("part", "node")
            .agg(collect_set("needed_in").alias("to"))
        )
        replicas = self.sent(routes.join(local_values, ["part", "node"]), explode("to"))
        pairs = self.sent(pairs, self.home("source"))
        for side, lookup in (("source", local_values), ("target", replicas)):
            pairs = pairs.join(
                lookup.select("part", "node", name).toDF(
                    "part", side, f"{side}_{name}"
                ),
                ["part", side],
            )
        return pairs.drop("part")


@contextmanager
def graph_parts(edges: DataFrame) -> Iterator[GraphPartitions]:
    """Yield a partitioning with about ``PART_EDGES`` edges per partition, or fewer if that would leave cores idle.

    Within the context, co-partitioned DataFrames can be joined on ``part`` and additional keys without a shuffle.
    """
    spark = edges.sparkSession
    min_partitions = min(
        shuffle_partitions(edges), spark.sparkContext.defaultParallelism
    )
    n_partitions = max(math.ceil(edges.count() / PART_EDGES), min_partitions)
    # Spark assigns rows to tasks by key hash, so choose keys that each hash to a different shuffle partition.
    candidate_keys = spark.range(40 * n_partitions).select(col("id").cast("int"))
    keys = sorted(
        key
        for _, key in candidate_keys.groupBy(pmod(F.hash("id"), n_partitions))
        .min("id")
        .collect()
    )
    with changed_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        yield GraphPartitions(keys)
