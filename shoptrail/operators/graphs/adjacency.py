"""Bucketed edge storage that avoids reshuffling the edges in every iteration of a graph algorithm.

Edges are bucketed by one endpoint, so each iteration shuffles only the node values. A *hub* is a node whose degree
exceeds half the target bucket size. Its edges are salted to reduce skew, and its value is replicated for each salt.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from shoptrail.operators.skew import shuffle_partitions
from shoptrail.storage.scratch import bucketed_table, scratch_tables

# Target edges per bucket. A bucket has no more nodes than edges, so this also bounds each task's join hash table.
BUCKET_EDGES = 1_000_000

# Spark's default limit on buckets per table. Once it is reached, buckets grow beyond the target size.
_MAX_BUCKETS = 100_000


def _with_salt(rows: DataFrame, end: str, hubs: DataFrame, salt: Column) -> DataFrame:
    """Add ``salt`` as the ``_slice`` column. The expression can use ``_slices``, the salt count of the row's node."""
    with_salt_counts = rows.join(
        broadcast(hubs), col(end).eqNullSafe(col("_hub")), "left"
    ).fillna({"_slices": 1})
    return with_salt_counts.withColumn("_slice", salt).drop("_hub", "_slices")


@dataclass(frozen=True)
class Adjacency:
    """An edge table bucketed by the endpoint column ``end``, with its number of ``buckets`` and any salted ``hubs``."""

    edges: DataFrame
    end: str
    buckets: int
    hubs: DataFrame | None

    def join(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Equivalent to ``edges.join(values, end, how)`` for an inner or left join with at most one value row per node.

        Spark also skips shuffling ``values`` if they come from an aggregation with matching partitioning.
        """
        keys = [self.end]
        if self.hubs is not None:
            values = _with_salt(
                values,
                self.end,
                self.hubs,
                explode(sequence(lit(0), col("_slices") - 1)),
            )
            keys.append("_slice")
        return self.edges.join(
            values.repartition(self.buckets, *keys).hint("shuffle_hash"), keys, how
        ).drop("_slice")


@contextmanager
def stored_adjacency(
    edges: DataFrame, end: str, bucket_edges: int | None = None
) -> Iterator[Adjacency]:
    """Store the edges, with all their columns, in a table bucketed by ``end`` for the duration of the context.

    Each bucket holds about ``bucket_edges`` edges (default ``BUCKET_EDGES``), or fewer if cores would otherwise be
    idle. A null endpoint is distributed like any other node. There are at most twice as many hubs as buckets, which
    bounds the broadcast size.
    """
    spark = edges.sparkSession
    bucket_edges = bucket_edges or BUCKET_EDGES
    degrees = edges.groupBy(col(end).alias("_hub")).count()
    num_edges, max_degree = degrees.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    min_buckets = min(shuffle_partitions(edges), spark.sparkContext.defaultParallelism)
    num_buckets = min(
        max(math.ceil(num_edges / bucket_edges), min_buckets), _MAX_BUCKETS
    )
    edges_per_salt = max(bucket_edges, num_edges / num_buckets) / 2

    with scratch_tables(spark) as checkpoint:
        keys, hubs = [end], None
        if max_degree > edges_per_salt:
            num_salts = ceil(col("count") / edges_per_salt).cast("int").alias("_slices")
            hubs = checkpoint(
                degrees.select("_hub", num_salts).where(col("_slices") > 1)
            )
            edges = _with_salt(
                edges, end, hubs, pmod(F.hash("source", "target"), "_slices")
            )
            keys.append("_slice")
        with bucketed_table(edges, keys, num_buckets) as bucketed_df:
            yield Adjacency(bucketed_df, end, num_buckets, hubs)
