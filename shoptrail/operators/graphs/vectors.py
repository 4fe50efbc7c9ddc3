"""Graph node embeddings and approximate nearest neighbour search.

Embeddings are held in a DataFrame, so their number is not limited by the memory of a single machine.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    lit,
    sqrt,
    when,
)

from shoptrail.operators.graphs.cells import ivf_nearest_neighbours
from shoptrail.operators.graphs.parts import GraphPartitions, graph_parts
from shoptrail.operators.ranking import top_per_group
from shoptrail.storage.scratch import (
    MaterializeFn,
    bucketed_table,
    cached,
    materialize,
    scratch_tables,
)

DIMENSIONS = 32

# Weight of a node's own vector in each step, relative to a combined weight of 1 for its neighbours.
SELF_WEIGHT = 0.5

# Caching retains the plans of earlier steps, so write the result to a table at this interval to truncate the lineage.
_CACHED_STEPS = 3

# Number of locality-sensitive hashes (LSH) per search pass. Each hash digit is the index of the nearest of several
# random directions, and vectors are compared within blocks of similar hashes.
HASHES_PER_PASS = 5
_DIRECTIONS = 16
_DIGITS = 12
_BLOCK_ROWS = 1000

# Each pass shuffles every vector once per hash. Above this many vectors, an IVF index trained on a sample is cheaper.
MAX_HASHED_VECTORS = 200_000


def _array_over_dimensions(template: str) -> Column:
    """Build an array column from a SQL template, replacing ``{0}`` with each dimension index."""
    return expr(
        f"array({', '.join(template.format(axis) for axis in range(DIMENSIONS))})"
    )


def _random_vector(column: str, seed: int) -> Column:
    """Hash each column value to a pseudorandom vector of roughly unit length. Null maps to the zero vector."""
    scale = math.sqrt(3 / DIMENSIONS) / 2.0**63
    return _array_over_dimensions(
        f"if({column} IS NULL, 0, xxhash64({column}, {seed}, {{0}}) * {scale}D)"
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = " + ".join(
        f"vector[{axis}] * vector[{axis}]" for axis in range(DIMENSIONS)
    )
    normalized = _array_over_dimensions("float(vector[{0}] / length)")
    return (
        vectors.withColumn("length", sqrt(expr(squared_norm)))
        .withColumn("vector", normalized)
        .drop("length")
    )


def _sum_neighbour_vectors(neighbours: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum the weighted neighbour vectors in each partition into a unit ``vector``, or a ``partial`` sum for hubs."""
    grouped = neighbours.groupBy("part", col("source").alias("node"))
    sums = grouped.agg(
        _array_over_dimensions("sum(vector[{0}] * weight)").alias("vector")
    )
    with_metadata = sums.join(nodes.hint("shuffle_hash"), ["part", "node"], "left")
    is_complete = col("is_hub").eqNullSafe(False)
    normalized = _normalize_vectors(
        with_metadata.withColumn("partial", when(~is_complete, col("vector")))
    )
    return normalized.withColumn("vector", when(is_complete, col("vector")))


def _merge_partial_sums(sums: DataFrame) -> DataFrame:
    """Merge each hub's partial sums across partitions, returning one row per node. Hub rows have a null ``part``."""
    by_hub = sums.where(col("partial").isNotNull()).groupBy("node")
    metadata_aggs = (
        first(name, ignorenulls=True).alias(name) for name in ("needed_in", "label")
    )
    hubs = _normalize_vectors(
        by_hub.agg(
            _array_over_dimensions("sum(partial[{0}])").alias("vector"), *metadata_aggs
        )
    )
    return sums.where(col("partial").isNull()).unionByName(
        hubs, allowMissingColumns=True
    )


def _with_target_vectors(
    edges: DataFrame, sums: DataFrame, partitions: GraphPartitions
) -> DataFrame:
    """Add each edge's target ``vector``, replicating it only to partitions that do not already hold it."""
    remote_part = explode(array_except("needed_in", array("part")))
    for name, df in (
        ("own", sums.hint("shuffle_hash")),
        ("copy", partitions.sent(_merge_partial_sums(sums), remote_part)),
    ):
        vectors = df.select("part", "node", "vector").toDF("part", "target", name)
        edges = edges.join(vectors, ["part", "target"], "left")
    return edges.withColumn("vector", coalesce("own", "copy"))


def node_embeddings(
    edges: DataFrame,
    labels: DataFrame,
    steps: int = 3,
    seed: int = 0,
    store: MaterializeFn = materialize,
) -> DataFrame:
    """Compute a unit ``vector`` per ``node``, such that nodes with similar short-walk neighbourhoods are close.

    This is a random projection of the walks (Chen et al., 2019): each node starts with a random vector
    and repeatedly aggregates those of its neighbours. Edges must be given in both directions. Nodes with only one or
    two edges carry little structural signal, so a vector for each node's ``label``, if any, is added with equal weight.
    The result is written once, using ``store``.
    """
    with graph_parts(edges) as partitions, scratch_tables(
        edges.sparkSession
    ) as checkpoint, ExitStack() as stack:

        def write_bucketed(df: DataFrame) -> DataFrame:
            return stack.enter_context(
                bucketed_table(df, ["part"], len(partitions.names))
            )

        def cache(df: DataFrame) -> DataFrame:
            return stack.enter_context(cached(df))

        by_node = edges.groupBy(col("source").alias("node"))
        totals = checkpoint(
            by_node.agg(
                F.sum("weight").alias("weight"),
                partitions.is_hub(count("*")).alias("is_hub"),
            )
        )
        self_loops = totals.select("node", "node", col("weight") * SELF_WEIGHT)
        graph = write_bucketed(
            partitions.placed(
                edges.select("source", "target", "weight").union(self_loops),
                totals.where("is_hub"),
            )
        )
        routes = graph.groupBy(col("target").alias("node")).agg(
            collect_set("part").alias("needed_in")
        )
        node_metadata = (
            totals.drop("weight").join(routes, "node").join(labels, "node", "left")
        )
        nodes = write_bucketed(
            node_metadata.withColumn("part", partitions.home("node"))
        )

        sums = cache(
            _sum_neighbour_vectors(
                graph.withColumn("vector", _random_vector("target", seed)), nodes
            )
        )
        for step in range(1, steps):
            persist = cache if step % _CACHED_STEPS else write_bucketed
            prev_sums, sums = sums, persist(
                _sum_neighbour_vectors(
                    _with_target_vectors(graph, sums, partitions), nodes
                )
            )
            prev_sums.unpersist()
        labelled = _merge_partial_sums(sums).withColumn(
            "direction", _random_vector("label", seed + 1)
        )
        combined_vector = _array_over_dimensions("vector[{0}] + direction[{0}]").alias(
            "vector"
        )
        return store(_normalize_vectors(labelled.select("node", combined_vector)))


def _search_blocks(vectors: DataFrame, n_vectors: int, k: int, seed: int) -> DataFrame:
    """Run one LSH pass, finding each node's ``k`` nearest neighbours within its block for every hash.

    Pairs below the node's similarity threshold, ``bar``, are dropped.
    """
    directions = np.random.default_rng(seed).normal(
        size=(HASHES_PER_PASS, DIMENSIONS, _DIGITS * _DIRECTIONS)
    )

    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (
                batch["vector"].flatten().to_numpy().reshape(len(batch), DIMENSIONS)
            )
            for hash_idx, projection in enumerate(directions.astype(np.float32)):
                digits = (
                    (points @ projection)
                    .reshape(len(batch), _DIGITS, _DIRECTIONS)
                    .argmax(axis=2)
                )
                hash_codes = (
                    hash_idx * _DIRECTIONS**_DIGITS
                    + digits @ _DIRECTIONS ** np.arange(_DIGITS)
                )
                yield batch.append_column("code", pa.array(hash_codes))

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.searchsorted(
                batch["code"].to_numpy(),
                np.arange(HASHES_PER_PASS + 1) * _DIRECTIONS**_DIGITS,
            )
            for start, end in itertools.pairwise(bounds):
                yield from (
                    batch[offset : min(offset + _BLOCK_ROWS, end)]
                    for offset in range(start, end, _BLOCK_ROWS)
                )

    def find_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            points = (
                block["vector"].flatten().to_numpy().reshape(len(block), DIMENSIONS)
            )
            idx = np.arange(len(block))
            cosines = points @ points.T
            cosines[idx, idx] = -2
            for _ in range(min(k, len(block) - 1)):
                neighbour_idx = cosines.argmax(axis=1)
                cosines[idx, neighbour_idx] = -2
                # Recompute per pair so that the floating-point result is identical in every block containing the pair.
                similarity = (
                    (points.astype(np.float64) * points[neighbour_idx])
                    .sum(axis=1)
                    .clip(max=1)
                )
                pairs = {
                    "source": block["node"],
                    "target": block["node"].take(neighbour_idx),
                    "similarity": similarity,
                }
                yield pa.record_batch(pairs).filter(
                    similarity >= block["bar"].to_numpy()
                )

    # Partition by a hash prefix sized to give about one block per value, and sort by the remaining digits within it.
    prefix_length = round(math.log(max(n_vectors / _BLOCK_ROWS, 1), _DIRECTIONS))
    return (
        vectors.mapInArrow(
            hash_vectors, "node long, vector array<float>, bar double, code long"
        )
        .repartition(floor(col("code") / _DIRECTIONS ** (_DIGITS - prefix_length)))
        .sortWithinPartitions("code", "node")
        .mapInArrow(find_neighbours, "source long, target long, similarity double")
    )


def nearest_neighbours(
    vectors: DataFrame, k: int, min_recall: float = 0.9
) -> DataFrame:
    """Find the approximate top ``k`` targets for each ``source`` by cosine ``similarity``, with their ``rank``.

    Each pass uses new, independent hashes, so the fraction of its top pairs already found by earlier passes
    estimates their recall. The search continues until that estimate reaches ``min_recall`` and every neighbour
    list is full. The cost of a pass scales with the number of nodes, not the number of pairs.

    Inputs larger than ``MAX_HASHED_VECTORS`` use an IVF search instead, with recall measured by brute force.
    """
    n_vectors = vectors.count()
    if n_vectors > MAX_HASHED_VECTORS:
        return ivf_nearest_neighbours(vectors, k, min_recall)
    with scratch_tables(vectors.sparkSession) as checkpoint:
        top_k, with_thresholds = None, vectors.withColumn("bar", lit(-2.0))
        for pass_idx in itertools.count():
            matches = _search_blocks(
                with_thresholds, n_vectors, k, pass_idx
            ).withColumn("first_pass", lit(pass_idx))
            by_pair = (
                matches
                if top_k is None
                else matches.union(top_k.select(matches.columns))
            ).groupBy("source", "target")
            pass_aggs = F.min("first_pass").alias("first_pass"), (
                F.max("first_pass") == pass_idx
            ).alias("found_now")
            merged = by_pair.agg(F.max("similarity").alias("similarity"), *pass_aggs)
            top_k = checkpoint(
                top_per_group(
                    merged, ["source"], [desc("similarity"), "target"], k, "rank"
                )
            )

            is_repeat = col("found_now") & (col("first_pass") < pass_idx)
            n_pairs, n_found, n_repeats = top_k.agg(
                count("*"), count_if("found_now"), count_if(is_repeat)
            ).first()
            if (
                n_pairs == n_vectors * min(k, n_vectors - 1)
                and n_repeats >= min_recall * n_found
            ):
                return materialize(
                    top_k.select("source", "target", "similarity", "rank")
                )
            thresholds = (
                top_k.where(col("rank") == k)
                .select("source", "similarity")
                .toDF("node", "bar")
            )
            with_thresholds = vectors.join(thresholds, "node", "left").fillna(
                {"bar": -2.0}
            )
