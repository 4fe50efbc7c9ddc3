"""Approximate nearest-neighbour search over unit vectors, using an inverted file (IVF) index to limit replication.

Each vector is a *member* of the cell with the nearest centroid. It is compared with all members of every cell whose
centroid similarity is within a *margin* of the best. Only the centroids and the margin are estimated from samples.
"""

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptrail.operators.ranking import top_per_group
from shoptrail.storage.scratch import materialize, scratch_tables

logger = logging.getLogger(__name__)

# Candidate mean cell sizes, with the cell count capped at MAX_CELLS. Centroids are fitted on about SAMPLE_ROWS vectors.
CELL_ROWS = (32_000, 16_000, 8_000, 4_000, 2_000)
MAX_CELLS = 2_500
SAMPLE_ROWS = 100_000
_KMEANS_ITERATIONS = 15

# Approximate size of each of the two ground-truth query samples: one tunes the margin and the other measures recall.
RECALL_QUERIES = 2_000

# Approximate limit on both the source and target vectors per tile. Larger cells are split across tasks.
TILE_ROWS = 100_000

_MAX_COSINES_PER_BATCH = 1 << 20
_PAIR_SCHEMA = "source long, target long, similarity double"


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _batched_cosines(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield cosine similarities against all targets, batching the queries to limit memory use."""
    batch_size = max(_MAX_COSINES_PER_BATCH // len(targets), 32)
    transposed = np.ascontiguousarray(targets.T)
    for start in range(0, len(queries), batch_size):
        yield slice(start, start + batch_size), queries[
            start : start + batch_size
        ] @ transposed


def _find_nearest(sources: pa.Table, targets: pa.Table, size: int) -> pa.Table:
    """Return the ``size`` nearest targets of each source, excluding self-matches. Ties go to the lower node id."""
    targets = targets.sort_by("node")
    source_ids = sources["node"].to_numpy()
    target_ids = targets["node"].to_numpy()
    top_indices = np.zeros((min(size + 1, len(target_ids)), len(source_ids)), int)
    similarity = np.zeros(top_indices.shape)
    if top_indices.size:
        source_matrix = _to_matrix(sources)
        target_matrix = _to_matrix(targets)
        for rows, cosines in _batched_cosines(source_matrix, target_matrix):
            for idx in top_indices:
                idx[rows] = cosines.argmax(axis=1)
                cosines[np.arange(len(cosines)), idx[rows]] = -2
        similarity = np.array(
            [
                (source_matrix.astype(np.float64) * target_matrix[idx]).sum(axis=1)
                for idx in top_indices
            ]
        )
    not_self = target_ids[top_indices] != source_ids
    row, idx = np.nonzero((not_self & (not_self.cumsum(axis=0) <= size)).T)
    columns = (
        source_ids[row],
        target_ids[top_indices[idx, row]],
        similarity[idx, row].clip(max=1),
    )
    return pa.table(list(columns), names=["source", "target", "similarity"])


def _top_neighbours(pairs: DataFrame, size: int) -> DataFrame:
    return top_per_group(
        pairs, ["source"], [desc("similarity"), "target"], size, "rank"
    )


def _sample_vectors(vectors: DataFrame, share: float, seed: int) -> pa.Table:
    is_sampled = pmod(xxhash64("node", lit(seed)), 1 << 40) < share * (1 << 40)
    return vectors.where(is_sampled).toArrow().sort_by("node")


def _exact_neighbours(queries: pa.Table, vectors: DataFrame, size: int) -> DataFrame:
    """Find the exact nearest neighbours of a small set of queries by brute force."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest(queries, pa.table(batch), size).to_batches()

    return _top_neighbours(vectors.mapInArrow(search_partition, _PAIR_SCHEMA), size)


def _fit_centroids(sample: np.ndarray, num_cells: int, size: int) -> np.ndarray:
    """Fit centroids with spherical k-means, dropping cells too small to give each member ``size`` neighbours."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:num_cells]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                cosines.argmax(axis=1)
                for _, cosines in _batched_cosines(sample, centroids)
            ]
        )
        cell_sizes = np.bincount(labels)
        sums = np.array([np.bincount(labels, axis) for axis in sample.T]).T[
            cell_sizes >= min(size + 1, cell_sizes.max())
        ]
        centroids = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)
        ).astype(np.float32)
    return centroids


def _fit(
    vectors: DataFrame, count: int, size: int, recall: float
) -> tuple[np.ndarray, float]:
    """Return the centroids and margin that reach ``recall`` on sampled queries while probing the fewest cells."""
    sample = _to_matrix(_sample_vectors(vectors, SAMPLE_ROWS / count, 0))
    queries = _sample_vectors(vectors, RECALL_QUERIES / count, 1)
    ground_truth = broadcast(_exact_neighbours(queries, vectors, size))
    neighbours = (
        vectors.join(ground_truth, col("node") == col("target"))
        .select("source", "vector")
        .toArrow()
    )
    query_indices = np.searchsorted(
        queries["node"].to_numpy(), neighbours["source"].to_numpy()
    )
    candidates = []
    for num_cells in sorted(
        {min(math.ceil(count / cell_size), MAX_CELLS) for cell_size in CELL_ROWS}
    ):
        centroids = _fit_centroids(sample, num_cells, size)
        cosines = _to_matrix(queries) @ centroids.T
        neighbour_cells = (_to_matrix(neighbours) @ centroids.T).argmax(axis=1)
        gaps = cosines.max(axis=1, keepdims=True) - cosines
        margin = float(np.quantile(gaps[query_indices, neighbour_cells], recall))
        candidates.append(((gaps <= margin).sum(), centroids, margin))
    return min(candidates, key=lambda candidate: candidate[0])[1:]


def _search_cells(
    vectors: DataFrame, centroids: np.ndarray, margin: float, size: int
) -> DataFrame:
    """Return each node's ``size`` nearest neighbours in every tile of the cells within ``margin``."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for rows, cosines in _batched_cosines(
                _to_matrix(pa.table(batch)), centroids
            ):
                row, cell = np.nonzero(
                    cosines >= cosines.max(axis=1, keepdims=True) - margin
                )
                assignments = (
                    batch[rows].take(row).append_column("cell", pa.array(cell))
                )
                yield assignments.append_column(
                    "is_member", pa.array(cosines.argmax(axis=1)[row] == cell)
                )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_nearest(
            tile.filter(tile["is_source"]), tile.filter(tile["is_target"]), size
        )

    # Split each cell into a grid of tiles. Every vector is a source in one row; members are also targets in one column.
    assignments = vectors.mapInArrow(
        assign_cells, "node long, vector array<float>, cell long, is_member boolean"
    )
    dim_counts = {"height": F.count("*"), "width": count_if("is_member")}
    grids = assignments.groupBy("cell").agg(
        *(
            (floor(count / TILE_ROWS) + 1).alias(dim)
            for dim, count in dim_counts.items()
        )
    )
    height, width = map(col, dim_counts)
    row, column = (pmod(F.hash("node"), dim) for dim in dim_counts)
    source_tiles = sequence(row * width, (row + 1) * width - 1)
    target_tiles = when(
        col("is_member"), sequence(column, height * width - 1, width)
    ).otherwise(array())
    tiles_by_role = {"is_source": source_tiles, "is_target": target_tiles}
    return (
        assignments.join(broadcast(grids), "cell")
        .withColumn("tile", explode(array_union(source_tiles, target_tiles)))
        .withColumns(
            {
                role: array_contains(tiles, col("tile"))
                for role, tiles in tiles_by_role.items()
            }
        )
        .drop("is_member", *dim_counts)
        .groupBy("cell", "tile")
        .applyInArrow(search_tile, _PAIR_SCHEMA)
    )


def ivf_nearest_neighbours(
    vectors: DataFrame, size: int, min_recall: float
) -> DataFrame:
    """Return the top ``size`` targets per ``source`` by cosine ``similarity``, with ``rank``. Needs at least 2 vectors.

    The initial margin targets a third of the miss rate that ``min_recall`` allows. It grows until every neighbour list
    is full and recall against brute force on a separate sample reaches ``min_recall``. A margin of 2 is exhaustive.
    """
    vectors, count = vectors.select("node", "vector"), vectors.count()
    centroids, margin = _fit(vectors, count, size, 1 - (1 - min_recall) / 3)
    with scratch_tables(vectors.sparkSession) as checkpoint:
        ground_truth = _exact_neighbours(
            _sample_vectors(vectors, RECALL_QUERIES / count, 2), vectors, size
        )
        # Targets tied with the last true neighbour within float32 precision count as hits.
        thresholds = broadcast(
            checkpoint(
                ground_truth.groupBy("source").agg(
                    (F.min("similarity") - 1e-6).alias("bar")
                )
            )
        )
        while True:
            neighbours = materialize(
                _top_neighbours(_search_cells(vectors, centroids, margin, size), size)
            )
            recall = (
                neighbours.join(thresholds, "source")
                .agg(avg((col("similarity") >= col("bar")).cast("int")))
                .first()[0]
            )
            logger.info(
                "A margin of %.3f among %d cells has a recall of %.3f",
                margin,
                len(centroids),
                recall,
            )
            if margin > 2 or (
                recall >= min_recall
                and neighbours.count() == count * min(size, count - 1)
            ):
                return neighbours
            margin = 2 * margin + 0.02
