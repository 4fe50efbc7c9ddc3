"""Tests that product embeddings and nearest neighbours match reference results with bounded shuffle size."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.operators.graphs import cells, parts
from shoptrail.operators.graphs.vectors import (
    DIMENSIONS,
    SELF_WEIGHT,
    _random_vector,
    nearest_neighbours,
    node_embeddings,
)
from shoptrail.plans.mining import alternatives
from shoptrail.sources.tables import create_small_df
from shoptrail.storage.scratch import materialize
from tests.support.compare import rows

VECTOR_BYTES = 4 * DIMENSIONS


def l2_normalize(points):
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def random_weights(num_nodes, degree, hubs=0):
    """Return a random symmetric weighted adjacency matrix whose first `hubs` nodes connect to all others."""
    rng = np.random.default_rng(0)
    edge_mask = rng.random((num_nodes, num_nodes)) < degree / num_nodes
    edge_mask[:hubs] = True
    upper = np.triu(edge_mask * rng.integers(1, 4, edge_mask.shape), 1)
    return upper + upper.T


def make_edge_table(spark, weights):
    source, target = np.nonzero(weights)
    table = pa.table(
        {"source": source, "target": target, "weight": weights[source, target]}
    )
    return materialize(spark.createDataFrame(table))


def make_vector_table(spark, points):
    vectors = pa.ListArray.from_arrays(
        np.arange(len(points) + 1) * DIMENSIONS, points.ravel()
    )
    return materialize(
        spark.createDataFrame(
            pa.table({"node": np.arange(len(points)), "vector": vectors})
        )
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def shuffle_bytes_since(spark, baseline_files):
    total_bytes = 0
    for file in list_shuffle_files(spark) - baseline_files:
        try:
            total_bytes += file.stat().st_size
        except FileNotFoundError:
            continue
    return total_bytes


def recall(neighbours_df, points, every):
    """Assert that all points have five distinct neighbours and return recall@5, sampled with stride `every`."""
    table = neighbours_df.toArrow().sort_by(
        [("source", "ascending"), ("target", "ascending")]
    )
    sources, targets = (
        table[column].to_numpy().reshape(len(points), 5)
        for column in ("source", "target")
    )
    assert (
        (sources.T == np.arange(len(points))).all()
        and (sources != targets).all()
        and np.diff(targets).all()
    )
    similarities = points[::every] @ points.T
    neighbour_similarities = np.take_along_axis(similarities, targets[::every], axis=1)
    assert table["similarity"].to_numpy().reshape(-1, 5)[::every] == pytest.approx(
        neighbour_similarities, abs=1e-6
    )
    return (
        neighbour_similarities >= np.partition(similarities, -6, axis=1)[:, [-6]] - 1e-6
    ).mean()


@pytest.mark.parametrize("steps", [1, 5])
def test_embeddings_match_dense_matrix_reference_including_hubs(spark, steps):
    weights = random_weights(200, 4, hubs=2)
    nodes_df = spark.range(200).selectExpr("id AS node", "nullif(id % 3, 0) AS label")
    initial_rows = rows(
        nodes_df.select(
            "node",
            _random_vector("node", 0).alias("a"),
            _random_vector("label", 1).alias("b"),
        )
    )
    _, expected, label_vectors = map(np.array, zip(*initial_rows, strict=True))
    for _ in range(steps):
        expected = l2_normalize(
            weights / weights.sum(axis=1, keepdims=True) @ expected
            + SELF_WEIGHT * expected
        )

    actual = rows(
        node_embeddings(make_edge_table(spark, weights), nodes_df.dropna(), steps)
    )
    assert [node for node, _ in actual] == list(range(200))
    assert np.array([vector for _, vector in actual]) == pytest.approx(
        l2_normalize(expected + label_vectors), abs=1e-6
    )


def test_propagation_step_shuffles_each_vector_at_most_once_per_partition(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    edges_df = make_edge_table(spark, random_weights(3000, 16))
    baseline_files = list_shuffle_files(spark)
    assert (
        node_embeddings(
            edges_df, spark.range(3000).selectExpr("id AS node", "id % 7 AS label")
        ).count()
        == 3000
    )
    # Each of the two steps shuffles a vector to at most seven other partitions. The rest of the limit covers the edges.
    assert (
        shuffle_bytes_since(spark, baseline_files) < (2 * 7 + 5) * VECTOR_BYTES * 3000
    )


def test_nearest_neighbours_meets_recall_target_with_bounded_shuffle_at_scale(spark):
    rng, count = np.random.default_rng(0), 210_000
    centroids = rng.normal(size=(60, DIMENSIONS))
    points = l2_normalize(
        centroids[rng.integers(60, size=count)]
        + rng.normal(size=(count, DIMENSIONS)) * 0.8
    )
    vectors_df = make_vector_table(spark, points)
    baseline_files = list_shuffle_files(spark)
    neighbours_df = nearest_neighbours(vectors_df, 5)
    assert shuffle_bytes_since(spark, baseline_files) < 4 * VECTOR_BYTES * count
    assert recall(neighbours_df, points, every=1000) >= 0.9


@pytest.mark.parametrize("first_margin", [None, 0.0])
def test_ivf_meets_recall_target_with_unclustered_and_duplicate_vectors(
    spark, monkeypatch, first_margin
):
    monkeypatch.setattr(cells, "CELL_ROWS", (300,))
    monkeypatch.setattr(cells, "TILE_ROWS", 250)
    if first_margin is not None:
        original_fit = cells._fit
        monkeypatch.setattr(
            cells, "_fit", lambda *args: (original_fit(*args)[0], first_margin)
        )
    points = l2_normalize(np.random.default_rng(0).normal(size=(3000, DIMENSIONS)))
    points[:700] = points[0]
    assert (
        recall(
            cells.ivf_nearest_neighbours(make_vector_table(spark, points), 5, 0.9),
            points,
            every=1,
        )
        >= 0.9
    )


def test_partition_count_scales_with_edges_and_avoids_hub_skew(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_EDGES", 200)
    edges_df = make_edge_table(spark, random_weights(2001, 0, hubs=1))
    with parts.graph_parts(edges_df) as partitioner:
        partition_sizes = Counter(
            rows(partitioner.placed(edges_df, spark.range(1).toDF("node")), "part")
        )
    assert len(partition_sizes) == 20 and max(partition_sizes.values()) < 300


def test_alternative_rankings_are_unchanged_when_aggregated_in_slices(
    spark, monkeypatch
):
    edges_df = make_edge_table(spark, random_weights(100, 4, hubs=2))
    neighbours_df = create_small_df(
        spark,
        [(node, (node + 7) % 100) for node in range(100)],
        "source long, target long",
    )
    categories_df = spark.range(90).selectExpr(
        "id AS product_id", "id % 4 AS category_id"
    )
    expected = rows(
        alternatives.rank_alternatives(edges_df, neighbours_df, categories_df, 5)
    )
    monkeypatch.setattr(alternatives, "SLICE_EDGES", 8)
    assert (
        expected
        and rows(
            alternatives.rank_alternatives(edges_df, neighbours_df, categories_df, 5)
        )
        == expected
    )
