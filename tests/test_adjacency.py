"""Tests that bucketed adjacency joins match regular joins, avoid shuffling edges and handle skewed nodes."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from shoptrail.operators.graphs import adjacency
from shoptrail.operators.graphs.adjacency import stored_adjacency
from shoptrail.operators.graphs.walks import page_rank
from shoptrail.sources.tables import create_small_df
from tests.support.compare import rows
from tests.support.plans import physical_plan


@pytest.fixture
def edges(spark):
    """Return skewed edges: a third have node 0 as their source, and a third have a null source."""
    edge_id = col("id")
    source = when(edge_id % 3 == 0, 0).when(edge_id % 3 == 1, edge_id % 1000 + 1)
    return spark.range(9000).select(source.alias("source"), edge_id.alias("target"))


@pytest.fixture
def values(spark):
    return spark.range(0, 2000, 2).select(
        col("id").alias("source"), (col("id") + 7).alias("value")
    )


@pytest.mark.parametrize(
    "bucket_edges", [100_000, 600], ids=["without hubs", "with hubs"]
)
def test_bucketed_join_matches_regular_join_without_shuffling_edges(
    edges, values, bucket_edges
):
    with stored_adjacency(edges, "source", bucket_edges) as bucketed:
        for how in ("inner", "left"):
            joined = bucketed.join(values, how)
            plan = physical_plan(joined)
            assert (
                "Bucketed: true" in plan
                and len(re.findall(r"\(\d+\) Exchange", plan)) == 1
            )
            assert rows(joined) == rows(edges.join(values, "source", how))


def test_each_walk_iteration_needs_one_shuffle(spark, edges, values, configure):
    configure(
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    )
    with stored_adjacency(edges, "source") as bucketed:
        for _ in range(4):
            values = (
                bucketed.join(values)
                .groupBy(col("target").alias("source"))
                .agg(F.sum("value").alias("value"))
            )
        assert len(re.findall(r"\(\d+\) Exchange", physical_plan(values))) <= 1 + 4


def test_hub_edges_are_split_across_partitions(edges, values):
    with stored_adjacency(edges, "source", 300) as bucketed:
        assert rows(bucketed.hubs, "_slices") == [(20,), (20,)]
        partition_counts = (
            bucketed.join(values, "left").groupBy(spark_partition_id()).count()
        )
        assert max(rows(partition_counts, "count")) < (1000,)


def test_table_is_cleaned_up_after_failure_even_when_empty(spark, edges, values):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir()), spark.catalog.listTables()
    with pytest.raises(ZeroDivisionError), stored_adjacency(
        edges.limit(0), "source"
    ) as bucketed:
        assert bucketed.join(values).isEmpty()
        raise ZeroDivisionError
    assert (set(checkpoint_dir.iterdir()), spark.catalog.listTables()) == before


def test_page_rank_with_salted_hub_matches_closed_form_solution(spark, monkeypatch):
    monkeypatch.setattr(adjacency, "BUCKET_EDGES", 100)
    n_nodes = 200
    links = [
        link
        for node in range(1, n_nodes)
        for link in ((0, node), (node, 0), (node, node // 2 + 1))
    ]
    weights = np.zeros((n_nodes, n_nodes))
    for source, target in links:
        weights[source, target] += source != target
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )

    edges_df = create_small_df(
        spark,
        [(a, b, 1) for a, b in links if a != b],
        "source long, target long, weight long",
    )
    ranks = rows(page_rank(spark.range(n_nodes).toDF("node"), edges_df))
    assert [score for _, score in ranks] == pytest.approx(expected, rel=0.01)
