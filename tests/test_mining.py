"""Tests for mining jobs and graph operators, using brute-force references and synthetic data with known structure."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor

from shoptrail.definitions import sql_definition
from shoptrail.operators.cooccurrence import top_cooccurring_items
from shoptrail.operators.graphs import chains
from shoptrail.operators.graphs.communities import MIN_GAIN, find_communities
from shoptrail.operators.graphs.components import connected_components
from shoptrail.plans.mining import alternatives, fraud, page_paths, products
from shoptrail.schemas import LOG
from shoptrail.sources.tables import read_log, create_small_df
from shoptrail.storage import scratch
from tests.support.compare import get_reference_rows, rows, sql
from tests.support.odd_shop import make_edge_case_tables
from tests.support.shop import action, make_input_df


def clicks(session_id, product_ids):
    """Build a session's click actions, using ``product_id // 100`` as the category ID."""
    return [
        action(
            session_id,
            second,
            click_product_id=product,
            click_category_id=product // 100,
        )
        for second, product in enumerate(product_ids)
    ]


@pytest.fixture
def aisles(shop):
    """Create six clusters of 30 products with few cross-cluster clicks, plus the isolated product 999."""
    rng = random.Random(0)
    log = clicks("alone", [999])
    for i in range(600):
        clusters = [
            rng.randrange(6) if rng.random() < 0.03 else i % 6 for _ in range(6)
        ]
        log += clicks(
            f"s{i}", [cluster * 100 + rng.randrange(30) for cluster in clusters]
        )
    return shop(log=log)


def test_top_cooccurring_items_match_brute_force_for_large_overlapping_baskets(spark):
    rng = random.Random(0)
    baskets = [
        rng.sample(range(900), size)
        for size in [*range(520, 680, 10), *[2, 3, 4] * 8, 1]
    ]
    incidence = np.array([np.isin(range(900), basket) for basket in baskets], int)
    expected = []
    for item, counts in enumerate((incidence.T @ incidence).tolist()):
        partners = sorted(
            (-count, other)
            for other, count in enumerate(counts)
            if other != item and count > 1
        )
        expected += [
            (item, rank, other, -count)
            for rank, (count, other) in enumerate(partners[:5], 1)
        ]
    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = top_cooccurring_items(
        create_small_df(spark, items, "basket long, item long"), 5, tile_rows=100
    )
    assert rows(result_df, "item", "rank", "partner", "together") == expected


def test_cooccurrence_avoids_pair_explosion_for_huge_baskets(spark):
    items = spark.range(200_000).select(
        (col("id") % 2).alias("basket"), floor(col("id") / 2).alias("item")
    )
    assert rows(top_cooccurring_items(items, 2).groupBy("partner").count()) == [
        (0, 99_999),
        (1, 99_999),
        (2, 2),
    ]


def test_each_long_path_forms_one_connected_component(spark):
    paths = [list(range(100)), random.Random(0).sample(range(1000, 1100), 100)]
    edges = [edge for path in paths for edge in pairwise(path)] + [(5000, 5000)]
    result_df = connected_components(
        create_small_df(spark, edges, "source long, target long")
    )
    assert rows(result_df) == [
        (node, min(path)) for path in paths for node in sorted(path)[1:]
    ]


def test_similar_sessions_include_duplicates_and_pairs_at_threshold(spark):
    sessions = {
        "a": range(17),
        "b": range(17),
        "c": range(3, 20),
        "d": range(7, 24),
        "e": range(9),
        "f": range(9),
    }
    log = make_input_df(
        spark,
        LOG,
        [
            row
            for session, ids in sessions.items()
            for row in clicks(session, [*ids, *ids])
        ],
    )
    assert rows(fraud.find_similar_sessions(log)) == [
        ("a", "b", 17, 1.0),
        ("a", "c", 14, 0.7),
        ("b", "c", 14, 0.7),
    ]


@pytest.mark.parametrize("tables", ["medium_shop", "odd_shop"])
def test_scripted_pairs_have_no_false_positives_and_at_least_95_percent_recall(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    actual = rows(fraud.scripted_session_pairs(spark, source))
    exact = get_reference_rows(source, "suspect_session_pairs")
    assert Counter(actual) <= Counter(exact)
    assert len(actual) >= 0.95 * len(exact) > 0


def test_click_ranks_match_exact_pagerank(spark, shop):
    sink_clicks = (
        clicks("cycle", [0, 50, 51, 50])
        + clicks("dead end", [0, 60])
        + clicks("alone", [70, 70])
    )
    source = shop(log=make_edge_case_tables()["log"] + sink_clicks)
    transitions = get_reference_rows(source, "consecutive_product_clicks")
    nodes = sorted({target for _, target in transitions})
    weights = np.zeros((len(nodes), len(nodes)))
    for origin, target in transitions:
        if origin not in (None, target):
            weights[nodes.index(origin), nodes.index(target)] += 1
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    actual = rows(products.product_click_rank(spark, source))
    assert [row[:2] for row in actual] == list(
        zip(nodes, weights.sum(axis=0), strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(expected, rel=0.01)
    assert sum(row[2] for row in actual) == pytest.approx(1)


def test_payment_probabilities_match_exact_markov_chain_solution(spark, shop):
    non_paying_session = [
        action("lost", second, page_id=page)
        for second, page in enumerate([3, 40, 41, 40])
    ]
    source = shop(log=make_edge_case_tables()["log"] + non_paying_session)
    transitions = get_reference_rows(source, "views_before_payment")
    views = Counter(page for page, _, _ in transitions)
    pages = sorted(views)
    transition_matrix = np.zeros((len(pages), len(pages)))
    direct_pay_probs = np.zeros(len(pages))
    for page, next_page, paid in transitions:
        if next_page is None:
            direct_pay_probs[pages.index(page)] += paid / views[page]
        else:
            transition_matrix[pages.index(page), pages.index(next_page)] += (
                1 / views[page]
            )
    expected = np.linalg.solve(np.eye(len(pages)) - transition_matrix, direct_pay_probs)

    actual = rows(page_paths.payment_probabilities(read_log(spark, source)))
    assert actual == [
        (page, views[page], pytest.approx(expected[i], rel=1e-3))
        for i, page in enumerate(pages)
    ]
    assert actual[-2:] == [(40, 2, 0.0), (41, 1, 0.0)]


@pytest.mark.parametrize("pages", [1000, 1001])
def test_payment_probabilities_are_exact_for_long_crawler_cycle(spark, pages):
    crawler = [
        action("crawler", second, page_id=second % pages)
        for second in range(10 * pages)
    ]
    buyer = [action("buyer", 0, page_id=0), action("buyer", 1, pay_category_ids="1")]
    # From page 0, 1 of 11 transitions is a payment. From the last page, 1 of 10 exits and 9 return to page 0.
    first_page_prob = (1 / 11) / (1 - 10 / 11 * 0.9)
    assert rows(
        page_paths.payment_probabilities(make_input_df(spark, LOG, crawler + buyer))
    ) == [
        (0, 11, pytest.approx(first_page_prob)),
        *((page, 10, pytest.approx(0.9 * first_page_prob)) for page in range(1, pages)),
    ]


@pytest.mark.parametrize(
    "ending_share", [1.0, 0.002], ids=["short walks", "a crawler's walks"]
)
def test_large_random_chain_is_solved_with_bounded_intermediate_row_counts(
    spark, monkeypatch, ending_share
):
    rng, pages = np.random.default_rng(0), 20_000
    links = [
        (page, other)
        for page, others in enumerate(rng.integers(0, pages, (pages, 5)).tolist())
        for other in others
    ]
    sink_links = [
        (0, pages),
        *((pages + a, pages + b) for a in range(5) for b in range(5)),
    ]
    source, target = np.array(
        sorted({link for link in links + sink_links if link[0] != link[1]})
    ).T
    exit_counts = np.append(rng.random(pages) < ending_share, [1] * 5)
    successes = exit_counts * np.append(rng.random(pages) < 0.2, [0] * 5)
    totals = np.bincount(source) + exit_counts
    expected = np.zeros(pages + 5)
    while (
        np.abs(
            (updated := (successes + np.bincount(source, expected[target])) / totals)
            - expected
        ).max()
        > 1e-9
    ):
        expected = updated

    row_counts = []
    original_write = scratch._write_and_read
    monkeypatch.setattr(
        scratch,
        "_write_and_read",
        lambda *args: row_counts.append((df := original_write(*args)).count()) or df,
    )
    edges = pa.table(
        {
            "source": source,
            "target": target,
            "weight": np.ones_like(source),
            "wins": np.zeros_like(source),
        }
    )
    exits = pa.table(
        {"source": np.arange(pages + 5), "weight": exit_counts, "wins": successes}
    ).filter(exit_counts > 0)
    transitions = pa.concat_tables([edges, exits], promote_options="default")
    actual = [
        value
        for _, value in rows(
            chains.success_probabilities(spark.createDataFrame(transitions))
        )
    ]
    assert actual == pytest.approx(expected, rel=1e-3) and actual[pages:] == [0] * 5
    assert max(row_counts) <= len(transitions) + pages + 5


def test_solver_converges_on_disjoint_cliques_with_rare_exits(spark, monkeypatch):
    monkeypatch.setattr(chains, "PATIENT_CHECKS", 1)
    clique_edges = [
        (a, b, 200, 0)
        for a in range(8)
        for b in range(8)
        if a != b and a // 4 == b // 4
    ]
    transitions = create_small_df(
        spark,
        [*clique_edges, (0, None, 4, 1), (4, None, 4, 3)],
        "source long, target long, weight long, wins long",
    )
    assert rows(chains.success_probabilities(transitions)) == [
        (page, pytest.approx([0.25, 0.75][page // 4], rel=1e-3)) for page in range(8)
    ]


def test_communities_merge_while_modularity_improves(spark):
    ring = [(node, (node + 1) % 3000) for node in range(3000)]
    node_ids = random.Random(0).sample(range(3000), 3000)
    edges = [
        (node_ids[a], node_ids[b], 1) for link in ring for a, b in (link, link[::-1])
    ]

    def compute_modularity(min_gain):
        labels = dict(
            rows(
                find_communities(
                    create_small_df(
                        spark, edges, "source long, target long, weight long"
                    ),
                    min_gain,
                )
            )
        )
        internal_edge_fraction = np.mean(
            [labels[source] == labels[target] for source, target, _ in edges]
        )
        return internal_edge_fraction - sum(
            (size / 3000) ** 2 for size in Counter(labels.values()).values()
        )

    max_modularity = 1 - 2 / np.sqrt(3000)
    assert (
        compute_modularity(0.9) < 0.7
        and compute_modularity(MIN_GAIN) > max_modularity - 2 * MIN_GAIN
    )


def test_product_communities_match_known_clusters(spark, aisles):
    assert rows(products.product_communities(spark, aisles)) == [
        *(
            (cluster * 100 + i, cluster * 100, 30, cluster, cluster, 1.0)
            for cluster in range(6)
            for i in range(30)
        ),
        (999, 999, 1, 9, 9, 1.0),
    ]


def nearest_neighbour_recall(spark, output, every):
    """Return the mean recall@5 of the nearest-neighbour search, sampling products with a stride of ``every``."""
    product_ids, vectors = map(
        np.array,
        zip(*rows(spark.read.parquet(f"{output}/product_vector")), strict=True),
    )
    neighbour_pairs = rows(
        spark.read.parquet(f"{output}/product_lookalike"), "product_id", "lookalike_id"
    )
    approx_neighbours = np.array(neighbour_pairs)[:, 1].reshape(len(product_ids), 5)
    exact_neighbours = product_ids[
        np.argsort(-vectors[::every] @ vectors.T, axis=1)[:, 1:6]
    ]
    return (
        (approx_neighbours[::every, :, None] == exact_neighbours[:, None])
        .any(axis=2)
        .mean()
    )


def test_similar_products_share_cluster_and_have_high_neighbour_recall(
    spark, aisles, output
):
    actual = rows(alternatives.similar_products(spark, aisles, output))
    assert [row[:2] for row in actual] == [
        (cluster * 100 + i, rank)
        for cluster in range(6)
        for i in range(30)
        for rank in range(1, 6)
    ]
    assert all(
        product != other and product // 100 == other // 100
        for product, _, other, *_ in actual
    )
    assert nearest_neighbour_recall(spark, output, every=1) >= 0.9


def test_similar_products_hit_rate_beats_adjacent_click_baseline_on_holdout_week(
    spark, medium_shop, output
):
    recommended = defaultdict(list)
    coclicks = defaultdict(Counter)
    holdout = []
    for product, _, other, *_ in rows(
        alternatives.similar_products(
            spark, medium_shop, output, cutoff=date(2024, 3, 11)
        )
    ):
        recommended[product].append(other)
    sorted_clicks = sql(
        medium_shop,
        f"""
        SELECT session_id, time >= '2024-03-11', time, click_product_id FROM ({sql_definition("actions")})
        WHERE session_id IS NOT NULL AND time IS NOT NULL AND click_product_id IS NOT NULL
    """,
    )
    for (*group_key, _, product), (*next_group_key, _, other) in pairwise(
        sorted_clicks
    ):
        if group_key == next_group_key and product != other and group_key[1]:
            holdout.append((product, other))
        elif group_key == next_group_key and product != other:
            coclicks[product][other] += 1
            coclicks[other][product] += 1

    baseline = {
        product: sorted(counts, key=lambda other: (-counts[other], other))[:5]
        for product, counts in coclicks.items()
    }
    hit_rates = [
        np.mean(
            [
                other in top_k[product]
                for product, other in holdout
                if product in baseline
            ]
        )
        for top_k in (recommended, baseline)
    ]
    metrics = rows(
        spark.read.parquet(f"{output}/alternative_hit_share"), "list", "hit_share"
    )
    assert metrics[:2] == [
        ("alternatives", pytest.approx(hit_rates[0])),
        ("clicked_beside", pytest.approx(hit_rates[1])),
    ]
    assert hit_rates[0] > 1.2 * hit_rates[1]
    assert nearest_neighbour_recall(spark, output, every=10) >= 0.9
