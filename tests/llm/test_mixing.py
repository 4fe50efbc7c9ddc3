"""Tests for source mixing, checked against hand-computed targets and a pure-Python reference."""

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from shoptrail.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from shoptrail.llm.queries import source_mix
from shoptrail.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows, words_of
from tests.support.compare import rows


def reference_redistributed_targets(sizes):
    weights = dict(
        zip((source for (source,) in sort_rows(zip(sizes))), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        remaining_budget, uncapped_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: capped.get(
                source, remaining_budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        if not (
            over_cap := [
                source for source in sizes if targets[source] > 3 * sizes[source]
            ]
        ):
            return targets
        capped |= {source: 3 * sizes[source] for source in over_cap}


def test_each_source_is_within_one_document_of_target(spark, output, configure):
    rng = random.Random(0)
    sources = ["hot"] * 40 + ["B", "a", "é", "～", "😀", None] * 6 + ["A", "tiny"]
    input_rows = [
        (n, "w " * int(rng.paretovariate(2) * 20), "en", rng.choice(sources))
        for n in range(3000)
    ]
    input_rows += [(3000, None, "en", "void"), (3001, "", "en", "hot")]
    make_corpus(spark, input_rows).write.parquet(f"{output}/documents.parquet")
    plan = rows(source_mix(spark, output))

    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for (_, text, _, source), row in zip(input_rows, plan, strict=True):
        sizes[source] += len(words_of(text))
        sampled_words[source] += row[4]
        max_doc_size[source] = max(max_doc_size[source], row[1])
    targets = reference_redistributed_targets(sizes)
    assert [row[:4] for row in plan] == [
        (doc_id, len(words_of(text)), sizes[source], pytest.approx(targets[source]))
        for doc_id, text, _, source in input_rows
    ]
    assert targets["A"] == 3 * sizes["A"] and targets["hot"] < sizes["hot"] / 2
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size[source]
        for source in sizes
    )
    assert all(
        abs(words / size - target / source_size) < 1
        for _, size, source_size, target, words, *_ in plan
        if size
    )

    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert rows(source_mix(spark, output)) == plan
    assert rows(source_mix(spark, output, seed=1)) != plan


def test_matches_per_source_systematic_sampling_including_duplicate_rows(spark):
    input_rows = [(7, "w " * 10, "en", "b")] * 1000 + [
        (i, "w " * (1 + i % 9), "en", "ab"[i % 3 == 0]) for i in range(10, 1200)
    ]
    docs = make_corpus(spark, input_rows)
    weights = assign_round_robin_weights(docs, [5, 2, 1])
    scale = 2**24
    tie_break = xxhash64("doc_id", xxhash64("text", "source")).alias("tie_break")
    offset = pmod(xxhash64(lit(0), "source"), lit(scale)).alias("offset")
    sorted_rows = rows(
        docs.select(
            "source",
            (length("text") / 2).cast("int").alias("size"),
            tie_break,
            "doc_id",
            offset,
        )
    )
    sizes = {
        source: sum(row[1] for row in sorted_rows if row[0] == source)
        for source in "ab"
    }
    targets = reference_redistributed_targets(sizes)
    running_totals = {}
    expected = []
    for source, size, _, doc_id, start in sorted_rows:
        previous_total = running_totals.get(source, start)
        running_totals[source] = previous_total + round(
            targets[source] / sizes[source] * scale
        )
        expected.append(
            (
                doc_id,
                source,
                size,
                running_totals[source] // scale - previous_total // scale,
            )
        )

    assert rows(
        plan_mix(docs, weights), "doc_id", "source", "size", "copies"
    ) == sorted(expected)
    assert all(
        abs(
            sum(size * n for _, doc_source, size, n in expected if doc_source == source)
            - targets[source]
        )
        <= 10
        for source in "ab"
    )
    assert rows(mix_sources(docs, weights), "doc_id") == sorted(
        (doc_id,) for doc_id, *_, n in expected for _ in range(n)
    )


def test_redistributes_excess_of_capped_source_and_excludes_unlisted_source(spark):
    sources = "a" * 2 + "b" * 40 + "c" * 20 + "d" * 4
    docs = make_corpus(
        spark,
        [(doc_id, "w " * 10, "en", source) for doc_id, source in enumerate(sources)],
    )
    weights = create_small_df(
        spark,
        [("a", 5), ("b", 1), ("c", 1), ("c", 1), ("e", 9)],
        "source string, weight int",
    )
    by_source = (
        plan_mix(docs, weights)
        .groupBy("source", "target")
        .agg(F.sum("taken"), F.max("copies"))
    )
    assert rows(by_source) == [
        ("a", 60, 60, 3),
        ("b", 200, 200, 1),
        ("c", 400, 400, 2),
        ("d", 0, 0, 0),
    ]


def test_edge_case_rows_are_replicated_as_planned(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    weights = assign_round_robin_weights(docs, [5, 2, 1])
    assert rows(weights) == [("Web", 5), ("books", 2), ("web", 1), ("é", 5), (None, 2)]
    plan = rows(plan_mix(docs, weights), "doc_id", "size", "copies")
    copies = {
        row: 3 * bool(words_of(row[1])) if row[0] != 906 else 1
        for row in EDGE_CASE_ROWS
    }
    assert plan == sort_rows(
        (row[0], len(words_of(row[1])), copies[row]) for row in EDGE_CASE_ROWS
    )
    expected = make_corpus(
        spark, [row for row in EDGE_CASE_ROWS for _ in range(copies[row])]
    )
    assert rows(mix_sources(docs, weights)) == rows(expected)


@pytest.mark.parametrize(
    "given_rows", [[], EDGE_CASE_ROWS[:3]], ids=["empty", "wordless"]
)
def test_corpus_without_words_yields_no_samples(spark, given_rows):
    docs = make_corpus(spark, given_rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, [1]))
    assert rows(plan.drop("source")) == [(row[0], 0, 0, 0, 0, 0) for row in given_rows]
