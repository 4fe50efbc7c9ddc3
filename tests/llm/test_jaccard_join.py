"""Tests for the Jaccard similarity join, checked against brute-force results."""

from itertools import combinations

import numpy as np
import pytest

from shoptrail.llm import corpus as corpus_module
from shoptrail.llm.corpus import read_documents
from shoptrail.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    duplicate_classes,
    find_similar_pairs,
    similarity_classes,
)
from shoptrail.llm.kernels import minhash
from shoptrail.llm.kernels.arrays import unpack
from shoptrail.llm.queries import near_duplicate_classes
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_reference_sql,
    make_corpus,
    apply_random_edits,
    random_words,
    text,
    make_sliced_array,
    words_of,
)
from tests.support.compare import rows

CHAIN_WORDS = random_words(1, 300)
NEAR_DUPLICATE_DOCS = [
    *(
        (i, text(apply_random_edits(random_words(2, 150), i, i % 4 + 1)))
        for i in range(60)
    ),
    *(
        (100 + step, text(CHAIN_WORDS[10 * step : 10 * step + 104]))
        for step in range(12)
    ),
    (200, text(random_words(3, 104))),
    (201, text(random_words(3, 84))),
    (202, text(random_words(4, 104))),
    (203, text(random_words(4, 83))),
    (204, "too few words"),
    (205, "too\nfew  words"),
    (206, "too few"),
]


def jaccard(text_a, text_b):
    a, b = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(words_of, (text_a, text_b))
    )
    return len(a & b) / len(a | b)


def test_posterior_matches_numerical_integration():
    probabilities = np.linspace(0, 1, 200_001)[1:-1]

    def compute_posterior(matches, num_hashes):
        density = np.exp(
            matches * np.log(probabilities)
            + (num_hashes - matches) * np.log1p(-probabilities)
        )
        return density[probabilities >= 0.8 + 0.2 / 256].sum() / density.sum()

    for stage, min_matches in enumerate(minhash.compute_min_matches(0.8, 1e-4), 1):
        assert (
            compute_posterior(min_matches - 1, 36 * stage)
            < 1e-4
            <= compute_posterior(min_matches, 36 * stage)
        )


@pytest.mark.parametrize(("shared_words", "survivors"), [(84, 500), (54, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    texts = [
        text(random_words(seed, length))
        for seed in range(500)
        for length in (104, shared_words)
    ]
    signatures = unpack(minhash.signatures(make_sliced_array(texts), 5))[0].reshape(
        1000, -1
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = (shared_words - 4) / 100
    assert agreement.mean() == pytest.approx(similarity, abs=0.006)
    assert agreement.var() == pytest.approx(
        similarity * (1 - similarity) / minhash.SIGNATURE_SIZE, rel=0.25
    )
    min_matches = minhash.compute_min_matches(0.8, JaccardSettings.tolerance)
    assert (
        minhash.prune_candidate_pairs(
            signatures, min_matches, np.arange(1000).reshape(-1, 2).T
        ).shape[1]
        == survivors
    )


def test_finds_each_similar_pair_once_with_small_tiles(spark):
    actual = rows(
        find_similar_pairs(
            make_corpus(spark, NEAR_DUPLICATE_DOCS), JaccardSettings(tile_rows=7)
        )
    )
    scored_pairs = [
        (id_a, id_b, jaccard(text_a, text_b))
        for (id_a, text_a), (id_b, text_b) in combinations(NEAR_DUPLICATE_DOCS, 2)
    ]
    assert actual == [pair for pair in scored_pairs if pair[2] >= 0.8]
    assert {(200, 201, 0.8), (204, 205, 1.0), (100, 101, 90 / 110)} < set(
        actual
    ) and len(actual) > 200


def test_similarity_classes_handle_edge_cases_and_skewed_duplicates(spark):
    duplicates = [(1000 + i, NEAR_DUPLICATE_DOCS[0][1]) for i in range(50)]
    docs = make_corpus(
        spark,
        NEAR_DUPLICATE_DOCS
        + duplicates
        + EDGE_CASE_ROWS
        + [(300, f"{LONG_TEXT} and an end"), (None, NEAR_DUPLICATE_DOCS[1][1])],
    )
    actual = rows(similarity_classes(docs))
    assert actual == run_reference_sql("exact_similarity_classes", docs)
    assert {
        (111, 100, 1),
        (203, 203, 0),
        (906, 300, 1),
        (908, 908, 1),
        (902, 902, 0),
        (None, None, 0),
    } < set(actual)


def test_cluster_contraction_preserves_classes_and_link_counts(spark):
    base_words = random_words(7, 200)
    overlapping_words = random_words(7, 175) + random_words(8, 25)
    variants = [
        apply_random_edits(words, seed, seed % 5)
        for words in (base_words, overlapping_words, random_words(9, 60))
        for seed in range(70)
    ]
    docs = make_corpus(spark, enumerate(map(text, variants)))
    expected = run_reference_sql("exact_similarity_classes", docs)
    settings = JaccardSettings(tile_rows=12, crowd_rows=4)
    assert rows(similarity_classes(docs, settings)) == expected
    assert rows(duplicate_classes(docs, settings)) == [row[:2] for row in expected]


@pytest.mark.parametrize(
    ("operator", "edits"), [(similarity_classes, 1), (duplicate_classes, 3)]
)
def test_comparisons_scale_linearly_with_near_duplicate_count(
    spark, monkeypatch, operator, edits
):
    comparison_count = spark.sparkContext.accumulator(0)

    def with_counter(compare_fn):
        def wrapper(*args):
            comparison_count.add(args[-1].shape[1])
            return compare_fn(*args)

        return wrapper

    for name in ("first_meetings", "exact_jaccard"):
        monkeypatch.setattr(minhash, name, with_counter(getattr(minhash, name)))

    def count_comparisons(num_docs):
        initial_count = comparison_count.value
        base_words = random_words(10, 150)
        docs = make_corpus(
            spark,
            [
                (0, text(base_words)),
                *(
                    (i, text(apply_random_edits(base_words, i, edits)))
                    for i in range(1, num_docs)
                ),
            ],
        )
        assert rows(operator(docs), "class_id") == [(0,)] * num_docs
        return comparison_count.value - initial_count

    assert 2000 < count_comparisons(4000) < min(2.3 * count_comparisons(2000), 8000)


def test_real_corpus_classes_match_exact_join(spark, medium_shop):
    expected = run_reference_sql(
        "exact_similarity_classes", read_documents(spark, medium_shop)
    )
    assert rows(near_duplicate_classes(spark, medium_shop)) == expected


def test_deduplication_keeps_one_row_per_class_with_broadcast_disabled(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(corpus_module, "BROADCAST_DECISIONS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    words = random_words(5, 100)
    canonical_rows = [
        (1, text(words)),
        (2, text(random_words(6, 100))),
        *dict.fromkeys(EDGE_CASE_ROWS),
    ]
    duplicates = [
        (1, text(words), "en", "wiki"),
        (2, text(words[1:])),
        (None, text(words)),
        EDGE_CASE_ROWS[7],
        EDGE_CASE_ROWS[11],
    ]
    assert rows(
        drop_near_duplicates(make_corpus(spark, duplicates + canonical_rows))
    ) == rows(make_corpus(spark, canonical_rows))


def test_empty_input_returns_no_rows(spark):
    assert rows(similarity_classes(make_corpus(spark, []))) == []


def test_rejects_threshold_too_low_for_signature_size():
    assert [
        JaccardSettings(threshold).band_size() for threshold in (1, 0.8, 0.7, 0.6)
    ] == [6, 6, 4, 3]
    with pytest.raises(ValueError, match="tolerance"):
        JaccardSettings(0.2).band_size()
