"""Tests for repeated passage detection, checked against quadratic chaining, exact window matches and injected duplicates."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, spark_partition_id, xxhash64

from shoptrail.llm import seeding
from shoptrail.llm.corpus import read_documents
from shoptrail.llm.kernels.arrays import mix64
from shoptrail.llm.kernels.chaining import ANCHOR_WORDS, Anchor, score_chains
from shoptrail.llm.kernels.seeds import generate_long_seeds, find_minimizers
from shoptrail.llm.kernels.words import split_words
from shoptrail.llm.passages import remove_passages, repeated_passages
from shoptrail.llm.queries import chained_passages
from shoptrail.llm.regions import cluster_matches, fetch_excerpts
from shoptrail.operators import joins
from shoptrail.sources.tables import create_small_df
from shoptrail.storage.scratch import materialize
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    random_words,
    text,
    words_of,
)
from tests.support.compare import rows
from tests.support.plans import physical_plan

SHARED = random_words(1, 120)
OTHER = random_words(2, 60)


@given(
    st.lists(
        st.builds(Anchor, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        max_size=25,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_fenwick_tree_chain_scores_match_quadratic_search(anchors):
    anchors, expected = sorted(anchors), []
    for anchor in anchors:
        predecessor_scores = [
            score
            - 0.25
            * (
                anchor.ours
                - previous.ours
                + anchor.theirs
                - previous.theirs
                - 2 * previous.length
            )
            for previous, score in zip(anchors, expected, strict=False)
            if previous.ours + previous.length <= anchor.ours
            and previous.theirs + previous.length <= anchor.theirs
        ]
        expected.append(
            anchor.length + ANCHOR_WORDS - 1 + max([0, *predecessor_scores])
        )
    assert score_chains(anchors, 0.25)[0] == expected


def test_minimizers_are_window_minima_within_document_bounds():
    kmers = mix64(np.arange(1, 499, dtype=np.uint64))
    bounds = np.array([0, 5, 5, 200, 207, 500])
    window_starts = [
        i
        for start, end in zip(bounds, bounds[1:], strict=False)
        for i in range(start, end - 6)
    ]
    assert find_minimizers(kmers, bounds, 3, 5).tolist() == sorted(
        {i + kmers[i : i + 5].argmin() for i in window_starts}
    )


def test_exact_fuzzy_and_reordered_passages_are_found_and_removed(spark):
    fuzzy = [
        *SHARED[:2],
        "changed",
        *SHARED[3:30],
        "two",
        "more",
        *SHARED[30:70],
        *SHARED[73:117],
        "x",
        *SHARED[118:],
    ]
    unique = {i: random_words(100 + i, 30) for i in range(12)}
    changed = [
        (2, text(unique[2], fuzzy, unique[3]), text(unique[2], unique[3])),
        (3, text(OTHER, unique[4], SHARED[:50]), text(unique[4]) + " "),
        (5, text(SHARED[:55], unique[7], SHARED[60:]), text(unique[7]) + " "),
        (1000, text(words_of(LONG_TEXT)[-70:], unique[9]), text(unique[9])),
        (None, text(SHARED), ""),
        (909, text(unique[9], OTHER), text(unique[9]) + " "),
        (909, text(unique[9], OTHER), text(unique[9]) + " "),
    ]
    unchanged = [
        (1, text(unique[0], SHARED, unique[1], OTHER)),
        (4, text(unique[5], SHARED[:49], unique[6])),
        (6, text(unique[10], unique[11], unique[8], unique[10], unique[11])),
        *EDGE_CASE_ROWS,
    ]
    docs = make_corpus(spark, [row[:2] for row in changed] + unchanged)
    passages = repeated_passages(docs)
    assert rows(passages.drop("content_key")) == [
        (2, 30, 149, 1, 30, 150, 115),
        (3, 0, 60, 1, 180, 240, 60),
        (3, 90, 140, 1, 30, 80, 50),
        (5, 0, 55, 1, 30, 85, 55),
        (5, 85, 145, 1, 90, 150, 60),
        (909, 30, 90, 1, 180, 240, 60),
        (1000, 0, 70, 906, 149_930, 150_000, 70),
        (None, 0, 120, 1, 30, 150, 120),
    ]
    assert rows(remove_passages(docs, passages)) == rows(
        make_corpus(spark, [row[::2] for row in changed] + unchanged)
    )


def test_finds_passage_with_fragments_in_lower_id_documents(spark):
    fragments = [OTHER[:39], OTHER[11:50], OTHER[21:], ["la"] * 25]
    full_passages = [OTHER, OTHER, ["la"] * 109, ["la"] * 109]
    input_rows = [
        (i, text(random_words(200 + i, 30), part, random_words(300 + i, 30)))
        for i, part in enumerate(fragments + full_passages)
    ]
    actual = rows(repeated_passages(make_corpus(spark, input_rows)).drop("content_key"))
    assert actual == [(5, 30, 90, 4, 30, 90, 60), (7, 30, 139, 6, 30, 139, 109)]


def wrap_in_unique_words(parts):
    """Return a (doc_id, words) pair per part, padded on both sides with words unique to that document."""
    return [
        (i, [*random_words(20_000 + i, 20), *part, *random_words(40_000 + i, 20)])
        for i, part in enumerate(parts)
    ]


def test_finds_edited_copy_despite_many_earlier_fragments_of_original(spark):
    parts, expected = [], set()
    for case in range(100):
        original = random_words(700 + case, 60)
        if case < 50:
            fragments = [original[:26], original[18:44], original[36:]]
            copy = [*original[:case], "changed", *original[case + 1 :]]
        else:
            fragments = [original[:39], original[11:49], original[21:]] * 5
            copy = apply_random_edits(original, case, 2)
        parts += [*fragments, original, *fragments, copy]
        expected.add((len(parts) - 1, len(parts) - 2 - len(fragments)))
    docs = make_corpus(
        spark, [(doc_id, text(words)) for doc_id, words in wrap_in_unique_words(parts)]
    )
    assert set(rows(repeated_passages(docs), "doc_id", "source_doc_id")) == expected


def has_shared_passage(query_words, source_words):
    """Return whether the best local alignment (+1 per match, -1 per edit) has at least 50 query words and 40 matches."""
    if (Counter(query_words) & Counter(source_words)).total() < 40:
        return False
    best = empty_cell = (0, 0, 0)
    row = [empty_cell] * (len(source_words) + 1)
    for query_word in query_words:
        previous_row, row = row, [empty_cell]
        for source_word, diagonal, up in zip(
            source_words, previous_row, previous_row[1:], strict=False
        ):
            is_match = query_word == source_word
            left = row[-1]
            aligned = (
                diagonal[0] + 2 * is_match - 1,
                diagonal[1] + is_match,
                diagonal[2] + 1,
            )
            cell = max(aligned, (up[0] - 1, up[1], up[2] + 1), (left[0] - 1, *left[1:]))
            row.append(cell if cell[0] > 0 else empty_cell)
        best = max(best, max(row), key=lambda cell: cell[0])
    return best[1] >= 40 and best[2] >= 50


def test_recall_against_all_pairs_alignment(spark, medium_shop):
    rng = random.Random(0)
    corpus_words = [
        words_of(doc_text)
        for _, doc_text in rows(read_documents(spark, medium_shop), "doc_id", "text")
    ]
    originals = [
        words[20 : rng.randint(75, 110)]
        for words in corpus_words
        if len(set(words[20:110])) > 50
    ][:240]
    parts = []
    for case, original in enumerate(originals):
        third, period = len(original) // 3, 4 + case // 3 % 4
        evenly_edited = [
            f"changed{case}" if position % period == 3 else word
            for position, word in enumerate(original)
        ]
        fragments = [
            original[: third + 6],
            original[third - 2 : 2 * third + 4],
            original[2 * third - 4 :],
        ]
        randomly_edited = apply_random_edits(
            original, case, rng.randint(1, len(original) // 5)
        )
        parts += [
            [original, evenly_edited],
            [original, randomly_edited],
            [*fragments, original, randomly_edited],
        ][case % 3]
    tokenized_docs = wrap_in_unique_words(parts)

    inverted_index = defaultdict(set)
    expected = set()
    for i, words in tokenized_docs:
        overlap_counts = Counter(
            other_id for word in words for other_id in inverted_index[word]
        )
        if any(
            count >= 40 and has_shared_passage(words, tokenized_docs[other_id][1])
            for other_id, count in overlap_counts.items()
        ):
            expected.add(i)
        for word in words:
            inverted_index[word].add(i)
    docs = make_corpus(spark, [(i, text(words)) for i, words in tokenized_docs])
    actual = {doc_id for (doc_id,) in rows(repeated_passages(docs), "doc_id")}
    assert (
        len(actual & expected) >= 0.9 * len(expected) > 200
        and len(actual - expected) <= 2
    )


def test_phrase_in_every_document_does_not_skew_partitions(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(seeding, "DOCUMENTS_PER_SALT", 50)
    phrase = concat(
        lit("one very common phrase of nine words or so it is, number "), "id"
    ).alias("text")
    matches = seeding.match_kmers(
        spark.range(5000).select(col("id").alias("number"), phrase), 0.0, materialize
    )
    partition_sizes = [
        count
        for _, count in rows(
            matches.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) >= 4999
        and max(partition_sizes) < 2 * np.mean(partition_sizes)
    )


def test_evenly_and_randomly_edited_passages_are_found(spark):
    originals = [random_words(400 + case, 64) for case in range(40)]
    evenly_edited = [
        [
            "changed" if position % (5 + case % 6) == 4 else word
            for position, word in enumerate(words)
        ]
        for case, words in enumerate(originals[:18])
    ]
    randomly_edited = [
        apply_random_edits(words, case, 9) for case, words in enumerate(originals[18:])
    ]
    parts = enumerate(originals + evenly_edited + randomly_edited)
    docs = make_corpus(
        spark,
        [
            (i, text(random_words(500 + i, 30), part, random_words(600 + i, 30)))
            for i, part in parts
        ],
    )
    assert set(rows(repeated_passages(docs), "doc_id", "source_doc_id")) == {
        (40 + i, i) for i in range(40)
    }


def test_frequent_passage_and_repetitive_copies_scale_linearly(spark):
    shared_passage_rows = [
        (i, text(random_words(1000 + i, i % 7), OTHER)) for i in range(400)
    ]
    repetitive_rows = [
        (500 + i, text(["la"] * 20_000, ["di", "da"] * 5000)) for i in range(2)
    ]
    # Two documents happen to have the same word before the passage, which makes a longer repeat.
    assert words_of(shared_passage_rows[236][1])[4:] == words_of(
        shared_passage_rows[120][1]
    )
    expected = [
        *((i, i % 7, i % 7 + 60, 0, 0, 60, 60) for i in range(1, 400)),
        (236, 4, 65, 120, 0, 61, 61),
        (501, 0, 30_000, 500, 0, 30_000, 30_000),
    ]
    assert rows(
        repeated_passages(
            make_corpus(spark, shared_passage_rows + repetitive_rows)
        ).drop("content_key")
    ) == sorted(expected)


def test_finds_all_fifty_word_repeats_in_real_corpus_without_false_positives(
    spark, medium_shop
):
    words = {
        doc_id: words_of(doc_text)
        for doc_id, doc_text in rows(
            read_documents(spark, medium_shop), "doc_id", "text"
        )
    }
    covered = defaultdict(set)
    for doc_id, start, end, source_id, source_start, source_end, matches in rows(
        chained_passages(spark, medium_shop)
    ):
        source_words = set(words[source_id][source_start:source_end])
        assert (
            source_id < doc_id
            and sum(word in source_words for word in words[doc_id][start:end])
            >= matches
            >= 40
        )
        covered[doc_id].update(range(start, end))

    first_seen, repeats = {}, 0
    for doc_id, doc_words in words.items():
        for start in range(len(doc_words) - 49):
            if (
                first_seen.setdefault(
                    hash(tuple(doc_words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                assert covered[doc_id].issuperset(range(start, start + 50))
                repeats += 1
    assert repeats > 1000


@pytest.mark.parametrize(
    "given_rows", [[], EDGE_CASE_ROWS[:4]], ids=["empty", "wordless"]
)
def test_empty_or_trivial_corpus_has_no_repeated_passages(spark, given_rows):
    docs = make_corpus(spark, given_rows)
    passages = repeated_passages(docs)
    assert rows(passages) == [] and rows(remove_passages(docs, passages)) == rows(docs)


def test_seed_filter_scales_with_seed_count(spark, monkeypatch):
    monkeypatch.setattr(seeding, "FEWEST_SLOTS", 1 << 14)
    seeds_df = spark.range(500_000).select(xxhash64("id").alias("seed"))
    known_seeds = seeds_df.toArrow()["seed"].to_numpy()
    random_seeds = np.random.default_rng(0).integers(2**48, size=100_000)
    seed_filter = seeding._SeedFilter(seeds_df)
    assert len(seed_filter.passing(known_seeds)) == len(known_seeds)
    assert len(seed_filter.passing(random_seeds)) < 0.05 * len(random_seeds)


def test_long_seeds_match_exactly_once_when_filter_capacity_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(seeding, "MOST_SLOTS", 1 << 14)
    monkeypatch.setattr(seeding, "SEEDS_PER_SLOT", 1)
    doc_text = " ".join(f"w{i}" for i in range(20_000))
    words = split_words(pa.array([doc_text]))
    _, windows = next(
        generate_long_seeds(words.hashes().astype("<u4"), words.bounds, 50)
    )
    seeds = [(2, *indexed_seed) for indexed_seed in enumerate(windows.tolist())]
    seeds_df = create_small_df(spark, seeds, "number long, position int, seed long")
    texts = create_small_df(
        spark, [(1, doc_text), (2, doc_text)], "number long, text string"
    )
    matches = seeding.match_long_seeds(texts, seeds_df, 50, materialize)
    assert rows(matches, "position", "holder", "held_at") == [
        (position, 1, position) for position in range(20_000 - 49)
    ]


def test_fetch_excerpts_does_not_shuffle_text_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = materialize(
        make_corpus(spark, enumerate([text(SHARED)] * 3)).selectExpr(
            "doc_id", "text", "doc_id AS number"
        )
    )
    matches = create_small_df(
        spark, [(1, 5, 5, 0)], "number long, position int, held_at int, holder long"
    )
    below_limit_df = fetch_excerpts(
        cluster_matches(matches, 3, 64, 16), texts, 3, 64, materialize
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    above_limit_df = fetch_excerpts(
        cluster_matches(matches, 3, 64, 16), texts, 3, 64, materialize
    )
    shuffles = [
        block
        for block in physical_plan(above_limit_df).split("\n\n")
        if "hashpartitioning" in block
    ]
    assert shuffles and not any("text#" in block for block in shuffles)
    assert (
        rows(above_limit_df, "holder", "words")
        == rows(below_limit_df, "holder", "words")
        != []
    )


def test_passage_search_cleans_up_shuffle_files(spark):
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs = make_corpus(spark, [(doc_id, text(SHARED)) for doc_id in range(2)])
    files_before = list_shuffle_files()
    passages = repeated_passages(docs)
    assert passages.select("doc_id", "source_doc_id").collect() == [(1, 0)]
    assert list_shuffle_files() <= files_before
