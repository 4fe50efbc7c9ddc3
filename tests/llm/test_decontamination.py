"""Tests for decontamination, using a reference Smith-Waterman implementation and injected benchmark leaks."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.corpus import read_benchmark, read_documents
from shoptrail.llm.decontamination import (
    ContaminationRules,
    find_benchmark_matches,
    build_contamination_report,
    decontaminate,
)
from shoptrail.llm.kernels.alignment import smith_waterman
from shoptrail.llm.queries import benchmark_contamination
from shoptrail.sources.tables import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    sort_rows,
    random_words,
    text,
)
from tests.support.compare import rows

ITEM = random_words(1, 30)
LONG_ITEM = random_words(2, 200)
SHORT_ITEM = random_words(3, 5)
TEMPLATE = random_words(4, 20)
BENCHMARK_ITEMS = [
    (1, text(ITEM)),
    (2, text(LONG_ITEM)),
    (3, text(SHORT_ITEM)),
    (4, text(ITEM).upper()),
    (5, None),
    (6, "..."),
    (None, text(random_words(5, 20))),
    *((10 + i, text(TEMPLATE, random_words(100 + i, 8))) for i in range(11)),
]
BEFORE = random_words(6, 100)
AFTER = random_words(7, 100)
CONTAMINATED_DOCS = [
    (1, text(BEFORE, ITEM, AFTER)),
    (2, "“" + ",\n".join(ITEM).title() + "”"),
    (3, text(BEFORE, apply_random_edits(ITEM, 0, 7), AFTER)),
    (4, text(word if i % 4 < 3 else "other" for i, word in enumerate(ITEM))),
    (5, text(BEFORE, LONG_ITEM[50:63], AFTER)),
    (6, text(BEFORE, SHORT_ITEM)),
    (7, f"{LONG_TEXT} {text(ITEM)}"),
    (8, text(random_words(5, 20))),
    (909, text(ITEM)),
    (None, text(AFTER, ITEM)),
]
CLEAN_DOCS = [
    (20, text(BEFORE, ITEM[:7], AFTER)),
    (21, text(sorted(ITEM))),
    (22, text(BEFORE, TEMPLATE, AFTER)),
    (23, text(BEFORE, SHORT_ITEM[:3])),
    (24, text(SHORT_ITEM[3:], AFTER)),
    *EDGE_CASE_ROWS,
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id long, text string")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=20)] * 2)
@settings(deadline=None, database=None)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )
    assert (
        score == 0 or reference_alignment_score(item, passage[start : end - 1]) < score
    )


def test_matches_verbatim_edited_and_partial_leaks_in_any_block(spark):
    rules = ContaminationRules(block_words=200)
    matches = rows(
        find_benchmark_matches(
            make_corpus(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
            make_benchmark(spark),
            rules,
        )
    )
    item_by_doc = {row[0]: row[1] for row in matches}
    assert item_by_doc == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 2,
        6: 3,
        7: 1,
        8: None,
        909: 1,
        None: 1,
    } and len(matches) == len(CONTAMINATED_DOCS)
    assert {
        dict(CONTAMINATED_DOCS)[doc_id][start:end]
        for doc_id, _, start, end, *_ in matches
        if doc_id in (1, 7)
    } == {text(ITEM)}
    assert [row[4:] for row in matches if row[0] in (2, 4, 5)] == [
        (60, 1.0),
        (39, 0.65),
        (26, 0.065),
    ]


def test_matches_shared_reading_passage_without_its_questions(spark):
    passage = random_words(8, 80)
    items = [
        (item_id, text(passage, random_words(200 + item_id, 8 if item_id == 7 else 10)))
        for item_id in range(30)
    ]
    quotes = [passage, apply_random_edits(passage, 2, 8), passage[30:50], passage[:7]]
    docs = make_corpus(
        spark,
        [(doc_id, text(BEFORE, quote, AFTER)) for doc_id, quote in enumerate(quotes)],
    )
    assert rows(
        find_benchmark_matches(docs, make_benchmark(spark, items)), "doc_id", "item_id"
    ) == [(0, 7), (1, 7), (2, 7)]


def test_matches_unsegmented_scripts_at_character_level(spark):
    # These questions are synthetic test data.
    chinese = "一列火车每小时行驶六十公里那么三小时能走多远"
    japanese = "りんごを三つ買ったら全部でいくらになりますか"
    input_rows = [
        (1, f"昨天老师问我们：{chinese}？大家都答对了。"),
        (2, chinese.replace("六十", "80").replace("那么", "，请问")),
        (3, f"𠮷田さんは「{japanese}」と聞いた。"),
        (4, "一列火车每小时都从这里经过，孩子们很喜欢看。"),
    ]
    matches = rows(
        find_benchmark_matches(
            make_corpus(spark, input_rows),
            make_benchmark(spark, [(1, f"{chinese}？"), (2, japanese)]),
        )
    )
    assert [row[:2] for row in matches] == [(1, 1), (2, 1), (3, 2)]
    assert [
        dict(input_rows)[doc_id][start:end]
        for doc_id, _, start, end, *_ in matches[::2]
    ] == [chinese, japanese]


def test_short_items_match_in_full_and_common_ones_only_as_entire_document(spark):
    items = make_benchmark(
        spark, [(1, "Yes."), (2, "zorblaxian quibble"), (3, "flumgrobbing")]
    )
    input_rows = [
        (1, "yes"),
        (2, "a Zorblaxian quibble, yes"),
        (3, "no flumgrobbing"),
        (4, "zorblaxian"),
        (5, "quibble, " + "yes " * 50),
    ]
    assert rows(
        find_benchmark_matches(make_corpus(spark, input_rows), items),
        "doc_id",
        "item_id",
    ) == [(1, 1), (2, 2), (3, 3)]


def test_recall_against_brute_force_alignment(spark, medium_shop):
    def tokenize(content):
        return re.findall(r"[^\W_]+", content.lower())

    def replace_every_nth(n, words, replace_fn):
        return [
            token
            for i, word in enumerate(words)
            for token in ([word], replace_fn(word))[i % n == n - 1]
        ]

    edit_fns = {
        "third changed": lambda words, _: replace_every_nth(
            3, words, lambda _: ["changed"]
        ),
        "third dropped": lambda words, _: replace_every_nth(3, words, lambda _: []),
        "added after two": lambda words, _: replace_every_nth(
            2, words, lambda word: [word, "added"]
        ),
        "second changed": lambda words, _: replace_every_nth(
            2, words, lambda _: ["changed"]
        ),
        "half at random": lambda words, seed: apply_random_edits(
            words, seed, len(words) // 2
        ),
    }
    items = [
        tokenize(item) for (item,) in rows(read_benchmark(spark, medium_shop), "text")
    ]
    injected = [
        (name, [*BEFORE[:10], *edit_fn(words, i), *AFTER[:10]])
        for name, edit_fn in edit_fns.items()
        for i, words in enumerate(items)
    ]
    targets = [
        (
            np.array(item),
            Counter(item),
            ContaminationRules().least_score(len(item), len(item)),
        )
        for item in items
    ]

    def matches_any_item(words):
        counts = Counter(words)
        candidates = (
            (item, min_score)
            for item, item_counts, min_score in targets
            if 2 * (item_counts & counts).total() >= min_score
        )
        return any(
            smith_waterman(item, np.array(words)).score >= min_score
            for item, min_score in candidates
        )

    injected_docs = make_corpus(
        spark, [(-1 - i, text(words)) for i, (_, words) in enumerate(injected)]
    ).select("doc_id", "text")
    docs = injected_docs.union(
        read_documents(spark, medium_shop).select(injected_docs.columns)
    )
    flagged = {
        -1 - doc_id
        for (doc_id,) in rows(
            find_benchmark_matches(docs, read_benchmark(spark, medium_shop)), "doc_id"
        )
    }
    expected = {i for i, (_, words) in enumerate(injected) if matches_any_item(words)}
    assert {i for i in flagged if i >= 0} <= expected
    expected_counts, detected_counts = (
        Counter(injected[i][0] for i in indices)
        for indices in (expected, expected & flagged)
    )
    assert expected_counts["third changed"] == len(items) and all(
        detected_counts[name] >= 0.9 * expected_counts[name] for name in edit_fns
    )


def test_removes_widespread_leak_and_keeps_clean_rows(spark):
    leaked_rows = [
        (1000 + i, text(random_words(1000 + i, 5), apply_random_edits(ITEM, 1, 5)))
        for i in range(15)
    ]
    clean_df = decontaminate(
        make_corpus(
            spark,
            CONTAMINATED_DOCS[:6] + CONTAMINATED_DOCS[7:] + leaked_rows + CLEAN_DOCS,
        ),
        make_benchmark(spark),
    )
    assert rows(clean_df) == rows(make_corpus(spark, CLEAN_DOCS))


def test_real_corpus_contamination_matches_ngram_overlap(spark, medium_shop):
    def extract_13grams(content):
        words = ["".join(filter(str.isalnum, word)) for word in content.lower().split()]
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_13grams(item)
            for (item,) in rows(read_benchmark(spark, medium_shop), "text")
        )
    )
    docs = rows(read_documents(spark, medium_shop), "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_13grams(content)))
        for doc_id, content in docs
    ]
    assert (
        rows(benchmark_contamination(spark, medium_shop), "doc_id", "contaminated")
        == expected
    )


@pytest.mark.parametrize(
    ("given_rows", "items"),
    [([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS, [])],
    ids=["no documents", "no items"],
)
def test_empty_corpus_or_benchmark_has_no_matches(spark, given_rows, items):
    report = build_contamination_report(
        make_corpus(spark, given_rows), make_benchmark(spark, items)
    )
    assert rows(report) == sort_rows((row[0], False, None, 0.0) for row in given_rows)
