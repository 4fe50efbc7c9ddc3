"""Tests the repetition rules against brute-force and SQL reference implementations."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from shoptrail.llm.corpus import read_documents
from shoptrail.llm.kernels.suffix_arrays import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from shoptrail.llm.queries import repetition_quality
from shoptrail.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    make_corpus,
    random_words,
    text,
)
from tests.support.compare import rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SYMBOLS = st.lists(st.integers(1, 3), max_size=60).map(lambda symbols: [*symbols, 0])


@given(SYMBOLS)
@settings(deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array = build_suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    lcp = [
        [a == b for a, b in zip(*pair, strict=False)].index(False)
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [0, *lcp]


@given(SYMBOLS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_maximal_repeats_match_brute_force(symbols, min_length):
    occurrences = defaultdict(list)
    for start in range(len(symbols)):
        for end in range(start + min_length, len(symbols)):
            occurrences[tuple(symbols[start:end])].append(start)
    expected = {
        repeat: starts
        for repeat, starts in occurrences.items()
        if len({symbols[pos - 1] for pos in starts}) > 1
        and len({symbols[pos + len(repeat)] for pos in starts}) > 1
    }
    repeats, lengths = find_maximal_repeats(np.array(symbols), min_length)
    assert len(repeats) == len(expected)
    assert lengths.max() == max(map(len, expected), default=0)
    assert {
        pos + offset for pos, length in enumerate(lengths) for offset in range(length)
    } == {
        pos + offset
        for repeat, starts in expected.items()
        for pos in starts
        for offset in range(len(repeat))
    }


def test_each_rule_rejects_documents_independently(spark):
    passage = random_words(1, 251)
    phrase = random_words(2, 5)
    docs = make_corpus(
        spark,
        [
            (1, text(random_words(3, 19))),
            (2, text(random_words(3, 20))),
            (3, text(passage[:15], random_words(4, 70), passage[:15])),
            (4, text(passage[:15], random_words(4, 69), passage[:15])),
            (5, text(*(phrase + [word] for word in random_words(5, 10)))),
            (6, text(passage, random_words(6, 2000), passage)),
            (7, text(["again"] * 100_000)),
        ],
    )
    result = evaluate_repetition(docs)
    assert rows(
        result,
        "doc_id",
        "base_failed",
        "kept",
        "n_maximal_repeats",
        "n_covered_words",
        "longest_repeat",
    ) == [
        (1, True, False, 0, 0, 0),
        (2, False, True, 0, 0, 0),
        (3, False, True, 1, 30, 15),
        (4, True, False, 1, 30, 15),
        (5, False, False, 1, 50, 5),
        (6, False, False, 1, 502, 251),
        (7, True, False, 99_996, 100_000, 99_999),
    ]
    assert rows(result.where("doc_id = 3").select(inline("repeat_spans"))) == [
        (0, 15),
        (85, 100),
    ]
    assert rows(drop_repetitive(docs)) == rows(docs.where("doc_id in (2, 3)"))


@pytest.mark.parametrize(
    "given_rows",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []],
    ids=["odd", "wordless", "empty"],
)
def test_edge_case_metrics_match_reference_sql(spark, given_rows):
    docs = make_corpus(spark, given_rows)
    assert rows(evaluate_repetition(docs), *BASE_COLUMNS) == run_reference_sql(
        "base_quality_measures", docs
    )


def test_corpus_metrics_match_reference_sql_and_high_quality_documents_are_kept(
    spark, medium_shop
):
    result = repetition_quality(spark, medium_shop)
    assert rows(result, *BASE_COLUMNS) == run_reference_sql(
        "base_quality_measures", read_documents(spark, medium_shop)
    )
    high_quality = result.join(
        spark.read.parquet(f"{medium_shop}/labels.parquet"), "doc_id"
    ).where("quality = 1")
    assert np.mean(rows(high_quality.where("n_words >= 20"), "kept")) > 0.99


def test_rejects_min_repeat_words_above_window_size(spark):
    with pytest.raises(ValueError, match="min_repeat_words"):
        evaluate_repetition(make_corpus(spark, []), RepetitionRules(min_repeat_words=9))
