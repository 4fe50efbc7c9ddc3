"""Tests for the filter audit, checked against reference SQL and sequential filtering."""

import random
from itertools import permutations

import pytest

from shoptrail.llm.corpus import read_documents, read_labels
from shoptrail.llm.filter_audit import LABELS, audit_filters, evaluate_standard_filters
from shoptrail.llm.queries import filter_interactions
from shoptrail.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    make_corpus,
    sort_rows,
    text,
)
from tests.support.compare import rows

WORDS = [f"w{i}" for i in range(200)]
BORDERLINE_DOCS = [
    (1, text(WORDS)),
    (2, text(WORDS[:199])),
    (3, text(WORDS[:100] * 2)),
    (4, text(WORDS[:100] * 2, ["w0"])),
    (5, "A" + "😀" * 49),
    (6, "A" + "É" * 48),
    (7, text(WORDS, ["|"])),
    (8, text(WORDS), "en", ""),
    (None, text(WORDS)),
]


def make_labels(spark, label_rows):
    return create_small_df(spark, label_rows, "doc_id long, quality int, toxic int")


def test_each_filter_rejects_documents_just_past_its_threshold(spark):
    filter_results = rows(
        evaluate_standard_filters(
            make_corpus(spark, BORDERLINE_DOCS), make_labels(spark, [])
        ),
        "doc_id",
        *"ABCDE",
    )
    failed_filters = [
        "".join(name for name, failed in zip("ABCDE", row[1:], strict=True) if failed)
        for row in filter_results
    ]
    assert failed_filters == ["", "A", "", "B", "A", "AC", "D", "E", ""]


def test_audit_handles_edge_cases_and_skewed_duplicates(spark):
    duplicates = [(1000 + i, "SAME #", "en", ["web", None][i % 2]) for i in range(30)]
    docs = make_corpus(spark, BORDERLINE_DOCS + EDGE_CASE_ROWS + duplicates)
    label_rows = [
        (2, 1, 1),
        (2, 1, 0),
        (6, None, 1),
        (8, 1, None),
        (902, 0, 1),
        (908, 1, 0),
        (None, 1, 1),
        (77, 1, 1),
    ]
    labels = make_labels(spark, label_rows)
    report = rows(
        audit_filters(evaluate_standard_filters(docs, labels), "ABCDE", list(LABELS))
    )
    assert (
        report == run_reference_sql("filter_interactions", docs, labels=labels)
        and len(report) == 5 * 600
    )


def test_real_corpus_audit_matches_reference_sql(spark, medium_shop):
    result = filter_interactions(spark, medium_shop)
    tables = read_documents(spark, medium_shop), read_labels(spark, medium_shop)
    assert rows(result) == run_reference_sql(
        "filter_interactions", tables[0], labels=tables[1]
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]


def test_custom_filter_audit_matches_sequential_filtering(spark):
    rng = random.Random(0)
    filter_names = ["short", "spam", "stale"]
    input_rows = [
        (rng.choice(["x", None]), *rng.choices([True, False, None], k=3))
        for _ in range(200)
    ]
    filter_results = create_small_df(
        spark, input_rows, "part string, short boolean, spam boolean, stale boolean"
    )

    expected = []
    for part in ("x", None):
        for filter_order in permutations(range(3)):
            remaining = [row[1:] for row in input_rows if row[0] == part]
            for step, filter_index in enumerate(filter_order, 1):
                passed = [
                    failure_flags
                    for failure_flags in remaining
                    if not failure_flags[filter_index]
                ]
                expected.append(
                    (
                        part,
                        ",".join(
                            filter_names[filter_index] for filter_index in filter_order
                        ),
                        step,
                        len(passed),
                        len(remaining) - len(passed),
                    )
                )
                remaining = passed
    assert rows(
        audit_filters(filter_results, filter_names),
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
    ) == sort_rows(expected)


def test_audit_handles_empty_input_and_rejects_too_many_filters(spark):
    filter_results = evaluate_standard_filters(
        make_corpus(spark, []), make_labels(spark, [(1, 1, 1)])
    )
    assert rows(audit_filters(filter_results, "ABCDE")) == []
    with pytest.raises(ValueError, match="filters"):
        audit_filters(filter_results, "ABCDEFGH")
