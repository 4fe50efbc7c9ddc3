"""Tests for the license scan, checked against reference SQL and brute-force fuzzy matching."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.llm import corpus as corpus_module
from shoptrail.llm.corpus import read_documents
from shoptrail.llm.license_scan import scan_licenses
from shoptrail.llm.license_texts import NOTICES, build_standard_templates
from shoptrail.llm.queries import document_licenses
from shoptrail.sources.tables import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_reference_sql,
    make_corpus,
    apply_random_edits,
    sort_rows,
    random_words,
    text,
)
from tests.support.compare import rows
from tests.support.plans import physical_plan

BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
LICENSE_NAME_DOCS = [
    (1, "GNU General\nPublic-LICENSE, the MIT license; (cc_by) and Apache License"),
    (1, "mit license"),
    (2, "cc by " * 3000),
    (2, "cc by " * 3000),
    (
        3,
        "gnu general public, MİT License, émit license, mit license, apache licenses, cc",
    ),
    (4, "gnu general gnu general public license general public license"),
    (5, f"{LONG_TEXT} CC BY-NC 4.0. All rights reserved."),
    (None, "apache license"),
]


def make_templates(spark, template_rows):
    return create_small_df(
        spark,
        template_rows,
        "template_id long, label string, text string, min_similarity double",
    )


def min_edit_distance(template, words):
    """Return the minimum edit distance between the template and any contiguous span of words."""
    row = np.zeros(len(words) + 1, int)
    offsets = np.arange(len(words) + 1)
    words = np.array(words)
    for i, word in enumerate(template, 1):
        costs = np.append(i, np.minimum(row[:-1] + (words != word), row[1:] + 1))
        row = np.minimum.accumulate(costs - offsets) + offsets
    return row.min()


@pytest.mark.parametrize(
    "broadcast_rows", [1_000_000, -1], ids=["broadcast", "shuffled"]
)
def test_finds_all_license_names_in_edge_case_rows(
    spark, output, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(corpus_module, "BROADCAST_DECISIONS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_corpus(spark, LICENSE_NAME_DOCS + EDGE_CASE_ROWS)
    docs.write.parquet(f"{output}/documents.parquet")
    result = document_licenses(spark, output)
    assert rows(result, *BASE_COLUMNS) == run_reference_sql(
        "common_license_names", docs
    )
    assert rows(result.where("doc_id IN (3, 5, 901)"), "doc_id", "labels", "score") == [
        (3, "", 0.0),
        (5, "all-rights-reserved,cc-by,cc-by-nc", 1.0),
        (901, "", 0.0),
    ]


def test_fuzzy_matches_agree_with_brute_force_search(spark):
    templates = [
        random_words(template_id, length)
        for template_id, length in enumerate([9, 20, 45, 120])
    ]
    copies = [
        apply_random_edits(template, seed, seed % (len(template) // 3))
        for template in templates
        for seed in range(60)
    ]
    doc_words = [
        [
            *random_words(100 + doc_id, doc_id % 7),
            *copy,
            *random_words(500 + doc_id, doc_id % 5),
        ]
        for doc_id, copy in enumerate(copies)
    ]
    templates_df = make_templates(
        spark,
        [
            (template_id, "x", text(words), 0.8)
            for template_id, words in enumerate(templates)
        ],
    )
    scanned = rows(
        scan_licenses(
            make_corpus(spark, enumerate(map(text, doc_words))), templates_df
        ),
        "doc_id",
        "matches",
    )

    actual = {
        (doc_id, match["template_id"]): match["similarity"]
        for doc_id, matches in scanned
        for match in matches
    }
    best_similarities = {
        (doc_id, template_id): 1 - min_edit_distance(template, words) / len(template)
        for doc_id, words in enumerate(doc_words)
        for template_id, template in enumerate(templates)
    }
    expected = {
        pair for pair, similarity in best_similarities.items() if similarity >= 0.8
    }
    assert actual == {pair: best_similarities[pair] for pair in expected} and 100 < len(
        expected
    ) < len(doc_words)
    for doc_id, matches in scanned:
        for match in matches:
            template, span = (
                templates[match["template_id"]],
                doc_words[doc_id][match["start"] : match["end"]],
            )
            edits = min_edit_distance(template, doc_words[doc_id])
            assert min_edit_distance(template, span) == edits
            assert (
                min_edit_distance(template, span[1:]) > edits
                and min_edit_distance(template, span[:-1]) > edits
            )
    assert all(len(matches) <= 1 for _, matches in scanned)


def test_matches_full_license_text_when_shifted_ends_have_no_seed_hits(spark):
    template = random_words(1, 2000)
    prefix = [
        *template[:2],
        "new",
        *template[2:4],
        "new",
        *template[4:6],
        "new",
        *template[6:8],
        "new",
    ]
    copy = [*prefix, *apply_random_edits(template[8:-20], 1, 150), *template[-20:]]
    words = [*random_words(2, 700), *copy, *random_words(3, 700)]
    templates_df = make_templates(spark, [(7, "x", text(template), 0.8)])
    ((_, _, (match,)),) = rows(
        scan_licenses(make_corpus(spark, [(1, text(words))]), templates_df)
    )
    assert (match["start"], match["end"]) == (700, 700 + len(copy))
    assert match["similarity"] == 1 - min_edit_distance(template, words) / 2000


def test_adjacent_copies_of_repetitive_template_match_separately(spark):
    repeated_phrase = random_words(1, 4)
    template = [
        word
        for i, gap in enumerate([7, 11, 13, 9])
        for word in (*random_words(10 + i, gap), *repeated_phrase)
    ]
    docs = make_corpus(
        spark,
        [
            (
                1,
                text(
                    ["intro"],
                    template,
                    template[:20],
                    ["added"],
                    template[20:],
                    template,
                ),
            )
        ],
    )
    ((_, _, matches),) = rows(
        scan_licenses(docs, make_templates(spark, [(7, "x", text(template), 0.8)]))
    )
    assert [
        (match["start"], match["end"], match["similarity"]) for match in matches
    ] == [
        (1, 57, 1.0),
        (57, 114, 1 - 1 / 56),
        (114, 170, 1.0),
    ]


def test_labels_verbatim_and_edited_standard_notices(spark, output):
    verbatim = [notice for _, notice in NOTICES]
    reworded = [
        re.sub(r"^(\S+ \S+ \S+ \S+) ", r"\1 (really)\n# ", notice.upper())
        for notice in verbatim
    ]
    make_corpus(spark, enumerate(verbatim + reworded)).write.parquet(
        f"{output}/documents.parquet"
    )
    actual = rows(document_licenses(spark, output), "doc_id", "labels", "score")
    assert [labels for _, labels, _ in actual] == [label for label, _ in NOTICES] * 2
    assert 0.9 < actual[len(NOTICES)][2] < actual[0][2] == 1


def test_scans_real_corpus_without_python_udfs(spark, medium_shop, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    actual = rows(document_licenses(spark, medium_shop), *BASE_COLUMNS)
    assert actual == run_reference_sql(
        "common_license_names", read_documents(spark, medium_shop)
    )
    assert {row[-1] for row in actual} == {"", "apache", "cc-by", "gpl", "mit"}
    assert plans and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_empty_corpus_or_invalid_templates_yield_no_matches(spark):
    assert (
        rows(scan_licenses(make_corpus(spark, []), build_standard_templates(spark)))
        == []
    )
    invalid_templates = make_templates(
        spark, [(1, "x", None, 1.0), (2, None, "...", None), (None, "x", "one", 1.0)]
    )
    actual = rows(
        scan_licenses(make_corpus(spark, EDGE_CASE_ROWS[:4]), invalid_templates)
    )
    assert actual == sort_rows(
        (row[0], int(row[1] == "one"), []) for row in EDGE_CASE_ROWS[:4]
    )
