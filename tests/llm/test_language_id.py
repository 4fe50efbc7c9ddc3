"""Tests for language identification, using a reference implementation and held-out documents."""

import pickle
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shoptrail.llm.corpus import read_documents
from shoptrail.llm.language_id import (
    SampleLimits,
    identify_languages,
    sample_by_lowest_hash,
    train_language_model,
)
from shoptrail.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_words, text
from tests.support.compare import rows

LABELLED_DOCS = [
    (
        1,
        "The children were walking through the quiet garden, thinking of nothing.",
        "en",
    ),
    (2, "Die Kinder gingen durch den schönen Garten und dachten an die Zeitung.", "de"),
    (3, "Дети шли через тихий сад и ни о чём не думали.", "ru"),
    (4, "The weather is fine.", "en"),
]


def features(content, ngram_size):
    words = re.findall(r"[^\W\d_]+", content.lower())
    ngrams = [
        f" {word} "[i : i + ngram_size]
        for word in words
        for i in range(len(word) + 3 - ngram_size)
    ]
    return [ngram for ngram in ngrams if ngram != " "] if ngram_size else words


def reference_prediction(content):
    languages = ["de", "en", "ru"]
    training_texts = [
        " ".join(row[1] for row in LABELLED_DOCS if row[2] == language)
        for language in languages
    ]
    log_scores = np.zeros(3)
    for word in features(content, 0):
        for ngram_size in (0, 5, 4, 3, 2, 1):
            feature_counts = [
                Counter(features(sample, ngram_size)) for sample in training_texts
            ]
            unseen_prob = 0.1 / max(counts.total() for counts in feature_counts)
            if known_features := [
                feature
                for feature in features(word, ngram_size)
                if any(counts[feature] for counts in feature_counts)
            ]:
                log_scores += [
                    np.mean(
                        [
                            np.log(counts[feature] / counts.total() or unseen_prob)
                            for feature in known_features
                        ]
                    )
                    for counts in feature_counts
                ]
                break
    odds = np.exp((log_scores - log_scores.max()) / np.sqrt(len(features(content, 0))))
    return languages[log_scores.argmax()], pytest.approx(1 / odds.sum(), rel=1e-5)


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (5, "Unlabelled words", None),
        (6, None, "fr"),
        (7, "1234", "es"),
        LABELLED_DOCS[3],
    ]
    return train_language_model(make_corpus(spark, LABELLED_DOCS + ignored_rows))


def test_known_word_and_ngram_backoff_scores_match_reference(spark, model):
    texts = [
        "THE GARDEN",
        "die zeitung, the 3 kinder",
        "talking",
        "Schönheit",
        "подумали",
        "ö",
        "x",
        "漢字",
        "a die qu",
    ]
    predictions = rows(identify_languages(make_corpus(spark, enumerate(texts)), model))
    assert predictions == [
        (doc_id, *reference_prediction(content)) for doc_id, content in enumerate(texts)
    ]
    assert [row[1] for row in predictions[:6]] == ["en", "de", "en", "de", "ru", "de"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = rows(
        identify_languages(
            make_corpus(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀 ́")]), model
        )
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (1, 901, 902, 903, None)
    ]
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for *_, score in predictions
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_shop, output
):
    docs = read_documents(spark, medium_shop)
    held_out_ids = {
        doc_id
        for (doc_id,) in rows(docs, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{output}/documents.parquet")

    predictions = rows(document_languages(spark, output))
    true_labels = dict(rows(docs, "doc_id", "lang"))
    assert {
        doc_id for doc_id, is_held_out, *_ in predictions if is_held_out
    } == held_out_ids
    assert (
        np.mean(
            [
                language == true_labels[doc_id]
                for doc_id, is_held_out, language, _ in predictions
                if is_held_out
            ]
        )
        > 0.99
    )


def test_sample_respects_text_and_byte_limits_per_language(spark):
    training_rows = [(n, text(random_words(n, 100)), "big") for n in range(50)] + [
        (n, text(random_words(n, 1)), "small") for n in range(50, 99)
    ]
    model = train_language_model(
        make_corpus(spark, training_rows),
        SampleLimits(texts_per_language=5, total_bytes=2000),
    )
    assert np.bincount(model.tables[0].language).tolist() == [
        pytest.approx(200, abs=3),
        5,
    ]


def test_scales_to_1000_languages_with_model_size_proportional_to_sample(spark):
    # Each synthetic language builds its words from its own random six-letter alphabet.
    def generate_text(language, seed):
        alphabet = random.Random(language).sample(string.ascii_lowercase, 6)
        rng = random.Random(f"{language} {seed}")
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(60))

    training_rows = [(i, generate_text(i, "learned"), f"l{i}") for i in range(1000)]
    model = train_language_model(make_corpus(spark, training_rows))
    assert len(pickle.dumps(model)) < 100 * sum(
        len(content) for _, content, _ in training_rows
    )

    test_docs = make_corpus(spark, [(i, generate_text(i, "new")) for i in range(1000)])
    predictions = rows(identify_languages(test_docs.coalesce(1), model))
    assert np.mean([language == f"l{i}" for i, language, _ in predictions]) > 0.95
    assert rows(identify_languages(test_docs.repartition(7), model)) == predictions


def test_rejects_more_labels_than_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2 values"):
        train_language_model(
            make_corpus(spark, LABELLED_DOCS), SampleLimits(max_languages=2)
        )


def test_model_without_training_data_predicts_undetermined(spark):
    model = train_language_model(make_corpus(spark, []))
    assert rows(identify_languages(make_corpus(spark, [(1, "words")]), model)) == [
        (1, "und", 0)
    ]
    assert rows(identify_languages(make_corpus(spark, []), model)) == []


def test_lowest_hash_sample_matches_full_sort_for_common_and_rare_languages(spark):
    uniform_keys = [i * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for i in range(3000)]
    keys = {
        "common": uniform_keys,
        "crowded": list(range(-40, 40)),
        "rare": [2**63 - 1, -(2**63)],
    }
    keys_df = spark.createDataFrame(
        [(lang, key) for lang in keys for key in keys[lang]], "lang string, key long"
    )
    expected = [
        (lang, key, rank)
        for lang in keys
        for rank, key in enumerate(sorted(keys[lang])[:50], 1)
    ]
    assert (
        sorted(
            map(
                tuple,
                sample_by_lowest_hash(keys_df, 50)
                .select("lang", "key", "rank")
                .collect(),
            )
        )
        == expected
    )
