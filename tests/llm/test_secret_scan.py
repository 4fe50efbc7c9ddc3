"""Tests the secret scan against reference regexes and held-out samples. All keys and passwords here are fake."""

import hashlib
import random
import re
import string
from collections import Counter
from math import log2

import numpy as np
import pandas as pd
import pyspark.ml.feature
import pytest

from shoptrail.llm.corpus import read_documents
from shoptrail.llm.queries import secret_spans
from shoptrail.llm.secret_scan import (
    generate_training_samples,
    find_secrets,
    fit_randomness_model,
)
from shoptrail.sources.tables import create_small_df
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, sort_rows
from tests.support.compare import rows

ALPHABETS = [
    "0123456789abcdef",
    string.ascii_letters + string.digits + "+/",
    string.ascii_uppercase + "234567",
]
HEX = "9f86d081884c7d659a2feaa0c55ad015"


def random_strings(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(20, 44)))
        for _ in range(count)
    ]


def detection_rate(spark, model, tokens):
    result = rows(
        find_secrets(
            make_corpus(spark, enumerate(f"é😀 ({token})." for token in tokens)), model
        )
    )
    return np.mean(
        [
            {"kind": "random", "start": 4, "end": 4 + len(tokens[i])} in spans
            for i, spans in result
        ]
    )


def reference_base_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(2))
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark, output):
    secret_rows = [
        (
            1,
            f"😀 Token = \"{HEX}\" and API_KEY':'AKIA{'Z7' * 8}' but AKIA{'Z' * 15} or {HEX[:23]}",
        ),
        (
            2,
            "secret=token: madeup1 passwd:short password\t=madeup2 toKen=madeup3 apikey=madeup",
        ),
        (3, f"{LONG_TEXT} x{HEX[:24]}x"),
    ]
    make_corpus(spark, secret_rows + EDGE_CASE_ROWS).write.parquet(
        f"{output}/documents.parquet"
    )
    result = rows(secret_spans(spark, output))

    expected = []
    for doc_id, text, *_ in secret_rows + EDGE_CASE_ROWS:
        spans = reference_base_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert [
        (*row[:5], re.sub("random:[0-9:]+,?", "", row[5]).rstrip(",")) for row in result
    ] == sort_rows(expected)
    assert result[1][5].startswith(
        "assign:11:43,hex:11:43,random:11:43,assign:59:79,access:59:79"
    )


def test_model_distinguishes_identifiers_from_random_strings_on_held_out_data(spark):
    namespaces = [
        np,
        pd,
        pd.DataFrame,
        pyspark.sql.functions,
        pyspark.ml.feature,
        *vars(pyspark.ml.feature).values(),
    ]
    names = sorted({name for namespace in namespaces for name in dir(namespace)})
    samples = [(name, False) for name in names[::2]] + [
        (key, True) for key in random_strings(1, 1000)
    ]
    model = fit_randomness_model(
        create_small_df(
            spark,
            [*samples, (None, True), ("x", None)],
            "sample string, is_random boolean",
        )
    )
    assert detection_rate(spark, model, random_strings(2, 300)) > 0.98
    assert (
        detection_rate(spark, model, [name for name in names[1::2] if len(name) >= 16])
        < 0.02
    )


def reference_markov_model(samples):
    """Return a function that estimates the probability of a trigram's last character from n-gram counts."""
    char_classes = [
        " ",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    ]
    char_to_class = {
        character: char_class for char_class in char_classes for character in char_class
    }
    trigrams = [
        f"  {sample}"[i : i + 3] for sample in samples for i in range(len(sample))
    ]
    ngram_counts = Counter(
        trigram[start:] for trigram in trigrams for start in range(3)
    )
    context_counts = Counter(
        trigram[start:2] for trigram in trigrams for start in range(3)
    )
    class_counts = Counter(
        tuple(map(char_to_class.get, trigram[:size]))
        for trigram in trigrams
        for size in (2, 3)
    )

    def smoothed_prob(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / (len(trigrams) + len(char_to_class))
        return (ngram_counts[ngram] + 20 * smoothed_prob(ngram[1:])) / (
            context_counts[ngram[:-1]] + 20
        )

    def trigram_prob(trigram):
        shape = tuple(map(char_to_class.get, trigram))
        char_class = char_to_class[trigram[2]]
        emission_prob = 0.75 * smoothed_prob(trigram[2]) / sum(
            map(smoothed_prob, char_class)
        ) + 0.25 / len(char_class)
        return 0.6 * smoothed_prob(trigram) + 0.4 * emission_prob * (
            class_counts[shape] + 1
        ) / (class_counts[shape[:2]] + len(char_classes))

    return trigram_prob


def test_random_spans_match_reference_likelihood_ratio(spark):
    names = sorted(dir(pd.DataFrame))
    keys = random_strings(4, 300)
    samples = [(name, False) for name in names] + [(key, True) for key in keys]
    model = fit_randomness_model(
        create_small_df(spark, samples, "sample string, is_random boolean")
    )
    random_prob = reference_markov_model(keys)
    identifier_prob = reference_markov_model(names)

    def is_random(token):
        trigrams = [f"  {token}"[i : i + 3] for i in range(len(token))]
        log_ratio = sum(
            log2(random_prob(trigram) / identifier_prob(trigram))
            for trigram in trigrams
        )
        return len(token) >= 16 and log_ratio >= max(20, 0.75 * len(token))

    tokens = [
        name + key[: i % 40]
        for i, (name, key) in enumerate(
            zip(names, random_strings(5, 400), strict=False)
        )
    ]
    result = rows(find_secrets(make_corpus(spark, enumerate(tokens)), model))
    expected = list(map(is_random, tokens))
    assert [
        any(span["kind"] == "random" for span in spans) for _, spans in result
    ] == expected
    assert 0.1 < np.mean(expected) < 0.9


def test_corpus_trained_model_detects_unknown_formats_and_ignores_prose(
    spark, medium_shop
):
    docs = read_documents(spark, medium_shop)
    model = fit_randomness_model(generate_training_samples(docs, max_texts=200))
    assert detection_rate(spark, model, random_strings(3, 300)) > 0.98
    benign = [
        "getUserAccountSettings",
        "internationalization",
        "MAX_RETRY_INTERVAL_SECONDS",
        "4111111111111111",
    ]
    assert (
        detection_rate(
            spark,
            model,
            [*benign, "src/main/resources/log4j2", "-" * 40, "2024-03-10T12-30-00"],
        )
        == 0
    )
    detected = [spans for _, spans in rows(find_secrets(docs, model)) if spans]
    assert len(detected) > 5 and all(
        {"assign", "random"} <= {span["kind"] for span in spans} for spans in detected
    )


@pytest.mark.parametrize(
    "given_rows", [[], EDGE_CASE_ROWS[:3]], ids=["empty", "wordless"]
)
def test_model_without_training_samples_detects_nothing(spark, given_rows):
    docs = make_corpus(spark, given_rows)
    model = fit_randomness_model(generate_training_samples(docs))
    assert not model.any()
    assert rows(find_secrets(docs, model)) == [(row[0], []) for row in given_rows]
