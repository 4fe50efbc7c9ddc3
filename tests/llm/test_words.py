"""Tests word splitting, hashing and batching against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import ceil, col, lit, unhex

from shoptrail.llm.batches import split_batches, align_batches_to_groups
from shoptrail.llm.counting import find_count_threshold
from shoptrail.llm.kernels.words import split_lowercase_words, split_words
from shoptrail.llm.repetition import evaluate_repetition
from tests.llm.support import make_sliced_array, words_of
from tests.support.compare import rows

TEXTS = st.lists(st.text("ab\x00 \n\v É漢😀7,—", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_match_regex_and_hash_without_collisions(texts):
    words = split_words(make_sliced_array(texts))
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    for word_ids in (words.hashes(), words.codes()):
        assert (
            len(set(zip(expected, word_ids, strict=True)))
            == len(set(word_ids))
            == len(set(expected))
        )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_lowercase_words_preserve_original_character_spans(texts):
    words = split_lowercase_words(make_sliced_array(texts), digits=True)
    matches = [
        (row, match)
        for row, text in enumerate(texts)
        for match in regex.finditer(r"[\pL\pN]+", text)
    ]
    assert words.strings().to_pylist() == [match[0].lower() for _, match in matches]
    assert [words.character_span(row, i, i) for i, (row, _) in enumerate(matches)] == [
        m.span() for _, m in matches
    ]


def test_batch_splitting_keeps_texts_and_groups_intact():
    batch = pa.record_batch(
        {
            "key": np.arange(100) // 7,
            "text": ["x" * (500 if n == 50 else 10) for n in range(100)],
        }
    )
    parts = list(
        align_batches_to_groups(
            split_batches([batch[:30], batch[30:30], batch[30:]], batch_bytes=40),
            ["key"],
        )
    )
    assert pa.concat_batches(parts) == batch
    assert sum(len(part["key"].unique()) for part in parts) == len(parts) == 15


def test_count_threshold_selects_at_most_limit_rows(spark):
    counts = spark.range(1, 1001).select(ceil(1000 / col("id")).alias("n"))
    assert [find_count_threshold(counts, limit) for limit in (0, 3, 600, 1000)] == [
        1001,
        251,
        3,
        1,
    ]


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF2062")).cast("string").alias("text")
    )
    assert rows(evaluate_repetition(docs), "n_words", "word_chars") == [(2, 3)]
