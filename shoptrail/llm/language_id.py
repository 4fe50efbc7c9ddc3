"""Word-level language identification with character n-gram backoff (based on Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is scored by the mean
log frequency of its longest n-grams seen in training. A word or n-gram missing from a language is smoothed with a
fixed low frequency. A text's scores are the sums over all its words. A *word* is a lowercased run of letters, padded
with a space on each side for n-gram extraction.

The classifier is trained on a bounded sample of the labelled rows and stores every word and n-gram sparsely, with
entries only for the languages it occurs in. The sample size therefore bounds the broadcast size regardless of the
number of languages, and prediction is a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    floor,
    lit,
    log2,
    octet_length,
    shiftright,
    xxhash64,
)

from shoptrail.llm.batches import apply_text_kernel, share, text_or_empty
from shoptrail.llm.counting import count_keys
from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    find_run_bounds,
    run_indices,
    concat_ranges,
    reduce_runs,
    to_struct_array,
)
from shoptrail.llm.kernels.words import Words, split_lowercase_words, hash_windows
from shoptrail.operators.ranking import top_per_group
from shoptrail.storage.scratch import scratch_tables

UNDETERMINED = "und"

# Pseudocount for features missing from a language, relative to the language with the most text.
_UNSEEN_COUNT = 0.1
# Sum scores in fixed point so that sums and ties do not depend on the other texts in a batch.
_FIXED_POINT_SCALE = 1 << 24
# Approximate number of scores a task holds in memory, one per language for each text, word or n-gram.
_MAX_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample. Each language uses its distinct texts with the lowest hashes, up to
    ``texts_per_language`` or until they fill its equal share of ``total_bytes``. Texts are never truncated and every
    language gets at least one, so more than ``max_languages`` labels are rejected (ISO 639-3 has about 8,000).
    """

    texts_per_language: int = 1000
    total_bytes: int = 16 << 20
    max_languages: int = 10_000


class _FeatureTable(NamedTuple):
    """Sparse table of hashed words, or n-grams of one size. ``bounds`` holds each feature's entry offsets. An entry is
    a ``language`` containing the feature and the ``gain`` in log frequency over languages that do not contain it.
    """

    features: pd.Index
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray


class LanguageModel(NamedTuple):
    """Languages sorted by code point, with their feature tables. Table 0 holds words and table n holds n-grams."""

    languages: list[str]
    tables: list[_FeatureTable]


def _hash_ngrams(
    words: Words, word_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the selected words and each word's offsets into them. Unigrams exclude spaces."""
    lengths = words.ends[word_indices] - words.starts[word_indices] + 1
    padded = words.data.take(
        concat_ranges(words.starts[word_indices], lengths), mode="clip"
    )
    padded[np.cumsum(lengths) - 1] = ord(" ")
    code_points = np.frombuffer(
        (b" " + padded.tobytes()).decode().encode("utf-32-le"), "<u4"
    )
    spaces = np.flatnonzero(code_points == ord(" "))
    trim = int(size == 1)
    counts = np.maximum(np.diff(spaces) + 2 - size - 2 * trim, 0)
    return hash_windows(code_points, size)[
        concat_ranges(spaces[:-1] + trim, counts)
    ].view(np.int64), counts_to_bounds(counts)


def _extract_labelled_features(batch: pa.RecordBatch, longest_ngram: int) -> pa.Table:
    words = split_lowercase_words(batch["text"], digits=False)
    language = np.repeat(batch["language"].to_numpy(), words.counts())
    word_indices = np.arange(len(words.starts))
    tables = [
        pa.table(
            {
                "size": np.zeros_like(language),
                "language": language,
                "hash": words.hashes().view(np.int64),
            }
        )
    ]
    for size in range(1, longest_ngram + 1):
        hashes, bounds = _hash_ngrams(words, word_indices, size)
        ngram_language = np.repeat(language, np.diff(bounds))
        tables.append(
            pa.table(
                {
                    "size": np.full_like(ngram_language, size),
                    "language": ngram_language,
                    "hash": hashes,
                }
            )
        )
    return pa.concat_tables(tables)


def _build_feature_table(counts: pa.Table) -> _FeatureTable:
    sorted_counts = counts.sort_by([("hash", "ascending"), ("language", "ascending")])
    hashes, language, count = (
        sorted_counts[name].to_numpy() for name in ("hash", "language", "n")
    )
    bounds = find_run_bounds(hashes)
    totals = np.bincount(language, count)
    gain = np.log(count / totals[language]) - np.log(
        _UNSEEN_COUNT / totals.max(initial=1)
    )
    return _FeatureTable(
        pd.Index(hashes[bounds[:-1]]), bounds, language, gain.astype(np.float32)
    )


def sample_by_lowest_hash(texts: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest hash ``key`` for each ``lang``, with their ``rank``.

    Candidates are prefiltered with a log-scale histogram, eight bins per doubling of the key. The task that ranks a
    language reads little more than ``count`` rows regardless of skew, and under 500 bins per language are broadcast.
    """
    binned = texts.withColumn(
        "bin", floor(8 * log2(shiftright("key", 2) + (1 << 61) + 1))
    )
    rows_before = F.sum("count").over(Window.partitionBy("lang").orderBy("bin")) - col(
        "count"
    )
    needed_bins = (
        binned.groupBy("lang", "bin")
        .count()
        .withColumn("needed", rows_before < count)
        .where("needed")
    )
    candidates = binned.join(broadcast(needed_bins), ["lang", "bin"], "left_semi").drop(
        "bin"
    )
    return top_per_group(candidates, ["lang"], ["key"], count, "rank")


def train_language_model(
    docs: DataFrame, limits: SampleLimits = SampleLimits(), longest_ngram: int = 5
) -> LanguageModel:
    """Train a model on rows that have both ``text`` and ``lang``. Duplicate texts count once.

    The result is independent of row order and partitioning. If there are no such rows, the model is empty.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", "text", xxhash64("text").alias("key"))
    with scratch_tables(docs.sparkSession) as materialize_temp:
        distinct = materialize_temp(
            labelled.select(
                "lang", "key", octet_length("text").alias("bytes")
            ).distinct()
        )
        labels = distinct.select("lang").distinct().limit(limits.max_languages + 1)
        languages = sorted(lang for (lang,) in labels.collect())
        if len(languages) > limits.max_languages:
            raise ValueError(
                f"The column lang has more than {limits.max_languages} values"
            )
        if not languages:
            return LanguageModel([], [])

        candidates = materialize_temp(
            sample_by_lowest_hash(distinct, limits.texts_per_language)
        )
        bytes_before = F.sum("bytes").over(
            Window.partitionBy("lang").orderBy("rank")
        ) - col("bytes")
        sample_keys = candidates.withColumn(
            "fits", bytes_before * len(languages) < limits.total_bytes
        ).where("fits")
        sample = labelled.join(
            broadcast(sample_keys), ["lang", "key"], "left_semi"
        ).distinct()
        lang_index = (
            (array_position(lit(languages), col("lang")) - 1)
            .cast("int")
            .alias("language")
        )
        extractor = partial(_extract_labelled_features, longest_ngram=longest_ngram)
        counts = count_keys(
            sample.select(lang_index, text_or_empty()),
            extractor,
            "size int, language int, hash long",
        )
        counts = counts.toArrow()
    counts_by_size = (
        counts.filter(pc.field("size") == size) for size in range(longest_ngram + 1)
    )
    return LanguageModel(languages, list(map(_build_feature_table, counts_by_size)))


def _match_features(
    words: Words, model: LanguageModel
) -> Iterator[tuple[_FeatureTable, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (table, feature indices, word indices, weights), first for in-vocabulary words and then backing off to
    successively shorter n-grams. A word made up entirely of letters unseen in training contributes nothing.
    """
    indices = model.tables[0].features.get_indexer(words.hashes().view(np.int64))
    matched = np.flatnonzero(indices >= 0)
    unmatched = np.flatnonzero(indices < 0)
    yield model.tables[0], indices[matched], matched, np.ones(len(matched))
    for size in range(len(model.tables) - 1, 0, -1):
        hashes, bounds = _hash_ngrams(words, unmatched, size)
        indices = model.tables[size].features.get_indexer(hashes)
        n_hits = reduce_runs(np.add, indices >= 0, bounds)
        yield model.tables[size], indices[indices >= 0], np.repeat(
            unmatched, n_hits
        ), 1 / np.repeat(n_hits, n_hits)
        unmatched = unmatched[n_hits == 0]


def _score_languages(words: Words, model: LanguageModel) -> np.ndarray:
    """Return a text-by-language matrix of summed gains. The shared baseline is omitted as it cannot affect ranking."""
    totals = np.zeros((len(words.counts()), len(model.languages)))
    row_offsets = run_indices(words.counts()) * len(model.languages)
    for table, feature_indices, word_indices, weights in _match_features(words, model):
        entry_starts = table.bounds[feature_indices]
        entry_counts = table.bounds[feature_indices + 1] - entry_starts
        for start, end in pairwise(
            find_run_bounds(np.cumsum(entry_counts) // _MAX_SCORES_PER_BATCH)
        ):
            counts = entry_counts[start:end]
            entries = concat_ranges(entry_starts[start:end], counts)
            flat_indices = (
                np.repeat(row_offsets[word_indices[start:end]], counts)
                + table.language[entries]
            )
            gains = np.rint(
                np.repeat(weights[start:end] * _FIXED_POINT_SCALE, counts)
                * table.gain[entries]
            )
            totals += np.bincount(flat_indices, gains, totals.size).reshape(
                totals.shape
            )
    return totals / _FIXED_POINT_SCALE


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    words = split_lowercase_words(texts, digits=False)
    scores = _score_languages(words, model).T
    sum_exp = np.exp(
        (scores - scores.max(axis=0)) / np.sqrt(np.maximum(words.counts(), 1))
    ).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    predicted = pa.array(model.languages).take(scores.argmax(axis=0))
    return to_struct_array(
        lang_pred=pc.if_else(has_letter, predicted, UNDETERMINED),
        score=pc.if_else(has_letter, 1 / sum_exp, 0.0),
    )


def _predict_in_batches(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    batch_size = max(_MAX_SCORES_PER_BATCH // len(model.languages), 1)
    return pa.concat_arrays(
        [
            _predict_languages(texts[i : i + batch_size], model)
            for i in range(0, len(texts) or 1, batch_size)
        ]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning ``lang_pred`` and a ``score`` from 0 to 1.

    The score is the predicted language's softmax probability. Per-language sums are first divided by the square root
    of the word count, because the words in a text are far from independent.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties go to
    the first language in code point order. Texts are never truncated. Duplicate rows and rows with a null id are
    scored normally. Empty input returns an empty result.
    """
    if not model.languages:
        return docs.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    broadcast_model = share(docs.sparkSession, model)
    prediction = apply_text_kernel(
        lambda texts: _predict_in_batches(texts, broadcast_model.value),
        "lang_pred string, score double",
    )
    return docs.select("doc_id", prediction.alias("identified")).select(
        "doc_id", "identified.*"
    )
