"""Quality rules that reject repetitive texts, measured with a word-level suffix array.

A *word* is a run of characters other than ASCII whitespace, compared exactly. The LCP intervals of a text's
suffix array give its maximal repeats, even when their occurrences overlap or are far apart. The rules limit
the fraction of words covered by those occurrences and the length of the longest repeat. Each text is evaluated
independently, in one scan without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shoptrail.llm.batches import apply_text_kernel
from shoptrail.llm.kernels.arrays import (
    lists,
    run_indices,
    reduce_runs,
    to_struct_array,
)
from shoptrail.llm.kernels.suffix_arrays import find_maximal_repeats
from shoptrail.llm.kernels.words import Words, byte_mask, split_words

_SYMBOL = bytes(chr(byte) in "#*$%&|<>" for byte in range(256))
_NOT_LINE_FEED = bytes(chr(byte) != "\n" for byte in range(256))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_maximal_repeats long,
    n_covered_words long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. The base rules require at least ``min_words``, with at most ``max_window_percent`` of them
    in duplicate n-grams of length ``window_words``. In addition, repeats of ``min_repeat_words`` or more may cover at
    most ``max_covered_percent`` of the words, and none may be longer than ``max_repeat_words``.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 4
    max_covered_percent: int = 40
    max_repeat_words: int = 250

    def base_failed(self, metrics: Column) -> Column:
        """Return whether a text fails a base rule."""
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_window_percent * n_words
        )

    def kept(self, metrics: Column) -> Column:
        """Return whether a text passes all rules."""
        coverage_ok = (
            100 * metrics["n_covered_words"]
            <= self.max_covered_percent * metrics["n_words"]
        )
        return (
            ~self.base_failed(metrics)
            & coverage_ok
            & (metrics["longest_repeat"] <= self.max_repeat_words)
        )


def _count_duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    lines = split_words(texts, _NOT_LINE_FEED)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    text_indices = run_indices(lines.counts())[has_words]
    _, first_indices = np.unique(
        text_indices * (len(has_words) + 1) + lines.codes()[has_words],
        return_index=True,
    )
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))


def _coverage_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by a repeat of at least ``min_length``."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(np.where(lengths >= min_length, positions + lengths, 0))
        > positions
    )


def _compute_metrics(
    texts: pa.Array, min_repeat_words: int, window_words: int
) -> pa.StructArray:
    words = split_words(texts)
    # Give each text its own symbol range and a unique sentinel, so that one suffix array serves the whole batch.
    bounds = words.bounds + np.arange(len(texts) + 1)
    text_indices = run_indices(np.diff(bounds))
    symbols = text_indices * len(text_indices) + np.insert(
        words.codes(), words.bounds[1:], 0
    )
    repeat_positions, lengths = find_maximal_repeats(symbols, min_repeat_words)

    covered = _coverage_mask(lengths, min_repeat_words)
    starts, ends = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    spans = to_struct_array(
        start=starts - bounds[text_indices[starts]],
        end=ends - bounds[text_indices[starts]],
    )
    return to_struct_array(
        n_words=words.counts(),
        word_chars=reduce_runs(
            np.add, words.inside & ((words.data & 0xC0) != 0x80), words.byte_bounds
        ),
        n_symbols=reduce_runs(
            np.add, byte_mask(words.data, _SYMBOL), words.byte_bounds
        ),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=reduce_runs(
            np.add, _coverage_mask(lengths, window_words), bounds
        ),
        n_maximal_repeats=np.bincount(
            text_indices[repeat_positions], minlength=len(texts)
        ),
        n_covered_words=reduce_runs(np.add, covered, bounds),
        longest_repeat=reduce_runs(np.maximum, lengths, bounds),
        repeat_spans=lists(spans, np.searchsorted(starts, bounds)),
    )


def _metrics_column(rules: RepetitionRules) -> Column:
    if not 1 <= rules.min_repeat_words <= rules.window_words:
        raise ValueError("min_repeat_words must be between 1 and window_words")
    kernel = partial(
        _compute_metrics,
        min_repeat_words=rules.min_repeat_words,
        window_words=rules.window_words,
    )
    return apply_text_kernel(kernel, _METRICS_SCHEMA)


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and evaluate the rules for every row.

    * ``n_words``, ``word_chars``: the number of words, and of code points in them.
    * ``n_symbols``: the number of characters from ``#*$%&|<>``.
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: the number of words in duplicate n-grams, including the first occurrence.
    * ``base_failed``, ``kept``: whether the text fails a base rule, and whether it passes all rules.
    * ``n_maximal_repeats``, ``longest_repeat``: the number of distinct maximal repeats, and of words in the longest.
    * ``repeat_spans``, ``n_covered_words``: the union of their occurrences, in zero-based word offsets, end exclusive.

    A null or empty text gets 0 for every metric and is rejected. Texts are never truncated. Duplicate rows and rows
    with a null id are evaluated like any other. Empty input returns no rows.
    """
    metrics_df = docs.select("doc_id", _metrics_column(rules).alias("measures"))
    metrics = metrics_df["measures"]
    base_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    repeat_fields = (
        "n_maximal_repeats",
        "n_covered_words",
        "longest_repeat",
        "repeat_spans",
    )
    return metrics_df.select(
        "doc_id",
        *(metrics[name].alias(name) for name in base_fields),
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
        *(metrics[name].alias(name) for name in repeat_fields),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_repetition` marks as ``kept``, with all their columns."""
    return docs.where(rules.kept(_metrics_column(rules)))
