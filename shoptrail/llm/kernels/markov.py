"""Second-order character Markov models of *tokens*: runs of the characters used in keys and identifiers."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    concat_ranges,
    reduce_runs,
    unpack,
)
from shoptrail.llm.kernels.words import split_words

# A space is the padding symbol for the two context positions before a token.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
TOKEN_PATTERN = "[A-Za-z0-9+/_-]+"

_BYTE_TO_CODE = np.array([max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)])
_TOKEN_BYTES = (_BYTE_TO_CODE > 0).tobytes()
_CHAR_CLASS_MATRIX = np.array(
    [[char in char_class for char_class in _CHAR_CLASSES] for char in _ALPHABET], float
)

# Total pseudocount added to each context, distributed according to the lower-order model.
_BACKOFF_WEIGHT = 20
# Interpolation weight of the character-class model, which generalizes to words unlike any training sample.
_CHAR_CLASS_WEIGHT = 0.4


def _conditional_probabilities(
    counts: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    weights = counts + prior
    return weights / weights.sum(axis=-1, keepdims=True)


def fit(trigrams: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous two characters) from trigram counts, smoothed so that no probability is zero."""
    trigram_counts = np.zeros((len(_ALPHABET),) * 3)
    trigram_counts[tuple(_BYTE_TO_CODE[unpack(trigrams)[0]].reshape(-1, 3).T)] = counts
    p_unigram = _conditional_probabilities(trigram_counts.sum(axis=(0, 1)), 1)
    p_bigram = _conditional_probabilities(
        trigram_counts.sum(axis=0), _BACKOFF_WEIGHT * p_unigram
    )
    p_trigram = _conditional_probabilities(trigram_counts, _BACKOFF_WEIGHT * p_bigram)

    classes = _CHAR_CLASS_MATRIX.argmax(axis=1)
    p_class = _conditional_probabilities(
        np.einsum(
            "abc,ax,by,cz->xyz",
            trigram_counts,
            _CHAR_CLASS_MATRIX,
            _CHAR_CLASS_MATRIX,
            _CHAR_CLASS_MATRIX,
            optimize=True,
        ),
        1,
    )
    p_within_class = (
        0.75 * p_unigram / (p_unigram @ _CHAR_CLASS_MATRIX)[classes]
        + 0.25 / _CHAR_CLASS_MATRIX.sum(axis=0)[classes]
    )
    return (1 - _CHAR_CLASS_WEIGHT) * p_trigram + _CHAR_CLASS_WEIGHT * p_class[
        np.ix_(classes, classes, classes)
    ] * p_within_class


def find_high_scoring_tokens(
    texts: pa.Array,
    log_ratios: np.ndarray,
    min_length: int,
    min_bits: float,
    min_bits_per_character: float,
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, end) for each token that meets the length and log-likelihood ratio thresholds.

    Offsets are in code points.
    """
    tokens = split_words(texts, _TOKEN_BYTES)
    candidates = np.flatnonzero(tokens.ends - tokens.starts >= min_length)
    starts, lengths = (
        tokens.starts[candidates],
        tokens.ends[candidates] - tokens.starts[candidates],
    )
    codes = _BYTE_TO_CODE[tokens.data[concat_ranges(starts, lengths)]]
    positions = concat_ranges(0, lengths)
    char_scores = log_ratios[
        np.roll(codes, 2) * (positions >= 2),
        np.roll(codes, 1) * (positions >= 1),
        codes,
    ]
    token_scores = reduce_runs(
        np.add, char_scores, counts_to_bounds(lengths), np.float64
    )

    meets_threshold = token_scores >= np.maximum(
        min_bits, min_bits_per_character * lengths
    )
    starts, lengths = starts[meets_threshold], lengths[meets_threshold]
    text_index = np.searchsorted(tokens.byte_bounds, starts, "right") - 1
    continuation_offsets = np.flatnonzero((tokens.data & 0xC0) == 0x80)
    start, text_start = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in (starts, tokens.byte_bounds[text_index])
    )
    return zip(
        text_index.tolist(),
        (start - text_start).tolist(),
        (start - text_start + lengths).tolist(),
        strict=True,
    )
