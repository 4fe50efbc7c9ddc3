"""MinHash signatures over word shingles, Bayesian candidate pruning, and exact Jaccard similarity."""

from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    find_run_bounds,
    pack,
    concat_ranges,
    reduce_runs,
    mix64,
)
from shoptrail.llm.kernels.words import ngram_starts, split_words, hash_windows

# Signatures store one byte per MinHash value and are compared in rounds of VALUES_PER_ROUND values.
SIGNATURE_SIZE = 252
VALUES_PER_ROUND = 36

_HASH_MULTIPLIERS = mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)


def _pad_short_texts(
    words: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad non-empty texts with fewer than ``size`` words so that each produces one shingle."""
    counts = np.diff(bounds)
    pad_counts = np.where(counts > 0, np.maximum(size - counts, 0), 0)
    return np.insert(words, np.repeat(bounds[1:], pad_counts), 0), counts_to_bounds(
        counts + pad_counts
    )


def signatures(texts: pa.Array, shingle_words: int) -> pa.BinaryArray:
    """Compute the MinHash signature of each text. Texts with no words get an empty signature."""
    words = split_words(texts)
    hashes, bounds = _pad_short_texts(words.hashes(), words.bounds, shingle_words)
    starts, bounds = ngram_starts(bounds, shingle_words)
    shingles = mix64(hash_windows(hashes, shingle_words)[starts]).astype(
        np.uint32
    ) | np.uint32(1)

    has_words = np.diff(bounds) > 0
    text_starts = bounds[:-1][has_words]
    permuted = np.empty_like(shingles)
    min_hashes = np.empty((SIGNATURE_SIZE, len(text_starts)), np.uint32)
    for values, multiplier in zip(min_hashes, _HASH_MULTIPLIERS, strict=True):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), text_starts, out=values
        )
    return pack(
        mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8),
        counts_to_bounds(has_words * SIGNATURE_SIZE),
    )


def compute_min_matches(threshold: float, tolerance: float) -> list[int]:
    """Return, per round, the minimum matches for a pair to reach ``threshold`` with probability ``tolerance``.

    Two values match with probability p = J + (1 - J) / 256. Given m matches out of n and a uniform prior, the
    posterior of p is Beta(m + 1, n - m + 1), whose tail above t equals P(Binomial(n + 1, t) <= m).
    """
    p_match = threshold + (1 - threshold) / 256
    min_matches = []
    for n in range(VALUES_PER_ROUND, SIGNATURE_SIZE + 1, VALUES_PER_ROUND):
        binomial_pmf = [
            comb(n + 1, m) * p_match**m * (1 - p_match) ** (n + 1 - m) for m in range(n)
        ]
        min_matches.append(int(np.searchsorted(np.cumsum(binomial_pmf), tolerance)))
    return min_matches


def first_meetings(
    signature_matrix: np.ndarray, band: np.ndarray, band_size: int, pairs: np.ndarray
) -> np.ndarray:
    """Deduplicate candidate pairs across LSH bands by keeping those with no collision before their ``band``."""
    weights = 256 ** np.arange(band_size)
    band_keys = np.ascontiguousarray(
        (signature_matrix.reshape(len(signature_matrix), -1, band_size) @ weights).T
    )
    for band_idx, keys in enumerate(band_keys[: band.max()]):
        if not pairs.size:
            break
        earlier_keys = np.where(
            band_idx < band, keys, -1 - np.arange(len(signature_matrix))
        )
        pairs = pairs.compress(earlier_keys[pairs[0]] != earlier_keys[pairs[1]], axis=1)
    return pairs


def prune_candidate_pairs(
    signature_matrix: np.ndarray, least: list[int], pairs: np.ndarray
) -> np.ndarray:
    """Keep the pairs that meet every round's minimum match count in ``least``. Pruned pairs skip later rounds."""
    matches = np.zeros(pairs.shape[1], np.uint8)
    for values, min_matches in zip(
        np.hsplit(signature_matrix, len(least)), least, strict=True
    ):
        matches += (values.take(pairs[0], axis=0) == values.take(pairs[1], axis=0)).sum(
            axis=1, dtype=np.uint8
        )
        is_candidate = matches >= min_matches
        pairs = pairs.compress(is_candidate, axis=1)
        matches = matches[is_candidate]
    return pairs


class ShingleSets(NamedTuple):
    """The distinct shingle ids of each text, with per-text offsets. Ids are dictionary-encoded from the words rather
    than hashed, so they cannot collide. ``hashes`` maps each id to a hash that is stable across batches.
    """

    shingles: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build the set of distinct shingles for each text."""
    words = split_words(texts)
    codes, bounds = _pad_short_texts(words.codes(), words.bounds, shingle_words)
    starts, bounds = ngram_starts(bounds, shingle_words)
    shingles = pack(
        codes[starts[:, None] + np.arange(shingle_words)],
        shingle_words * np.arange(len(starts) + 1),
    )
    ids = shingles.dictionary_encode().indices.to_numpy()
    hashes = np.zeros(len(starts), np.uint64)
    hashes[ids] = hash_windows(
        _pad_short_texts(words.hashes(), words.bounds, shingle_words)[0], shingle_words
    )[starts]
    text_offsets = np.arange(len(texts) + 1) << 32
    composite_keys = np.sort(np.repeat(text_offsets[:-1], np.diff(bounds)) + ids)
    composite_keys = composite_keys[find_run_bounds(composite_keys)[:-1]]
    return ShingleSets(
        composite_keys & 0xFFFFFFFF,
        np.searchsorted(composite_keys, text_offsets),
        hashes,
    )


def compare_to_consensus(sets: ShingleSets, threshold: float) -> tuple[int, np.ndarray]:
    """Return a hash of the *consensus* (shingles found in a majority of texts) and a mask of the texts close to it.

    Two texts that together miss D of the C consensus shingles and add I others have a similarity of at least
    (C - D) / (C + I). Any two texts that each deviate by at most half the allowed margin therefore meet the threshold.
    """
    in_consensus = 2 * np.bincount(sets.shingles, minlength=len(sets.hashes)) >= len(
        sets.bounds
    )
    consensus_size = in_consensus.sum()
    overlap = reduce_runs(np.add, in_consensus[sets.shingles], sets.bounds)
    distance = consensus_size - overlap + threshold * (np.diff(sets.bounds) - overlap)
    return (
        int(mix64(sets.hashes[in_consensus]).view(np.int64).sum()),
        distance < (1 - threshold) * consensus_size / 2 - 1e-6,
    )


def exact_jaccard(sets: ShingleSets, pairs: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity of pairs of texts that contain words. Fastest with pairs grouped by left text."""
    shingles, bounds, _ = sets
    sizes, (left, right) = np.diff(bounds), pairs
    in_left = np.zeros(len(shingles), bool)
    overlap = np.empty(len(left), np.int64)
    run_bounds = find_run_bounds(left).tolist()
    for start, end in zip(run_bounds, run_bounds[1:], strict=False):
        left_shingles = shingles[bounds[left[start]] : bounds[left[start] + 1]]
        right_rows = right[start:end]
        in_left[left_shingles] = True
        is_shared = in_left[
            shingles[concat_ranges(bounds[right_rows], sizes[right_rows])]
        ]
        overlap[start:end] = np.add.reduceat(
            is_shared, counts_to_bounds(sizes[right_rows])[:-1], dtype=np.int64
        )
        in_left[left_shingles] = False
    return overlap / (sizes[left] + sizes[right] - overlap)


def find_connected_components(count: int, pairs: np.ndarray) -> np.ndarray:
    """Label each of ``count`` rows with the smallest row index in its connected component, using ``pairs`` as edges."""
    labels = np.arange(count)
    while (labels[pairs[0]] != labels[pairs[1]]).any():
        pair_labels = labels[pairs]
        np.minimum.at(labels, pair_labels.max(axis=0), pair_labels.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
