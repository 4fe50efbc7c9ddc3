"""Seeds for matching texts that share a passage: short k-mers, and long seeds that do not fit in a short fragment."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from shoptrail.llm.kernels.arrays import counts_to_bounds, run_indices, mix64
from shoptrail.llm.kernels.words import Words, ngram_starts, hash_windows

# A k-mer grows within these word limits until it reaches KMER_BYTES, because short words are common and uninformative.
FEWEST_WORDS, MOST_WORDS, KMER_BYTES = 3, 5, 14

# Every window of this many consecutive k-mers contains at least one seed.
SEED_WINDOW = 8

# Boundaries of the distance ranges for pairing a k-mer with a later one, as fractions of the minimum passage length.
_PAIR_DISTANCES = np.array([0.32, 0.64, 0.88, 1.12])


def find_minimizers(
    kmers: np.ndarray, word_bounds: np.ndarray, kmer_words: int, window: int
) -> np.ndarray:
    """Return the positions of the minimizers: the smallest of every ``window`` consecutive k-mers within a text.

    Texts sharing a run of ``kmer_words + window - 1`` words always share a minimizer (Schleimer et al., 2003).
    """
    window_starts, _ = ngram_starts(word_bounds, kmer_words + window - 1)
    num_windows = max(len(kmers) - window + 1, 0)
    ranks = (kmers >> np.uint64(33)).astype(np.int32)
    min_ranks = ranks[:num_windows].copy()
    for offset in range(1, window):
        np.minimum(min_ranks, ranks[offset : offset + num_windows], out=min_ranks)
    valid_min_ranks = np.full(num_windows, -1, np.int32)
    valid_min_ranks[window_starts] = min_ranks[window_starts]
    is_minimizer = np.zeros(len(kmers), bool)
    for offset in range(window):
        is_minimizer[offset : offset + num_windows] |= (
            ranks[offset : offset + num_windows] == valid_min_ranks
        )
    return np.flatnonzero(is_minimizer)


def select_short_seeds(
    words: Words, sample_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and 48-bit hashes of all minimizers and of k-mers sampled by hash at ``sample_rate``."""
    num_words = len(words.starts)
    hashes = np.pad(words.hashes(), (0, MOST_WORDS))
    byte_offsets = counts_to_bounds(np.pad(words.ends - words.starts, (0, MOST_WORDS)))
    kmers = hash_windows(hashes, FEWEST_WORDS)[:num_words]
    sizes = np.full(num_words, FEWEST_WORDS)
    for size in range(FEWEST_WORDS, MOST_WORDS):
        short_idx = np.flatnonzero(
            byte_offsets[size : size + num_words] - byte_offsets[:num_words]
            < KMER_BYTES
        )
        kmers[short_idx], sizes[short_idx] = (
            mix64(kmers[short_idx]) + hashes[short_idx + size],
            size + 1,
        )

    kmers = mix64(kmers)
    remaining_words = np.repeat(words.bounds[1:], words.counts()) - np.arange(num_words)
    is_seed = (kmers >> np.uint64(32) < np.uint64(sample_rate * 2**32)) & (
        sizes <= remaining_words
    )
    is_seed[find_minimizers(kmers, words.bounds, MOST_WORDS, SEED_WINDOW)] = True
    positions = np.flatnonzero(is_seed)
    return positions, kmers[positions].view(np.int64) & (2**48 - 1)


def _hash_long_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` values by recursively combining the hashes of its two halves."""
    if size <= 8:
        return mix64(hash_windows(hashes, size))
    half_hashes = _hash_long_windows(hashes, size - size // 2)
    shift = size // 2
    return mix64(half_hashes[:-shift]) + half_hashes[shift:]


def generate_long_seeds(
    hashes: np.ndarray, bounds: np.ndarray, passage_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each type of long seed, yield its minimum span in words and its hash at every position where that span fits.

    The first type is a full *window* of ``passage_words`` words. The others are *pairs* (strobemers): a k-mer and the
    later k-mer, within a distance range, whose hash is closest by XOR (Sahlin, 2021). Pairs tolerate substitutions,
    insertions and deletions between the two k-mers.
    """
    yield passage_words, _hash_long_windows(
        hashes.astype(np.uint64), passage_words
    ).view(np.int64)

    distances = (passage_words * _PAIR_DISTANCES).astype(int).tolist()
    padding = distances[-1] + FEWEST_WORDS
    positions = np.arange(len(hashes)) + padding * run_indices(np.diff(bounds))
    padded = np.zeros(len(hashes) + padding * len(bounds), np.uint64)
    padded[positions] = hashes
    kmers = mix64(hash_windows(padded, FEWEST_WORDS)).astype(np.uint32)
    anchors = kmers[: len(padded) - padding]
    high_bits = anchors[positions].astype(np.uint64) << np.uint64(32)
    xor = np.empty_like(anchors)
    for min_distance, max_distance in pairwise(distances):
        min_xor = np.full_like(anchors, 2**32 - 1)
        for offset in range(min_distance, max_distance):
            np.minimum(
                min_xor,
                np.bitwise_xor(anchors, kmers[offset : offset + len(anchors)], out=xor),
                out=min_xor,
            )
        yield min_distance + FEWEST_WORDS, mix64(high_bits | min_xor[positions]).view(
            np.int64
        )
