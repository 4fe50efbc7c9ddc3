"""Split a batch of texts into words and hash them without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.kernels.arrays import counts_to_bounds, concat_ranges, mix64, unpack

# Lookup tables for bytes.translate that mark which UTF-8 bytes belong to a word.
_NOT_SPACE = bytes(chr(byte) not in " \t\n\v\f\r" for byte in range(256))
_LETTER = bytes(byte > 127 or chr(byte) in string.ascii_letters for byte in range(256))
_LETTER_OR_DIGIT = bytes(
    _LETTER[byte] or chr(byte) in string.digits for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that ``table`` maps to 1."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range of any length, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)

    long_ranges = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_ranges] - 1) >> 3
    range_idx = np.repeat(long_ranges, extra_block_counts)
    offsets = 8 * concat_ranges(1, extra_block_counts)
    block = blocks[starts[range_idx] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[range_idx] - offsets, mode="clip"
    )
    np.add.at(
        hashes,
        range_idx,
        mix64(mix64(block) + offsets.view(np.uint64) * _HASH_MULTIPLIER),
    )
    return mix64(hashes)


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges. ``bounds`` holds the per-text word offsets."""

    data: np.ndarray
    byte_bounds: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = pa.py_buffer(counts_to_bounds(self.ends - self.starts))
        data = pa.py_buffer(self.data[self.inside])
        return pa.LargeStringArray.from_buffers(len(self.starts), offsets, data).cast(
            pa.string()
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids, which are only comparable within this batch."""
        return self.strings().dictionary_encode().indices.to_numpy() + 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def character_span(
        self, text_idx: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the start of ``first_word`` and the end of ``last_word`` as code point offsets within the text."""
        text_start = self.byte_bounds[text_idx]
        is_char_start = (self.data[text_start : self.ends[last_word]] & 0xC0) != 0x80
        return int(is_char_start[: self.starts[first_word] - text_start].sum()), int(
            is_char_start.sum()
        )


def split_words(texts: pa.Array, word_bytes: bytes = _NOT_SPACE) -> Words:
    """Split texts into maximal runs of word bytes. By default, split on ASCII whitespace."""
    data, byte_bounds = unpack(texts)
    in_word = byte_mask(data, word_bytes)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[byte_bounds] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    return Words(
        data, byte_bounds, in_word, starts, ends, np.searchsorted(starts, byte_bounds)
    )


def split_lowercase_words(texts: pa.Array, digits: bool) -> Words:
    """Split texts into lowercase runs of Unicode letters, and optionally digits, preserving character offsets."""
    separator_pattern = r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), separator_pattern, " "
    )
    return split_words(normalized, _LETTER_OR_DIGIT if digits else _LETTER)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` values."""
    num_windows = max(len(hashes) - size + 1, 0)
    window_hashes = hashes[:num_windows].astype(np.uint64)
    for offset in range(1, size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


def ngram_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every n-gram contained in a single text, and the per-text offsets into that array."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts_to_bounds(counts)
