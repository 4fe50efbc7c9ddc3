"""Character-level tokenization for scripts written without spaces between words."""

import numpy as np

from shoptrail.llm.kernels.arrays import reduce_runs
from shoptrail.llm.kernels.words import Words

# Unicode ranges as (first code point, last code point, approximate characters per word).
_UNSPACED_SCRIPT_RANGES = np.array(
    [
        (0x0E00, 0x109F, 4),  # Thai, Lao, Tibetan, Myanmar
        (0x1780, 0x17FF, 4),  # Khmer
        (0x3040, 0x30FF, 3),  # Hiragana, Katakana
        (0x3400, 0x9FFF, 2),  # Han
        (0xF900, 0xFAFF, 2),  # Han compatibility forms
        (0xFF66, 0xFF9F, 3),  # Half-width Katakana
        (0x20000, 0x323AF, 2),  # Han extensions
    ]
)


def _decode_code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the three- or four-byte UTF-8 sequences starting at ``offsets`` into code points."""
    lead_byte, *rest = (
        data.take(offsets + i, mode="clip").astype(np.int64) for i in range(4)
    )
    three_byte_codes = (lead_byte & 0x0F) << 12 | (rest[0] & 0x3F) << 6 | rest[1] & 0x3F
    return np.where(
        lead_byte < 0xF0, three_byte_codes, three_byte_codes << 6 | rest[2] & 0x3F
    )


def split_unspaced_scripts(words: Words) -> tuple[Words, np.ndarray]:
    """Split unspaced scripts into one token per character. Return all tokens and an estimated word count per text."""
    offsets = np.flatnonzero(words.data >= 0xE0)
    codes = _decode_code_points(words.data, offsets)
    first, last, word_len = _UNSPACED_SCRIPT_RANGES[
        np.searchsorted(_UNSPACED_SCRIPT_RANGES[:, 0], codes, "right") - 1
    ].T
    is_unspaced = words.inside[offsets] & (first <= codes) & (codes <= last)
    if not is_unspaced.any():
        return words, words.counts().astype(np.float64)

    offsets = offsets[is_unspaced]
    widths = 3 + (codes[is_unspaced] > 0xFFFF)
    split_points = np.setdiff1d(
        np.append(offsets, offsets + widths), np.append(words.starts, words.ends)
    )
    starts, ends = (
        np.sort(np.append(boundaries, split_points))
        for boundaries in (words.starts, words.ends)
    )
    tokens = words._replace(
        starts=starts, ends=ends, bounds=np.searchsorted(starts, words.byte_bounds)
    )
    overcount = reduce_runs(
        np.add,
        1 - 1 / word_len[is_unspaced],
        np.searchsorted(offsets, words.byte_bounds),
        np.float64,
    )
    return tokens, tokens.counts() - overcount
