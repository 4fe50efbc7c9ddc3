"""Pairwise alignment of hashed word sequences."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Local alignment scoring: a copy still scores above zero when every second word is substituted, inserted or deleted.
MATCH_SCORE = 2
EDIT_PENALTY = 1

# Each DP cell packs its score into the upper 32 bits, and its path's start offset or match count into the lower 32.
_SCORE_SCALE = 1 << 32


class LocalAlignment(NamedTuple):
    """An alignment score and the aligned word range in the passage (end exclusive)."""

    score: int
    start: int
    end: int


class AlignmentCounts(NamedTuple):
    """The number of aligned words in the query (``ours``) and source (``theirs``), and the number of matches."""

    ours: int
    theirs: int
    matches: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> LocalAlignment:
    """Return the best local alignment, computed row by row in linear memory. Each cell tracks its start offset."""
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (EDIT_PENALTY * _SCORE_SCALE)
    row, best = initial_row, initial_row.copy()
    for word in query:
        candidates = initial_row.copy()
        diagonal = row[:-1] + (passage == word) * (
            (MATCH_SCORE + EDIT_PENALTY) * _SCORE_SCALE
        )
        np.maximum(
            np.maximum(diagonal, row[1:]) - EDIT_PENALTY * _SCORE_SCALE,
            initial_row[1:],
            out=candidates[1:],
        )
        row = np.maximum.accumulate(candidates + gap_penalties) - gap_penalties
        np.maximum(best, row, out=best)
    end = int((best // _SCORE_SCALE).argmax())
    return LocalAlignment(*divmod(int(best[end]), _SCORE_SCALE), end)


def _build_alignment_table(
    query: Sequence[int], source: Sequence[int]
) -> list[list[int]]:
    """Build the global alignment table for two short sequences, scoring +1 per match and -1 per edit.

    Each cell also tracks its match count.
    """
    table = [[-_SCORE_SCALE * length for length in range(len(source) + 1)]]
    for word in query:
        prev_row = table[-1]
        row = [cell := prev_row[0] - _SCORE_SCALE]
        for source_word, diagonal, up in zip(
            source, prev_row, prev_row[1:], strict=False
        ):
            cell = (
                diagonal + _SCORE_SCALE + 1
                if word == source_word
                else max(diagonal, up, cell) - _SCORE_SCALE
            )
            row.append(cell)
        table.append(row)
    return table


def _common_prefix_length(query: Sequence[int], source: Sequence[int]) -> int:
    mismatches = (
        i
        for i, (word, source_word) in enumerate(zip(query, source, strict=False))
        if word != source_word
    )
    return next(mismatches, min(len(query), len(source)))


def count_gap_matches(
    query: Sequence[int], source: Sequence[int], max_gap: int
) -> int | None:
    """Count the matches in a global alignment, or return None if the differing region exceeds ``max_gap`` words."""
    prefix_len = _common_prefix_length(query, source)
    query = query[prefix_len:][::-1]
    source = source[prefix_len:][::-1]
    suffix_len = _common_prefix_length(query, source)
    if max(len(query), len(source)) - suffix_len > max_gap:
        return None
    return (
        prefix_len
        + suffix_len
        + _build_alignment_table(query[suffix_len:], source[suffix_len:])[-1][-1]
        % _SCORE_SCALE
    )


def extend(
    query: Sequence[int],
    source: Sequence[int],
    start: int,
    source_start: int,
    lookahead: int,
) -> AlignmentCounts:
    """Extend an alignment from the given positions while the next ``lookahead`` words can improve the score."""
    query_pos = start
    source_pos = source_start
    matches = 0
    while True:
        table = _build_alignment_table(
            query[query_pos : query_pos + lookahead],
            source[source_pos : source_pos + lookahead],
        )
        row_maxima = list(map(max, table))
        best = max(row_maxima)
        if best < _SCORE_SCALE:
            return AlignmentCounts(
                query_pos - start, source_pos - source_start, matches
            )
        best_row = row_maxima.index(best)
        query_pos = query_pos + best_row
        source_pos = source_pos + table[best_row].index(best)
        matches = matches + best % _SCORE_SCALE
