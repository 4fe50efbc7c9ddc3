"""Finds approximately matching passages between a query and a source word sequence using seed-chain-align."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shoptrail.llm.kernels.alignment import count_gap_matches, extend
from shoptrail.llm.kernels.arrays import find_run_bounds
from shoptrail.llm.kernels.words import hash_windows

# Anchors of this length survive even when every fourth word is changed.
ANCHOR_WORDS = 3
_LOOKAHEAD = 8


class Anchor(NamedTuple):
    """A run of ``length`` shared k-mers, starting at ``ours`` in the query and ``theirs`` in the source."""

    ours: int
    theirs: int
    length: int


class Passage(NamedTuple):
    """Aligned word ranges in the query and source (ends exclusive), and the number of matching words."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int


def count_common_words(query: np.ndarray, source: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the matches in any alignment."""
    query, source = np.sort(query), np.sort(source)
    occurrence = np.arange(len(query)) - query.searchsorted(query)
    return np.count_nonzero(
        occurrence < source.searchsorted(query, "right") - source.searchsorted(query)
    )


def find_anchors(query: np.ndarray, source: np.ndarray) -> list[Anchor]:
    """Return the runs of shared k-mers in query order.

    The n-th occurrence of a k-mer in the query is matched with the n-th in the source, wrapping around if the source
    has fewer. This prevents repetitive texts from producing a quadratic number of anchors.
    """
    query_kmers = hash_windows(query, ANCHOR_WORDS)
    source_kmers = hash_windows(source, ANCHOR_WORDS)
    query_order = query_kmers.argsort(kind="stable")
    source_order = source_kmers.argsort(kind="stable")
    query_sorted = query_kmers[query_order]
    source_sorted = source_kmers[source_order]
    first_match = source_sorted.searchsorted(query_sorted)
    match_count = source_sorted.searchsorted(query_sorted, "right") - first_match
    shared = np.flatnonzero(match_count)
    shared = shared[query_order[shared].argsort()]
    occurrence = shared - query_sorted.searchsorted(query_sorted)[shared]
    query_pos = query_order[shared]
    source_pos = source_order[first_match[shared] + occurrence % match_count[shared]]
    bounds = find_run_bounds(
        query_pos - np.arange(len(query_pos)), source_pos - query_pos
    )
    return list(
        map(
            Anchor,
            query_pos[bounds[:-1]].tolist(),
            source_pos[bounds[:-1]].tolist(),
            np.diff(bounds).tolist(),
        )
    )


class _FenwickTree:
    """Fenwick tree for prefix maxima of (score, anchor index) entries, with O(log n) updates and queries."""

    def __init__(self, size: int):
        self._nodes = [(-np.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        nodes = self._nodes
        while index < len(nodes) and nodes[index] < entry:
            nodes[index] = entry
            index += index & -index

    def best(self, prefix_len: int) -> tuple[float, int]:
        nodes = self._nodes
        max_entry = nodes[0]
        while prefix_len:
            max_entry = max(max_entry, nodes[prefix_len])
            prefix_len &= prefix_len - 1
        return max_entry


def score_chains(
    anchors: Sequence[Anchor], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best collinear chain ending at each anchor, and its predecessor's index (-1 if none).

    A chain scores the words in its anchors, minus ``gap_cost`` per position skipped in either sequence. The gap cost
    decomposes into one term per anchor, so a sweep along the query finds the best predecessor as a prefix maximum
    over source end positions (Abouelhoda and Ohlebusch, 2005).
    """
    source_ends = sorted(anchor.theirs + anchor.length for anchor in anchors)
    pending = sorted(
        ((anchor.ours + anchor.length, i) for i, anchor in enumerate(anchors)),
        reverse=True,
    )
    tree = _FenwickTree(len(anchors))
    scores = []
    predecessors = []
    for query_start, source_start, length in anchors:
        while pending[-1][0] <= query_start:
            query_end, index = pending.pop()
            source_end = anchors[index].theirs + anchors[index].length
            tree.offer(
                bisect_right(source_ends, source_end),
                (scores[index] + gap_cost * (query_end + source_end), index),
            )
        best_score, predecessor = tree.best(bisect_right(source_ends, source_start))
        prefix_score = best_score - gap_cost * (query_start + source_start)
        scores.append(length + ANCHOR_WORDS - 1 + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)
    return scores, predecessors


def find_best_chains(
    anchors: Sequence[Anchor], gap_cost: float
) -> Iterator[list[Anchor]]:
    """Yield chains with disjoint anchors, backtracking from the highest-scoring anchor first."""
    scores, predecessors = score_chains(anchors, gap_cost)
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _align_chain(
    query: list[int], source: list[int], chain: Sequence[Anchor], max_gap: int
) -> Iterator[Passage]:
    """Align the gaps between anchors, splitting the chain where a differing region exceeds ``max_gap`` words."""
    start, source_start, _ = chain[0]
    end, source_end, matches = start, source_start, 0
    for anchor in chain:
        gap_matches = count_gap_matches(
            query[end : anchor.ours], source[source_end : anchor.theirs], max_gap
        )
        if gap_matches is None:
            yield Passage(start, end, source_start, source_end, matches)
            start = anchor.ours
            source_start = anchor.theirs
            matches = 0
            gap_matches = 0
        end = anchor.ours + anchor.length
        source_end = anchor.theirs + anchor.length
        matches += gap_matches + anchor.length
    yield Passage(start, end, source_start, source_end, matches)


def extend_alignment(
    passage: Passage, sequences: Sequence[list[int]], reversed_seqs: Sequence[list[int]]
) -> Passage:
    """Extend a passage in both directions. ``sequences`` is (query, source); ``reversed_seqs`` has each reversed."""
    query, source = sequences
    left = extend(
        *reversed_seqs,
        len(query) - passage.start,
        len(source) - passage.source_start,
        _LOOKAHEAD
    )
    right = extend(*sequences, passage.end, passage.source_end, _LOOKAHEAD)
    return Passage(
        passage.start - left.ours,
        passage.end + right.ours,
        passage.source_start - left.theirs,
        passage.source_end + right.theirs,
        passage.matches + left.matches + right.matches,
    )


def align_passages(
    query: np.ndarray,
    source: np.ndarray,
    covered: np.ndarray,
    gap_cost: float,
    max_gap: int,
) -> Iterator[Passage]:
    """Yield the aligned passages of each chain, extended at both ends. Passages whose query words are all marked in
    the ``covered`` mask are skipped. The caller may update the mask during iteration.
    """
    sequences = query.tolist(), source.tolist()
    reversed_seqs = sequences[0][::-1], sequences[1][::-1]
    for chain in find_best_chains(find_anchors(query, source), gap_cost):
        for passage in _align_chain(*sequences, chain, max_gap):
            if not covered[passage.start : passage.end].all():
                yield extend_alignment(passage, sequences, reversed_seqs)
