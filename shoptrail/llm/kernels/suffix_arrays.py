"""Find maximal repeats using a suffix array and its longest-common-prefix (LCP) intervals.

The input must end with a unique sentinel symbol so that no comparison runs past the end.
"""

import numpy as np

from shoptrail.llm.kernels.arrays import find_run_bounds


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes in each round."""
    suffix_array = np.argsort(symbols)
    rank = np.empty(len(symbols), np.int64)
    positions = np.arange(len(symbols))
    keys = symbols[suffix_array]
    prefix_length = 1
    while len(positions):
        group_bounds = find_run_bounds(keys)
        sizes = np.diff(group_bounds)
        rank[suffix_array[positions]] = np.repeat(positions[group_bounds[:-1]], sizes)
        positions = positions[np.repeat(sizes > 1, sizes)]
        tied_suffixes = suffix_array[positions]
        keys = rank[tied_suffixes] * len(symbols) + rank[tied_suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[positions], keys, prefix_length = (
            tied_suffixes[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffix_array


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, comparing windows of doubling width."""
    lengths = np.zeros(len(left), np.int64)
    active, width = np.flatnonzero(symbols[left] == symbols[right]), 1
    while len(active):
        offsets = np.arange(width, 2 * width)
        left_window, right_window = (
            symbols.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        mismatches = left_window != right_window
        lengths[active] = width + mismatches.argmax(axis=1)
        active, width = active[~mismatches.any(axis=1)], 2 * width
    return lengths


def _preceding_symbol_differs(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Flag each suffix whose preceding symbol differs from that of the previous suffix in sorted order."""
    preceding = symbols[suffix_array - 1]
    return np.concatenate([[False], preceding[1:] != preceding[:-1]])


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array.

    Only irreducible values, where the preceding symbols differ, are computed directly. The rest follow from the match
    one symbol earlier (Kärkkäinen, Manzini and Puglisi, 2009), so even one repeated symbol takes O(n log n).
    """
    indices = np.flatnonzero(_preceding_symbol_differs(symbols, suffix_array))
    match_ends = np.arange(len(symbols))
    match_ends[suffix_array[indices]] += _match_lengths(
        symbols, suffix_array[indices], suffix_array[indices - 1]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _find_lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inclusive left and right bounds of every LCP interval, and the interval id of each LCP value.

    Interval 0 is the root and does not represent a repeat (Abouelhoda, Kurtz and Ohlebusch, 2004).
    """
    lcp = np.append(lcp, 0)
    run_bounds = find_run_bounds(lcp)
    left_bounds = [0]
    right_bounds = [0]
    run_intervals = []
    open_intervals = [(0, 0)]
    for position, depth in zip(
        run_bounds[:-1].tolist(), lcp[run_bounds[:-1]].tolist(), strict=True
    ):
        left = position - 1
        while open_intervals[-1][0] > depth:
            _, closed_id = open_intervals.pop()
            left, right_bounds[closed_id] = left_bounds[closed_id], position - 1
        if open_intervals[-1][0] < depth:
            open_intervals.append((depth, len(left_bounds)))
            left_bounds.append(left)
            right_bounds.append(left)
        run_intervals.append(open_intervals[-1][1])
    return (
        np.array(left_bounds),
        np.array(right_bounds),
        np.repeat(run_intervals, np.diff(run_bounds))[:-1],
    )


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeats of at least ``min_length`` symbols whose occurrences cannot all be extended left or right.

    Return the start of one occurrence per repeat, and the length of the occurrence starting at each position
    (0 if none). Occurrences nested in longer ones may be omitted, since there can be quadratically many.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    lcp[lcp < min_length] = 0
    left_bounds, right_bounds, interval_ids = _find_lcp_intervals(lcp)
    cumulative_changes = np.cumsum(_preceding_symbol_differs(symbols, suffix_array))
    is_maximal = cumulative_changes[right_bounds] > cumulative_changes[left_bounds]

    lcp[~is_maximal[interval_ids]] = 0
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return suffix_array[left_bounds[is_maximal]], lengths
