"""Split two tokenizations of the same bytes into groups by galloping search along alignment diagonals.

Each side is an array of the byte offsets at which its tokens end. While both tokenizers agree,
token i of one side is token i + shift of the other. Such a span is skipped with probes of doubling
width. Each probe compares a whole window, since checking only its last position would miss a
two-to-two group. Where the offsets differ, a mismatched group extends to the next shared
boundary, which determines the new shift.

The search is vectorised over segments that start at shared boundaries a few dozen tokens apart, so one
long text takes no more iterations than many short ones.
"""

from collections.abc import Callable

import numpy as np

from moodwire.llm.arrays import concat_ranges

_WALK_TOKENS = 64
_FIRST_PROBE = 2


def group_ends(
    ends_a: np.ndarray, ends_b: np.ndarray, segment_size: int = _WALK_TOKENS
) -> tuple[np.ndarray, ...]:
    """Return a boolean mask for each side that marks the last token of every group.

    Both arrays must be strictly increasing and end with the same offset.
    """

    def find_shared_boundary(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        def is_shared(_, positions: np.ndarray) -> np.ndarray:
            ends = ends_a[positions]
            return ends_b[np.searchsorted(ends_b, ends)] == ends

        return _probe(starts, stops, is_shared)

    closes_a = np.ones(len(ends_a), bool)
    closes_b = np.ones(len(ends_b), bool)
    split_points = np.arange(segment_size, len(ends_a), segment_size)
    limits = np.minimum(split_points + segment_size, len(ends_a))
    anchors = find_shared_boundary(split_points, limits)
    anchors = anchors[anchors < limits]
    positions, stops = np.append(0, anchors + 1), np.append(anchors + 1, len(ends_a))
    shifts = np.append(0, np.searchsorted(ends_b, ends_a[anchors]) - anchors)
    mismatches = []
    while len(positions):
        positions = _probe(
            positions,
            stops,
            lambda active, indices: ends_a[indices]
            != ends_b.take(indices + shifts[active], mode="clip"),
        )
        positions, stops, shifts = (
            array[positions < stops] for array in (positions, stops, shifts)
        )
        last_a = find_shared_boundary(positions, stops)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        mismatches.append((positions, last_a, positions + shifts, last_b))
        positions, shifts = last_a + 1, last_b - last_a
    first_a, last_a, first_b, last_b = map(np.concatenate, zip(*mismatches))
    closes_a[concat_ranges(first_a, last_a - first_a)] = False
    closes_b[concat_ranges(first_b, last_b - first_b)] = False
    return closes_a, closes_b


def _probe(
    starts: np.ndarray,
    stops: np.ndarray,
    test: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each range's first position that satisfies ``test``, or else its stop, scanning windows of doubling width.

    ``test`` receives the indices of the active ranges and a matrix of positions with one column per range.
    """
    result = stops.copy()
    active = np.flatnonzero(starts < stops)
    width = _FIRST_PROBE
    starts, stops = starts[active], stops[active]
    while len(active):
        positions = np.minimum(starts + np.arange(width)[:, None], stops - 1)
        first_matches = np.where(test(active, positions), positions, stops).min(axis=0)
        result[active] = first_matches
        unresolved = np.flatnonzero((first_matches == stops) & (starts + width < stops))
        active = active[unresolved]
        starts = starts[unresolved] + width
        stops = stops[unresolved]
        width = 2 * width
    return result
