"""Intersect two sorted arrays using galloping search (Bentley and Yao, 1976)."""

import numpy as np

LANE_LENGTH = 16


def galloping_search(
    haystack: np.ndarray, needles: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each needle, return the first index at or after its start with a value >= the needle, or `len(haystack)`.

    The stride doubles until it overshoots, then a binary search narrows down the last interval.
    """
    low = starts.copy()
    high = starts.copy()
    stride = 1
    active = np.flatnonzero(high < len(haystack))
    while len(active := active[haystack[high[active]] < needles[active]]):
        low[active] = high[active] + 1
        high[active] = np.minimum(high[active] + stride, len(haystack))
        active = active[high[active] < len(haystack)]
        stride = 2 * stride
    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        middle = (low[unresolved] + high[unresolved]) >> 1
        is_less = haystack[middle] < needles[unresolved]
        low[unresolved[is_less]], high[unresolved[~is_less]] = (
            middle[is_less] + 1,
            middle[~is_less],
        )
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    return low


def intersect_sorted(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two strictly increasing arrays.

    The shorter array is split into lanes of consecutive values, and the search is vectorised across lanes. Within a
    lane, each search resumes where the previous one stopped, so the cost scales with the shorter array.
    """
    if len(left) > len(right):
        return intersect_sorted(right, left)[::-1]
    positions = np.zeros(len(left), np.int64)
    cursors = np.zeros(len(left[::LANE_LENGTH]), np.int64)
    for step in range(min(LANE_LENGTH, len(left))):
        needles = left[step::LANE_LENGTH]
        positions[step::LANE_LENGTH] = cursors = galloping_search(
            right, needles, cursors[: len(needles)]
        )
    match_indices = np.flatnonzero(right[np.minimum(positions, len(right) - 1)] == left)
    return match_indices, positions[match_indices]
