"""Bounded-depth suffix arrays and the longest previous factor (LPF) array derived from them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the sort order, as indices into ``starts``, and each suffix's longest common prefix (LCP) length with its
    predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.array_sort_indices(keys).to_numpy().view(np.int64)
    sorted_prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also starts earlier, or 0 if below ``min_length``.

    ``positions``, ``lcp`` (the prefix length shared with the preceding suffix) and the result are in suffix order.
    Common prefixes can only shrink with distance in that order, so the best earlier match is the nearest suffix with
    a smaller position on either side (Crochemore and Ilie, 2008).
    """
    left_lcp = _match_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )[::-1]
    lpf = np.maximum(left_lcp, right_lcp)
    return np.where(lpf >= min_length, lpf, 0)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping.

    The search stops early once a match is shorter than ``min_length``.
    """
    pointer = np.arange(-1, len(positions) - 1)
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while len(
        active := active[
            (lengths[active] >= min_length)
            & (positions[pointer[active]] >= positions[active])
        ]
    ):
        skipped = pointer[active]
        lengths[active], pointer[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            pointer[skipped],
        )
    return lengths
