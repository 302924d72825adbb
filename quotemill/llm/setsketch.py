"""SetSketch (Ertl, 2021): MinHash with one byte per register.

For each register, an exponential random value is sampled per set element. The register stores the minimum, quantized
to an exponentially spaced grid and clipped to a byte. The sketch of a union is the element-wise maximum of the
sketches, and the probability that two sets match in a register approximates their Jaccard similarity.
"""

import numpy as np

from quotemill.llm import arrays

# The ratio between grid points and the exponential rate. These values let a byte cover sets of 1 to 100 million elements.
BASE = 1.1
RATE = 20.0

_SEARCH_STEPS = 24


def sketch(elements: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute a row of ``num_registers`` registers for each set of 64-bit ``elements``. Empty sets are all zeros.

    Each element's samples are generated in ascending order as Poisson arrival times and assigned to random registers.
    Sampling stops once the time exceeds every register's minimum, which for a large set is after the first sample.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_indices = arrays.offsets_to_row_indices(offsets)
    last_times = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        count = 1 + num_drawn // 2
        bits = arrays.random_uint64(elements, count, num_drawn)
        intervals = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40)
        times = last_times[:, None] + (
            intervals.cumsum(axis=1) if count > 1 else intervals
        )
        registers = (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_indices[:, None] * num_registers + registers).ravel(),
            times.ravel(),
        )
        active = np.flatnonzero(times[:, -1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_times = times[active, -1]
        num_drawn = num_drawn + count
    return np.clip(
        np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE)), 0, 255
    ).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two arrays of sketches, returning the sketch of each pair's union."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard estimate for each pair of non-empty sets, given their sketches and sizes.

    The likelihood uses the number of registers in which each side is greater, which is more informative than the
    fraction of equal registers. It is concave in the similarity, so bisection on its derivative finds the maximum.
    """
    num_greater = (left > right).sum(axis=1)
    num_less = (left < right).sum(axis=1)
    num_equal = left.shape[1] - num_greater - num_less
    u = left_sizes / (left_sizes + right_sizes)
    v = 1 - u
    low = np.zeros(len(u))
    high = np.minimum(u / v, v / u)
    for _ in range(_SEARCH_STEPS):
        mid = (low + high) / 2
        (p_greater, d_greater), (p_less, d_less) = _exceedance_probability(
            u - v * mid
        ), _exceedance_probability(v - u * mid)
        equal_term = num_equal / (1 - p_greater - p_less)
        is_increasing = (
            v * d_greater * (equal_term - num_greater / p_greater)
            + u * d_less * (equal_term - num_less / p_less)
            > 0
        )
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return (low + high) / 2


def _exceedance_probability(
    exclusive_fraction: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(a set's register is greater) and its derivative, given the fraction of the union unique to that set."""
    complement = 1 - exclusive_fraction * (1 - 1 / BASE)
    return -np.log(complement) / np.log(BASE), (1 - 1 / BASE) / (
        complement * np.log(BASE)
    )
