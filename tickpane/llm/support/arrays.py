"""NumPy helpers for hashing, run detection and ragged arrays.

A ragged array is a flat array plus offsets, called *bounds*: segment ``i`` is
``flat[bounds[i] : bounds[i + 1]]``.
"""

from collections.abc import Iterable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = GOLDEN_GAMMA
    for column in columns:
        hashes = mix64(column.astype(np.uint64, copy=False) + hashes)
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by start position."""
    return _reduce_windows(
        hashes, width, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, indexed by start position."""
    return _reduce_windows(values, width, np.minimum)


def _reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, target: int) -> list[slice]:
    """Return consecutive slices whose weight, excluding the last element, is below ``target``."""
    bounds = run_bounds(sizes_to_bounds(weights)[:-1] // target).tolist()
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest unsigned dtype that fits, unless any is negative."""
    if values.min(initial=0) < 0:
        return values
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
