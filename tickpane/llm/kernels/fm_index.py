"""An FM-index of integer sequences that computes matching statistics by backward search.

The search follows Ohlebusch, Gog and Kügel (2010): extend the match to the left while possible,
and otherwise fall back to the enclosing longest common prefix (LCP) interval. The search is
vectorized across queries.
"""

import numpy as np

from tickpane.llm.kernels.wavelet_tree import WaveletTree
from tickpane.llm.support.arrays import downcast_unsigned, run_bounds

UNKNOWN = -1


class FmIndex:
    """An index over a ragged array of sequences. Each of the symbols ``0, 1, ...`` must occur.

    A *row* is a position in the suffix array. ``sequence_of`` maps each row to its sequence.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        text = np.insert(symbols.astype(np.int32) + 1, bounds[1:], 0)
        suffixes, lcp = _build_suffix_array(text)
        self.sequence_of = downcast_unsigned(np.cumsum(text == 0) - (text == 0))[
            suffixes
        ]
        self._preceding = WaveletTree(text[suffixes - 1])
        # For each boundary between adjacent rows, store the LCP length and its LCP interval.
        self._shared = downcast_unsigned(np.pad(lcp, 1))
        next_smaller = len(text) - _previous_smaller(self._shared[::-1])[::-1]
        self._enclosing = np.stack([_previous_smaller(self._shared), next_smaller])

    def prefix_groups(self, length: int) -> np.ndarray:
        """Return the bounds of the runs of rows that share their first ``length`` symbols."""
        return np.flatnonzero(self._shared < length)

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and a row of the longest match starting at each query position."""
        lengths, rows = np.zeros((2, len(symbols)), np.int32)
        non_empty = np.flatnonzero(np.diff(bounds))
        positions = bounds[non_empty + 1] - 1
        starts = bounds[non_empty]
        length = np.zeros(len(positions), np.int64)
        interval = self._enclosing[:, length].astype(np.int64)
        while len(positions):
            is_known = symbols[positions] != UNKNOWN
            symbol = symbols[positions] + 1
            extended = self._preceding.smaller[symbol] + self._preceding.rank(
                symbol, interval
            )
            can_extend = is_known & (extended[0] < extended[1])
            left_lcp, right_lcp = self._shared[interval]
            # An unknown symbol resets the search to boundary 0, whose interval covers all rows.
            boundary = np.where(left_lcp >= right_lcp, *interval) * is_known
            length = np.where(can_extend, length + 1, self._shared[boundary])
            interval = np.where(
                can_extend, extended, self._enclosing.take(boundary, axis=1)
            )
            lengths[positions], rows[positions] = length, interval[0]
            positions = positions - (can_extend | ~is_known)
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]
            length = length[active]
            interval = interval.take(active, axis=1)
        return lengths, rows


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling.

    Each 0 terminates a sequence and is treated as a unique sentinel.
    """
    size = len(text)
    suffixes, tied = np.arange(size), np.arange(size)
    ranks = np.zeros(size, np.int32)
    ranks_by_level = []
    keys = np.where(text == 0, suffixes - size, text)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        runs = run_bounds(keys[order])
        run_lengths = np.diff(runs)
        ranks[suffixes[tied]] = np.repeat(tied[runs[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        unsorted = suffixes[tied]
        keys = (
            np.int64(size) * ranks[unsorted]
            + ranks[unsorted + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(ranks.copy())
    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level[:-1]))):
        lcp[ranks.take(suffixes[:-1] + lcp) == ranks.take(suffixes[1:] + lcp)] += (
            2**level
        )
    return suffixes, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. ``values[0]`` must be 0."""
    pending = np.flatnonzero(values)
    previous = np.zeros(len(values), np.int32)
    previous[pending] = pending - 1
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
