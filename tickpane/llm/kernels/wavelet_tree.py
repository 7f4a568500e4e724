"""An entropy-compressed wavelet tree with vectorized rank queries.

Each node covers a range of symbols and splits it at the frequency-weighted median, so frequent
symbols have short paths, and a sequence takes about its zero-order entropy in bits.
"""

from dataclasses import dataclass

import numpy as np

from tickpane.llm.support.arrays import sizes_to_bounds


class BitVector:
    """A packed bit vector that stores the cumulative popcount before each machine word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_bounds(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        lower_bits = self._words.take(word_indices) << (64 - (positions & 63)).view(
            np.uint64
        )
        return self._ones_before.take(word_indices) + np.bitwise_count(lower_bits)


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth. ``children`` holds their left and right children, -1 for leaves."""

    bits: BitVector
    starts: np.ndarray
    ones_before: np.ndarray
    splits: np.ndarray
    children: np.ndarray


class WaveletTree:
    """A wavelet tree over a sequence. Each of the symbols ``0, 1, ...`` must occur."""

    def __init__(self, sequence: np.ndarray):
        self.smaller = sizes_to_bounds(np.bincount(sequence))
        self.size_in_bits = 0
        self._levels: list[_Level] = []
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        while (high - low > 1).any():
            sizes = self.smaller[high] - self.smaller[low]
            splits = np.searchsorted(self.smaller, self.smaller[low] + sizes // 2)
            splits = splits.clip(low + 1, high - 1)
            goes_right = sequence >= np.repeat(splits.astype(sequence.dtype), sizes)
            self.size_in_bits += len(goes_right)
            bits = BitVector(goes_right)
            starts = sizes_to_bounds(sizes)[:-1]
            # The next level stores all left children first. Leaves are not stored.
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            children = (
                np.where(is_internal, np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            self._levels.append(
                _Level(bits, starts, bits.rank(starts), splits, children)
            )
            sequence = np.hstack(
                [sequence.compress(~goes_right), sequence.compress(goes_right)]
            )
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before each position in its column of ``positions``."""
        ranks = positions.copy()
        queries = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for level in self._levels:
            goes_right = symbols >= level.splits.take(nodes)
            ones = level.bits.rank(level.starts.take(nodes) + positions)
            ones -= level.ones_before.take(nodes)
            positions = np.where(goes_right, ones, positions - ones)
            nodes = level.children.take(2 * nodes + goes_right)
            finished = np.flatnonzero(nodes < 0)
            if len(finished):
                ranks[:, queries.take(finished)] = positions.take(finished, axis=1)
                active = np.flatnonzero(nodes >= 0)
                if not len(active):
                    break
                queries = queries.take(active)
                nodes = nodes.take(active)
                symbols = symbols.take(active)
                positions = positions.take(active, axis=1)
        return ranks
