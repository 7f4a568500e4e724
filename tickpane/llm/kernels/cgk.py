"""Locality-sensitive hashing for edit distance: the CGK embedding, then bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. At each
step it emits the character under its pointer, and a random bit for that step and character decides
whether the pointer advances. After an edit, two walks soon resynchronize, so strings that are close
in edit distance get embeddings that are close in Hamming distance. These in turn are likely to
agree on a few sampled steps, which form the key of a hash table.

The embedding of a prefix is a prefix of the embedding, so one walk from a word of a document
covers the windows starting there for every item length. Steps are sampled from a prefix of the
walk, whose length depends on the item's length, and an item is indexed from each of its words (as
in Zhang and Zhang, 2017). Any part of an item can thus retrieve it, wherever the edits occur.
"""

from dataclasses import dataclass

import numpy as np

from tickpane.llm.support.arrays import concat_ranges, window_minima
from tickpane.llm.support.plain_text import NormalizedTextBatch

MAX_STEPS = 64
TABLES_PER_WALK = 4

# Thai and most scripts after it are written without spaces, so any character may begin a word.
_FIRST_UNSPACED_CODE_POINT = 0x0E00
_LONG_WORD = 16


def window_starts(texts: NormalizedTextBatch) -> np.ndarray:
    """Return window offsets: word starts, and positions deep in long words or in unspaced text."""
    is_word_start = texts.begins_word()
    in_long_word = window_minima(
        np.pad(~is_word_start, (_LONG_WORD - 1, 0)), _LONG_WORD
    )
    return np.flatnonzero(
        is_word_start | in_long_word | (texts.codes >= _FIRST_UNSPACED_CODE_POINT)
    )


def encode_symbols(texts: NormalizedTextBatch) -> np.ndarray:
    """XOR-fold code points into bytes, padding the end so that the last walk stays in bounds."""
    return np.pad((texts.codes ^ (texts.codes >> 8)).astype(np.uint8), (0, MAX_STEPS))


@dataclass(frozen=True)
class Walk:
    """The random bits of one embedding: a multiply-add-shift hash of the character per step."""

    factors: np.ndarray
    shifts: np.ndarray

    @classmethod
    def random(cls, steps: int, rng: np.random.Generator) -> "Walk":
        """Sample a random embedding with the given number of steps."""
        factors, shifts = rng.integers(256, size=(2, steps), dtype=np.uint8)
        return cls(factors | 1, shifts)

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the emitted symbols and their pointer offsets, indexed by step and start."""
        embeddings = np.empty((len(self.factors), len(starts)), np.uint8)
        offsets = np.zeros((len(self.factors) + 1, len(starts)), np.uint8)
        for step, (factor, shift) in enumerate(zip(self.factors, self.shifts)):
            symbols.take(starts + offsets[step], out=embeddings[step], mode="wrap")
            offsets[step + 1] = offsets[step] + (
                (embeddings[step] * factor + shift) >> 7
            )
        return embeddings, offsets[:-1]


class _LshTable:
    """A table of item positions, keyed by a hash of their embeddings at the sampled steps."""

    def __init__(
        self, steps: np.ndarray, embeddings: np.ndarray, positions: np.ndarray
    ):
        self._steps = steps
        keys = self._keys_of(embeddings)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._places = positions[order].astype(np.int32)
        # A sparse bitmap of leading key bits filters out most windows before the binary search.
        self._shift = 32 - (16 * len(keys) + 1).bit_length()
        self._present = np.zeros(2 ** (32 - self._shift), bool)
        self._present[keys >> self._shift] = True

    def _keys_of(self, embeddings: np.ndarray) -> np.ndarray:
        keys = np.zeros(embeddings.shape[1], np.uint32)
        for step in self._steps:
            keys += embeddings[step]
            keys *= np.uint32(0x9E3779B1)
        return keys

    def collisions(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and item position of every pair with the same hash key."""
        keys = self._keys_of(embeddings)
        windows = np.flatnonzero(self._present.take(keys >> self._shift))
        bucket_starts = np.searchsorted(self._keys, keys[windows], "left")
        counts = np.searchsorted(self._keys, keys[windows], "right") - bucket_starts
        return (
            np.repeat(windows, counts),
            self._places[concat_ranges(bucket_starts, counts)],
        )


class Repetition:
    """One embedding of the items and its hash tables. Repetitions are independent trials."""

    def __init__(
        self, items: NormalizedTextBatch, sampled_steps: int, rng: np.random.Generator
    ):
        self._walk = Walk.random(MAX_STEPS, rng)
        positions = window_starts(items)
        embeddings, offsets = self._walk.embed(encode_symbols(items), positions)
        item_ids = items.text_at(positions)
        remaining_chars = items.bounds[item_ids + 1] - 1 - positions
        step_limits = _sampling_step_limits(np.diff(items.bounds)[item_ids] - 1)
        self._tables = []
        for step_limit in np.unique(step_limits).repeat(TABLES_PER_WALK):
            steps = rng.permutation(step_limit)[:sampled_steps]
            is_eligible = (step_limits == step_limit) & (
                offsets[steps.max()] < remaining_chars
            )
            self._tables.append(
                _LshTable(steps, embeddings[:, is_eligible], positions[is_eligible])
            )

    def collisions(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a two-row array of text positions and the item positions they collide with."""
        embeddings, _ = self._walk.embed(symbols, starts)
        table_hits = (table.collisions(embeddings) for table in self._tables)
        windows, item_positions = np.hstack([np.zeros((2, 0), np.int64), *table_hits])
        return np.stack([starts[windows], item_positions])


def _sampling_step_limits(lengths: np.ndarray) -> np.ndarray:
    """Return how many steps to sample from per item length, so that a walk fits in the item."""
    return np.minimum(2 ** np.log2(lengths).astype(int), MAX_STEPS)
