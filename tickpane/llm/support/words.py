"""Vectorized word splitting for batches of texts, avoiding a Python object per word.

A word is a run of characters other than ASCII whitespace. A null text has no words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, regexp_extract_all

from tickpane.llm.support.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TYPICAL_WORD_BYTES = 6
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split a text column into an array of words."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count. Used only to choose the number of partitions."""
    return (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _TYPICAL_WORD_BYTES


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def append_trailing_space(texts: pa.Array) -> pa.Array:
    """Append a space to each text so that words cannot span text boundaries."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return pc.binary_join_element_wise(texts.fill_null(""), empty, space)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i] : ends[i]]``; ``bounds`` holds the per-text word offsets."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Find the word boundaries in a batch of texts."""
        data, byte_bounds = to_utf8_buffers(append_trailing_space(texts))
        edges = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow array."""
        offsets = pa.py_buffer(sizes_to_bounds(self.ends - self.starts))
        word_bytes = pa.py_buffer(self.data[_is_word_byte(self.data)])
        return pa.LargeStringArray.from_buffers(len(self.starts), offsets, word_bytes)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(content) + remaining.view(np.uint64) * GOLDEN_GAMMA)

        sizes = self.ends - self.starts
        hashes = hash_blocks(self.starts, sizes)
        long_word_idx = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + offsets, sizes[word_idx] - offsets
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, sizes_to_bounds(n_tail_blocks)[:-1]
        )
        return hashes

    def passages(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Extract the text spans from word indices ``first`` to ``last``, inclusive."""
        data = self.data.tobytes()
        spans = zip(self.starts[first].tolist(), self.ends[last].tolist())
        return pa.array([data[start:end] for start, end in spans], pa.string())
