"""Normalize text to lowercase, single-spaced words so that searches ignore formatting."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickpane.llm.support.arrays import sizes_to_bounds
from tickpane.llm.support.words import to_utf8_buffers, append_trailing_space

SPACE = ord(" ")


@dataclass(frozen=True)
class NormalizedTextBatch:
    """A batch of concatenated normalized texts, with one space after every word.

    ``codes`` holds the code points of ``string``, and ``bounds`` holds the text offsets into both.
    """

    string: str
    codes: np.ndarray
    bounds: np.ndarray
    _sources: np.ndarray
    _source_bounds: np.ndarray

    def begins_word(self) -> np.ndarray:
        """Return a boolean mask of word start positions."""
        return np.roll(self.codes == SPACE, 1)

    def text_at(self, positions: np.ndarray | int) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def texts(self) -> list[str]:
        """Return each normalized text without its trailing space."""
        return [
            self.string[start:end][:-1]
            for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span to zero-based, end-exclusive character offsets in its original text."""
        base_offset = self._source_bounds[self.text_at(start)]
        return int(self._sources[start] - base_offset), int(
            self._sources[end - 1] + 1 - base_offset
        )


@dataclass(frozen=True)
class Reduction:
    """A text normalizer defined by a lowercasing function and a word-character lookup table.

    The last entry of ``in_word`` also applies to all higher code points.
    """

    lower: Callable[[pa.Array], pa.Array]
    in_word: np.ndarray

    @classmethod
    def ascii(cls) -> "Reduction":
        """Lowercase A to Z and split on non-alphanumeric ASCII characters."""
        return cls(
            pc.ascii_lower,
            np.array([chr(code).isalnum() for code in range(128)] + [True]),
        )

    @classmethod
    def unicode(cls) -> "Reduction":
        """Lowercase all scripts and keep letters, marks, numbers and supplementary planes."""
        is_word_char = [
            unicodedata.category(chr(code))[0] in "LMN" for code in range(2**16)
        ]
        return cls(pc.utf8_lower, np.array([*is_word_char, True]))

    def __call__(self, texts: pa.Array) -> NormalizedTextBatch:
        lowered = append_trailing_space(self.lower(texts))
        codes = np.frombuffer(
            str(to_utf8_buffers(lowered)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        in_word = self.in_word.take(codes, mode="clip")
        source_offsets = np.flatnonzero(in_word | np.roll(in_word, 1))
        codes = ((codes - SPACE) * in_word + SPACE).take(source_offsets)
        source_bounds = sizes_to_bounds(pc.utf8_length(lowered).to_numpy())
        bounds = np.searchsorted(source_offsets, source_bounds)
        return NormalizedTextBatch(
            str(codes, "utf-32-le"), codes, bounds, source_offsets, source_bounds
        )
