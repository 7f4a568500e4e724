"""Pretrained tokenizers. Vocabulary files are loaded once and serialized to executors with tasks."""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tickpane.llm.support.arrays import sizes_to_bounds, concat_ranges
from tickpane.llm.support.words import Words

# Standard byte-level BPE pre-tokenization pattern. Matching long whitespace runs in blocks gives
# the same splits and limits the backtracking depth of the second-to-last alternative.
_BYTE_BPE_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)
_TRAILING_PUNCTUATION = ".,!?;:"
_SEPARATOR = "\x00"
_PROBE_TEXT = "One  WORD,\n\tanother word?! It's 10.5"
_PROBE_UNITS = ["one", "word", ",", "another", "word", "?!", "It's", "10.5"]
_UNITS_PER_CALL = 256
_MAX_CACHED_UNITS = 2**20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BytePairTokenizer:
    """Lossless byte-level BPE loaded from a tiktoken ranks file. Never emits special tokens."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-pairs",
            pat_str=_BYTE_BPE_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def byte_lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        lengths[list(self.ranks.values())] = [len(token) for token in self.ranks]
        return lengths

    def encode(self, text: str) -> np.ndarray:
        """Encode text into token ids."""
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids into text."""
        return self._encoding.decode(ids.tolist())


class BatchEncoder:
    """Encodes batches of texts with a ``tokenizers`` file, without adding special tokens.

    A tokenizer that ignores case and whitespace encodes a word the same way in any context.
    In that case each distinct word is encoded once and cached, which is many times faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._each([_SEPARATOR])[0]
        self._by_word = len(self._separator) == 1 and np.array_equal(
            self._each([_PROBE_TEXT])[0], self._each(_PROBE_UNITS)[0]
        )
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_word:
            ids, sizes = self._each(texts.fill_null("").to_pylist())
            return ids, sizes_to_bounds(sizes)
        words = Words.of(texts)
        dict_encoded = words.strings().dictionary_encode()
        unit_ids, unit_bounds = self._recall(_split_into_units(dict_encoded.dictionary))
        ids, word_bounds = _gather(
            unit_ids, unit_bounds[::2], dict_encoded.indices.to_numpy()
        )
        return ids, word_bounds[words.bounds]

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _recall(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > _MAX_CACHED_UNITS:
            self._forget()
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, units]).dictionary_encode()
        self._known = dict_encoded.dictionary
        new_batches = [
            self._together(self._known[start : start + _UNITS_PER_CALL].to_pylist())
            for start in range(n_cached, len(self._known), _UNITS_PER_CALL)
        ]
        self._ids, self._sizes = map(
            np.concatenate, zip((self._ids, self._sizes), *new_batches)
        )
        return _gather(
            self._ids,
            sizes_to_bounds(self._sizes),
            dict_encoded.indices.to_numpy()[n_cached:],
        )

    def _together(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_each``, but join the units into one text to amortize per-call overhead."""
        ids, _ = self._each([f" {_SEPARATOR} ".join([*units, ""])])
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(units):
            return self._each(units)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts individually and return the concatenated ids and per-text token counts."""
        encode = self._tokenizer.encode_batch_fast
        # A batch size of 1 stops the library from spawning threads that compete with Spark tasks.
        ids = [
            np.uint32(encode([text], add_special_tokens=False)[0].ids) for text in texts
        ]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


def _split_into_units(words: pa.Array) -> pa.Array:
    """Split each word into (lowercased stem, trailing punctuation), or else (word, "")."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_regular = pc.match_substring_regex(stems, r"^[A-Za-zÀ-ÖØ-öø-ÿ]+$")
    stem_sizes = pc.binary_length(pc.if_else(is_regular, stems, words)).to_numpy()
    _, offsets, data = pc.if_else(is_regular, pc.ascii_lower(words), words).buffers()
    unit_offsets = np.repeat(np.frombuffer(offsets, np.int64, len(words) + 1), 2)[:-1]
    unit_offsets[1::2] += stem_sizes
    return pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(unit_offsets), data
    )


def _gather(
    ids: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected segments of a ragged array, concatenated, and their offsets."""
    sizes = np.diff(bounds)[indices]
    return ids[concat_ranges(bounds[indices], sizes)], sizes_to_bounds(sizes)
