"""Tests for the array kernels against plain Python implementations on random input."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import edit_distance, substring_distance
from tests.llm.corpora import random_text, words
from tickpane.llm.kernels.byte_cnn import PAD, WINDOW_BYTES, ByteCnn, split_into_windows
from tickpane.llm.kernels.cgk import Walk
from tickpane.llm.kernels.edit_distance import find_best_match
from tickpane.llm.kernels.fm_index import UNKNOWN, FmIndex
from tickpane.llm.kernels.sparse_product import iter_overlap_strips
from tickpane.llm.kernels.wavelet_tree import WaveletTree
from tickpane.llm.support.arrays import sizes_to_bounds
from tickpane.llm.support.words import Words

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(
    st.lists(
        st.none() | st.text(" \t\n\x00abé🙂") | st.text("a", max_size=30), min_size=1
    )
)
def test_words_are_tokenized_and_hashed_by_content(texts):
    actual = Words.of(pa.array(texts, pa.string()))
    expected = [words(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert actual.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert actual.strings().to_pylist() == all_words
    hashes = actual.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@no_deadline
@given(
    st.text("abc", min_size=1, max_size=70),
    st.text("abc", max_size=90),
    st.integers(0, 20),
)
def test_best_match_has_minimum_edit_distance(pattern, text, max_edits):
    min_distance = substring_distance(pattern, text)
    match = find_best_match(pattern, text, max_edits)
    assert (match is None) == (min_distance > max_edits)
    if match:
        edits, start, end = match
        assert edits == min_distance == edit_distance(pattern, text[start:end])


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    text = np.frombuffer(random_text(60, seed=0).encode(), np.uint8)
    symbols = np.concatenate([text, np.delete(text, 5), text[::-1]])
    starts = np.array([0, len(text), 2 * len(text)])
    rng = np.random.default_rng(0)
    embeddings = [Walk.random(200, rng).embed(symbols, starts)[0] for _ in range(50)]
    _, shifted_distance, unrelated_distance = np.median(
        [(emb != emb[:, :1]).sum(0) for emb in embeddings], 0
    )
    assert shifted_distance < 20 < 170 < unrelated_distance


@no_deadline
@given(st.lists(st.integers(0, 12), min_size=1, max_size=200))
def test_wavelet_tree_rank_matches_prefix_counts(values):
    sequence = np.unique(values, return_inverse=True)[1]
    symbols = np.arange(sequence.max() + 1)
    positions = np.arange(len(sequence) + 1)[:, None].repeat(len(symbols), axis=1)
    expected = [
        np.bincount(sequence[:end], minlength=len(symbols)) for end in positions[:, 0]
    ]
    assert np.array_equal(WaveletTree(sequence).rank(symbols, positions), expected)


def test_wavelet_tree_size_is_close_to_entropy():
    values = np.random.default_rng(0).zipf(1.3, 50_000)
    _, sequence, counts = np.unique(values, return_inverse=True, return_counts=True)
    entropy = -(counts * np.log2(counts / len(values))).sum()
    assert WaveletTree(sequence).size_in_bits < entropy + len(values)
    assert entropy + len(values) < 0.7 * len(values) * np.log2(len(counts))


@no_deadline
@given(
    st.lists(st.text("abc", max_size=40), min_size=1),
    st.lists(st.text("abcd", max_size=40)),
)
def test_matching_statistics_return_longest_matches(texts, queries):
    codes = {char: code for code, char in enumerate(sorted(set("".join(texts))))}

    def to_ragged_array(strings):
        symbols = np.array(
            [codes.get(char, UNKNOWN) for char in "".join(strings)], np.int32
        )
        return symbols, sizes_to_bounds(
            np.array([len(string) for string in strings], np.int64)
        )

    index = FmIndex(*to_ragged_array(texts))
    suffixes = [query[start:] for query in queries for start in range(len(query))]
    for suffix, length, row in zip(
        suffixes, *index.matching_statistics(*to_ragged_array(queries))
    ):
        assert suffix[:length] in texts[index.sequence_of[row]]
        assert length == len(suffix) or not any(
            suffix[: length + 1] in text for text in texts
        )


@pytest.mark.parametrize("rows", [3, 700])
def test_sparse_product_matches_dense_product(rows):
    rng = np.random.default_rng(0)
    left, right = rng.random((2, rows, 3000)) < rng.choice([0.002, 0.3], 3000)
    factors = (
        pa.array([np.flatnonzero(row) for row in matrix])
        for matrix in (left, right[1:])
    )
    product = np.vstack([overlaps for _, overlaps in iter_overlap_strips(*factors)])
    assert np.array_equal(product, np.float32(left) @ np.float32(right[1:]).T)


def test_windows_cover_every_byte_once():
    texts = ["", "é", None, random_text(100, seed=0), "x" * WINDOW_BYTES]
    windows, text_indices = split_into_windows(pa.array(texts))
    for i, text in enumerate(texts):
        text_windows = windows[text_indices == i, :WINDOW_BYTES]
        assert (
            bytes(text_windows[text_windows != PAD].tolist()) == (text or "").encode()
        )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(*map(np.float64, ByteCnn.untrained(3, rng).weights))
    windows, _ = split_into_windows(pa.array([random_text(60, seed=0)]))
    labels = np.arange(len(windows)) % 3

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[np.arange(len(windows)), labels]
        ).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        weight += step
        loss_plus = compute_loss()
        weight -= 2 * step
        assert (loss_plus - compute_loss()) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )
        weight += step
