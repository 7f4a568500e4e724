"""A convolutional classifier of byte windows: embedding, filters, max pooling and softmax."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickpane.llm.support.arrays import segment_ids, concat_ranges
from tickpane.llm.support.words import to_utf8_buffers

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

PAD = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are padded to the maximum width; this mask selects each filter's active weights.
_FILTER_MASK = np.float32(
    np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
)
_WINDOWS_PER_PRODUCT = 16


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return windows covering every byte of the texts, and the text index of each window.

    Windows overlap enough to apply the filters at their last bytes, and are padded with ``PAD``
    past the end of the text.
    """
    data, bounds = to_utf8_buffers(texts)
    window_counts = -(-np.diff(bounds) // WINDOW_BYTES)
    text_ids = segment_ids(window_counts)
    starts = bounds[text_ids] + WINDOW_BYTES * concat_ranges(0, window_counts)
    span = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    windows = sliding_window_view(np.pad(data, (0, span)), span)[starts].astype(
        np.uint16
    )
    windows[np.arange(span) >= (bounds[text_ids + 1] - starts)[:, None]] = PAD
    return windows, text_ids


@dataclass(frozen=True)
class ByteCnn:
    """A byte-level CNN classifier and its weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> "ByteCnn":
        """Initialize random weights, scaled to keep the variance of every layer near 1."""
        fan_in, num_filters = _FILTER_MASK.shape
        return cls(
            rng.standard_normal((PAD + 1, EMBEDDING_SIZE), np.float32),
            rng.standard_normal((fan_in, num_filters), np.float32)
            * _FILTER_MASK
            / np.sqrt(_FILTER_MASK.sum(0)),
            np.zeros(num_filters, np.float32),
            rng.standard_normal((num_filters, num_classes), np.float32) / num_filters,
            np.zeros(num_classes, np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable arrays, in the same order as :meth:`gradients`."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_PRODUCT):
            batch = slice(start, start + _WINDOWS_PER_PRODUCT)
            pooled[batch] = self._convolve(windows[batch])[2].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each of :attr:`weights`."""
        ngrams, patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))
        pool_indices = feature_maps.argmax(axis=0), rows[:, None]
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = [
            np.bincount(ngrams[pool_indices].ravel(), column, PAD + 1)
            for column in grad_patches.T
        ]
        return [
            np.stack(grad_embedding, axis=1),
            np.einsum("wft,wf->tf", patches[pool_indices], grad_pooled) * _FILTER_MASK,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and feature maps, by position and window."""
        ngrams = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        shape = (WINDOW_BYTES, len(windows), -1)
        return ngrams, patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteCnn:
    """Train a network with Adam, truncating about half of the windows to simulate short texts."""
    rng = np.random.default_rng(seed)
    network = ByteCnn.untrained(labels.max() + 1, rng)
    first_moments = [np.zeros_like(weight) for weight in network.weights]
    second_moments = [np.zeros_like(weight) for weight in network.weights]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        lengths = rng.integers(
            _MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, size=(batch_size, 1)
        )
        batch = np.where(
            np.arange(windows.shape[1]) < lengths, windows[batch_indices], PAD
        )
        gradients = network.gradients(batch, labels[batch_indices])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            network.weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
