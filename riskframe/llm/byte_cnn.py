"""A small NumPy convolutional neural network for classifying byte windows."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskframe.llm.batches import iter_block_slices

PAD_ID = 256
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)

# All filters share one weight matrix, with narrower kernels zero-padded to the maximum width.
_KERNEL_MASK = np.arange(MAX_KERNEL_WIDTH * EMBEDDING_DIM)[
    :, None
] < EMBEDDING_DIM * np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteCNN:
    """Classifier with byte embeddings, multi-width convolutions, max pooling, ReLU and a softmax output."""

    def __init__(self, n_classes: int, seed: int):
        rng = np.random.default_rng(seed)
        n_filters = _KERNEL_MASK.shape[1]
        self.embedding = rng.standard_normal((PAD_ID + 1, EMBEDDING_DIM), np.float32)
        self.filters = (
            0.15 * rng.standard_normal(_KERNEL_MASK.shape, np.float32) * _KERNEL_MASK
        )
        self.filter_bias = np.zeros(n_filters, np.float32)
        self.output = 0.05 * rng.standard_normal((n_filters, n_classes), np.float32)
        self.output_bias = np.zeros(n_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by position and then by window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_DIM
        ]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, _softmax(hidden @ self.output + self.output_bias)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window, computed in batches that fit in the CPU cache."""
        pooled = [
            self._convolve(windows[block])[1].max(axis=0)
            for block in iter_block_slices(len(windows), 16)
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``parameters``."""
        patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))[:, None]
        pooled = feature_maps.max(axis=0)
        max_positions = (feature_maps == pooled).argmax(axis=0)
        hidden, grad_logits = self._classify(pooled)
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_filters = (
            np.einsum("wft,wf->tf", patches[max_positions, rows], grad_pooled)
            * _KERNEL_MASK
        )
        byte_ids = windows[
            rows[..., None], max_positions[..., None] + np.arange(MAX_KERNEL_WIDTH)
        ].ravel()
        grad_inputs = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        grad_embedding = np.column_stack(
            [np.bincount(byte_ids, column, PAD_ID + 1) for column in grad_inputs.T]
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
        batch_size: int = 64,
    ) -> None:
        """Train with Adam. About half of the windows are truncated so the model also learns short texts."""
        rng = np.random.default_rng(seed)
        window_length = windows.shape[1]
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=batch_size)
            keep_mask = np.arange(window_length) < rng.integers(
                2 * MAX_KERNEL_WIDTH, 2 * window_length, (batch_size, 1)
            )
            grads = self.gradients(
                np.where(keep_mask, windows[batch_indices], PAD_ID),
                labels[batch_indices],
            )
            learning_rate = (
                0.02
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for param, grad, (first_moment, second_moment) in zip(
                self.parameters, grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
