"""Byte-level CNN text classifier with embeddings, multi-width filters, max pooling and softmax (Kim, 2014)."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in UTF-8. Its embedding is fixed at zero so that padding does not activate any filter.
PADDING = 0xFF
ADAM_DECAYS = (0.9, 0.999)
WEIGHT_DECAY = 1e-4


class ByteNetwork:
    """Model weights with forward and backward passes over batches of equal-length windows.

    Filters of all widths are zero-padded to the maximum width and stored in one matrix, so a single matrix
    multiplication applies them all. Unused taps are masked to stay at zero.
    """

    def __init__(
        self,
        n_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        dimensions: int,
        rng: np.random.Generator,
    ) -> None:
        def init_weights(n_rows: int, n_cols: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (n_rows, n_cols)).astype(np.float32)

        self.reach = max(widths)
        self.taps = np.arange(self.reach).repeat(dimensions)[:, None] < np.repeat(
            widths, filters_per_width
        )
        n_inputs, n_filters = self.taps.shape
        self.embeddings = init_weights(256, dimensions, 0.1)
        self.embeddings[PADDING] = 0
        self.filters = init_weights(n_inputs, n_filters, n_inputs**-0.5) * self.taps
        self.filter_bias = np.zeros(n_filters, np.float32)
        self.output = init_weights(n_filters, n_classes, n_filters**-0.5)
        self.output_bias = np.zeros(n_classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as ``gradients``."""
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of a byte matrix."""
        _, _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to each filter's argmax."""
        ngrams, inputs, feature_maps = self._convolve(windows)
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (features > 0)

        max_indices = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        grad_filters = (
            np.einsum("wfi,wf->if", inputs[max_indices], grad_pooled) * self.taps
        )
        grad_embeddings = np.zeros_like(self.embeddings)
        grad_inputs = grad_pooled[:, :, None] * self.filters.T
        np.add.at(
            grad_embeddings,
            ngrams[max_indices].ravel(),
            grad_inputs.reshape(-1, grad_embeddings.shape[1]),
        )
        grad_embeddings[PADDING] = 0
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def train(
        self, batches: Sequence[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> None:
        """Run one Adam step per ``(windows, labels)`` batch, decaying the learning rate linearly towards zero."""
        beta1, beta2 = ADAM_DECAYS
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            step_size = (
                learning_rate
                * (1 - (step - 1) / len(batches))
                * (1 - beta2**step) ** 0.5
                / (1 - beta1**step)
            )
            for weights, gradient, m, v in zip(
                self.weights, self.gradients(*batch), first_moments, second_moments
            ):
                gradient += WEIGHT_DECAY * weights
                m += (1 - beta1) * (gradient - m)
                v += (1 - beta2) * (gradient**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and feature maps, laid out by (position, window) for fast pooling."""
        padded = np.full(
            (windows.shape[1] + self.reach - 1, len(windows)), PADDING, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        ngrams = sliding_window_view(padded, self.reach, axis=0)
        inputs = self.embeddings.take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
        feature_maps = inputs.reshape(-1, inputs.shape[2]) @ self.filters
        return ngrams, inputs, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def pad_windows(windows: Sequence[bytes], length: int) -> np.ndarray:
    """Right-pad byte strings of at most ``length`` bytes and stack them as matrix rows."""
    buffer = b"".join(window.ljust(length, bytes([PADDING])) for window in windows)
    return np.frombuffer(buffer, np.uint8).reshape(-1, length)
