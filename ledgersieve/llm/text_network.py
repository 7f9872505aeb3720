"""A convolutional text classifier in NumPy (Kim, 2014): hashed embeddings, filters of several widths, max pooling."""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# An odd multiplier for polynomial and multiplicative hashing modulo 2^64.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters.

    A word's embedding is the sum of hashed table rows: one for the full word and one per prefix length in ``stems``.
    """

    table_bits: int = 20
    stems: tuple[int, ...] = (4, 6)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    epochs: int = 2
    least_steps: int = 150
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 42


class TextNetwork:
    """Binary classifier for whole texts. Embedding row 0 is reserved for the zero padding after each text."""

    def __init__(self, settings: NetworkSettings = NetworkSettings()):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        n_features = len(settings.widths) * settings.filters
        self.embeddings = np.zeros(
            (1 << settings.table_bits, settings.dimensions), np.float32
        )
        self.kernels = [
            rng.normal(0, 0.2, (width, settings.filters, settings.dimensions)).astype(
                np.float32
            )
            for width in settings.widths
        ]
        self.filter_bias = np.zeros(n_features, np.float32)
        self.weights = rng.normal(0, 0.2, n_features).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the positive-class probability for each text. All texts with no words get the same score."""
        return self.score_encoded(self.encode(texts))

    def score_encoded(self, encoded: Sequence[np.ndarray]) -> np.ndarray:
        return _sigmoid(self._forward(encoded)[0])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the embedding indices for each word of each text. A word is a lowercased alphanumeric run."""
        lowercased = [text.lower() for text in texts]
        code_points = np.frombuffer(
            f" {' '.join(lowercased)} ".encode("utf-32-le"), "<u4"
        )
        boundaries = np.flatnonzero(np.diff(self._in_word.take(code_points))) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        # Prefix sums of code_point * multiplier^position give any word's hash, once rescaled to a common position.
        powers = np.cumprod(np.full(len(code_points), _GOLDEN_RATIO_64, np.uint64))
        prefix_sums = np.cumsum(code_points * powers)
        scales = powers[len(code_points) - starts] * np.uint64(
            pow(_GOLDEN_RATIO_64, -len(code_points), 1 << 64)
        )
        start_sums, indices = prefix_sums[starts - 1], []
        for salt, length in enumerate((len(code_points), *self.settings.stems)):
            hashes = (
                prefix_sums[np.minimum(ends, starts + length) - 1] - start_sums
            ) * scales + np.uint64(salt)
            mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_GOLDEN_RATIO_64)
            indices.append(
                np.maximum(mixed >> np.uint64(64 - self.settings.table_bits), 1).astype(
                    np.int32
                )
            )
        text_ends = np.cumsum([len(text) + 1 for text in lowercased])
        return np.split(
            np.stack(indices, axis=1), np.searchsorted(starts, text_ends[:-1])
        )

    def fit(self, encoded: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Minimise log loss over mini-batches, using Adam for the dense parameters and SGD for the embeddings.

        If the labels contain only one class, training is skipped and every text scores at most 0.1.
        """
        if labels.all() or not labels.any():
            self.bias[0] = -math.log(len(labels) - labels.sum() + 9)
            return
        self._warm_start(encoded, labels)
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        n_batches = math.ceil(len(labels) / settings.batch_size)
        epochs = max(settings.epochs, math.ceil(settings.least_steps / n_batches))
        batches = [
            batch
            for _ in range(epochs)
            for batch in np.array_split(rng.permutation(len(labels)), n_batches)
        ]
        moments = [
            (np.zeros_like(param), np.zeros_like(param))
            for param in self.dense_parameters
        ]
        for step, batch in enumerate(batches, 1):
            lr_decay = 1 - (step - 1) / len(batches)
            _, dense_grads, indices, embedding_grads = self.gradients(
                [encoded[i] for i in batch], labels[batch]
            )
            np.subtract.at(
                self.embeddings,
                indices,
                lr_decay * settings.embedding_rate * embedding_grads,
            )
            for param, grad, (first_moment, second_moment) in zip(
                self.dense_parameters, dense_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3)
                )
                param -= lr_decay * settings.learning_rate * update

    @property
    def dense_parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.filter_bias, self.weights, self.bias]

    def to_bytes(self) -> bytes:
        """Serialise all parameters, omitting all-zero embedding rows."""
        indices = np.flatnonzero(self.embeddings.any(axis=1))
        buffer = io.BytesIO()
        np.savez(buffer, indices, self.embeddings[indices], *self.dense_parameters)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes, settings: NetworkSettings) -> TextNetwork:
        network, (indices, vectors, *dense_params) = (
            cls(settings),
            np.load(io.BytesIO(data)).values(),
        )
        network.embeddings[indices] = vectors
        *network.kernels, network.filter_bias, network.weights, network.bias = (
            dense_params
        )
        return network

    def gradients(
        self, encoded: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[float, list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the mean log loss, the dense parameter gradients, and the embedding indices and their gradients.

        For each text and filter, gradients flow only through the window selected by max pooling.
        """
        logits, features, indices, argmaxes = self._forward(encoded, with_winners=True)
        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        feature_grads = logit_grads[:, None] * self.weights * (features > 0)
        kernel_grads = []
        grad_indices = []
        embedding_grads = []
        for kernel, starts, pool_grads in zip(
            self.kernels, argmaxes, np.split(feature_grads, len(self.kernels), axis=1)
        ):
            window_indices = indices[
                starts[:, None, :] + np.arange(len(kernel))[:, None]
            ]
            kernel_grads.append(
                np.einsum("tf,twfsd->wfd", pool_grads, self.embeddings[window_indices])
            )
            word_grads = np.einsum("tf,wfd->twfd", pool_grads, kernel).reshape(
                -1, kernel.shape[2]
            )
            grad_indices.append(window_indices.ravel())
            embedding_grads.append(np.repeat(word_grads, indices.shape[1], axis=0))
        grad_indices = np.concatenate(grad_indices)
        embedding_grads = np.concatenate(embedding_grads)
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        dense_grads = [
            *kernel_grads,
            feature_grads.sum(axis=0),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        ]
        return (
            loss,
            dense_grads,
            grad_indices[grad_indices > 0],
            embedding_grads[grad_indices > 0].astype(np.float32),
        )

    def _forward(
        self, encoded: Sequence[np.ndarray], with_winners: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Run the forward pass on the concatenated texts. Windows may extend into padding, but not the next text."""
        max_width = max(self.settings.widths)
        padding = np.zeros((max_width, 1 + len(self.settings.stems)), np.int32)
        indices = np.concatenate(
            [*(part for words in encoded for part in (words, padding)), padding]
        )
        lengths = np.array([len(words) for words in encoded])
        starts = np.cumsum(lengths + max_width) - lengths - max_width
        bounds = np.stack([starts, starts + lengths + 1], axis=1)
        vectors = sum(self.embeddings.take(column, axis=0) for column in indices.T).T
        n_windows = len(indices) - max_width + 1
        pooled = []
        argmaxes = []
        for kernel in self.kernels:
            feature_maps = sum(
                tap @ vectors[:, shift : shift + n_windows]
                for shift, tap in enumerate(kernel)
            )
            pooled.append(
                np.maximum.reduceat(feature_maps, bounds.ravel(), axis=1)[:, ::2].T
            )
            if with_winners:
                argmaxes.append(
                    np.array(
                        [
                            start + feature_maps[:, start:end].argmax(axis=1)
                            for start, end in bounds
                        ]
                    )
                )
        features = np.maximum(
            np.concatenate(pooled, axis=1) + self.filter_bias, 0
        ).astype(np.float64)
        return features @ self.weights + self.bias, features, indices, argmaxes

    def _warm_start(self, encoded: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Initialise one embedding dimension to each row's probability of causing label 1, and one filter to detect it.

        Max pooling only updates the words it already selects, so random initialisation overfits small training sets.
        The probabilities come from a noisy-OR model fitted by expectation maximisation, which gives no weight to
        words that merely co-occur with predictive ones.
        """
        doc_freqs, positives = np.zeros((2, len(self.embeddings)), np.int32), []
        for words, label in zip(encoded, labels):
            doc_freqs[int(label), words] += 1
            positives += [np.unique(words)] if label else []
        indices = np.flatnonzero(doc_freqs[1])
        term_ids = (np.cumsum(doc_freqs[1] > 0) - 1)[np.concatenate(positives)]
        doc_ids = np.repeat(
            np.arange(len(positives)), [len(terms) for terms in positives]
        )
        total_doc_freqs = doc_freqs[:, indices].sum(axis=0)
        term_probs = np.full(len(indices), 1e-3)
        for _ in range(60):
            doc_probs = 1 - 0.99 * np.exp(
                np.bincount(doc_ids, np.log1p(-term_probs)[term_ids])
            )
            term_probs *= np.bincount(
                term_ids, 1 / doc_probs[doc_ids], len(indices)
            ) / (total_doc_freqs + 2)
        self.embeddings[indices, 0] = term_probs
        self.kernels[0][0, 0, 0], self.weights[0], self.bias[0] = 3, 4, -4

    @cached_property
    def _in_word(self) -> np.ndarray:
        return np.char.isalnum(np.arange(0x110000, dtype="<u4").view("<U1"))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
