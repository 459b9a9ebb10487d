"""A small neural network that predicts the class of a masked token from its left and right context."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Input ID that pads both ends of a text. It is never a prediction target.
PADDING_ID = 0
RUN_LENGTH = 32
RUNS_PER_BATCH = 48

Batch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions, with `radius` context tokens per side. Defaults are cheap enough to train on every token."""

    radius: int = 2
    n_inputs: int = 2048
    n_classes: int = 64
    embedding_size: int = 8
    hidden_size: int = 24

    @property
    def layers(self) -> list[tuple[int, int]]:
        return [
            (self.n_inputs, self.embedding_size),
            (self.hidden_size, 2 * self.radius * self.embedding_size),
            (self.hidden_size, 1),
            (self.n_classes, self.hidden_size),
            (self.n_classes, 1),
        ]


class TokenStream:
    """Concatenated tokens of many texts, separated by enough `PADDING_ID` that no context window spans two texts."""

    def __init__(
        self, inputs: np.ndarray, classes: np.ndarray, offsets: np.ndarray, radius: int
    ):
        n_texts = len(offsets) - 1
        self.places = np.arange(len(inputs)) + radius * np.repeat(
            np.arange(n_texts), np.diff(offsets)
        )
        length = ((len(inputs) + radius * n_texts) // RUN_LENGTH + 1) * RUN_LENGTH
        padded_inputs = np.full(length + 2 * radius, PADDING_ID)
        targets = np.zeros(length, np.intp)
        padded_inputs[self.places + radius], targets[self.places] = inputs, classes
        self._runs = sliding_window_view(padded_inputs, RUN_LENGTH + 2 * radius)[
            ::RUN_LENGTH
        ]
        self._targets = targets.reshape(-1, RUN_LENGTH)

    def batches(self, rng: np.random.Generator | None = None) -> Iterator[Batch]:
        """Yield one epoch of input sequences (with surrounding context) and targets, shuffled if `rng` is given."""
        order = rng.permutation(len(self._runs)) if rng else np.arange(len(self._runs))
        for start in range(0, len(order), RUNS_PER_BATCH):
            batch_indices = order[start : start + RUNS_PER_BATCH]
            yield self._runs[batch_indices], self._targets[batch_indices].ravel()


class WindowNetwork:
    """Feed-forward classifier with concatenated context embeddings, one ReLU hidden layer and a softmax output."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape = shape
        self.weights = weights.astype(np.float32)
        ends = np.cumsum([math.prod(layer) for layer in shape.layers])
        views = (
            part.reshape(layer)
            for part, layer in zip(np.split(self.weights, ends[:-1]), shape.layers)
        )
        self._embeddings, self._mixing, self._offsets, self._output, self._priors = (
            views
        )
        # One slice of the input sequence per context position, excluding the masked token itself.
        shifts = (
            shift for shift in range(2 * shape.radius + 1) if shift != shape.radius
        )
        self._neighbours = [slice(shift, shift + RUN_LENGTH) for shift in shifts]

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialize a network that predicts the class priors regardless of context."""
        network = cls(shape, np.zeros(sum(map(math.prod, shape.layers))))
        rng = np.random.default_rng(seed)
        network._embeddings[:] = rng.normal(0, 0.3, network._embeddings.shape)
        network._mixing[:] = rng.normal(
            0, math.sqrt(2 / network._mixing.shape[1]), network._mixing.shape
        )
        network._priors[:, 0] = np.log(class_counts / class_counts.sum())
        return network

    def log_probabilities(self, stream: TokenStream) -> np.ndarray:
        """Return the log-probability of each token's class given its context."""
        log_probs = []
        for sequences, targets in stream.batches():
            logits = self._forward(sequences)[2]
            target_logits = logits[targets, np.arange(len(targets))]
            log_probs.append(
                target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
            )
        return np.concatenate(log_probs)[stream.places]

    def train(self, batches: Iterable[Batch], lr: float) -> None:
        """Run one Adam update per batch with learning rate `lr`."""
        mean = np.zeros_like(self.weights)
        mean_sq = np.zeros_like(self.weights)
        for step, batch in enumerate(batches, 1):
            # The epsilon keeps the moment estimates of unused inputs out of the slow subnormal range.
            gradient = self.gradient(*batch) + 1e-15
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient * gradient - mean_sq)
            self.weights -= (
                lr
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
                * mean
                / (np.sqrt(mean_sq) + 1e-6)
            )

    def gradient(self, sequences: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of a batch's summed negative log-likelihood, divided by the full batch size."""
        radius = self.shape.radius
        dim = self.shape.embedding_size
        context, hidden, logits = self._forward(sequences)
        loss_weights = (
            sequences[:, radius:-radius].ravel() != PADDING_ID
        ) / np.float32(RUN_LENGTH * RUNS_PER_BATCH)
        logit_grads = np.exp(logits, out=logits)
        logit_grads *= loss_weights / logit_grads.sum(axis=0)
        logit_grads[targets, np.arange(len(targets))] -= loss_weights
        hidden_grads = self._output.T @ logit_grads
        hidden_grads *= hidden > 0

        input_grads = np.zeros((*sequences.shape, dim), np.float32)
        for position, context_slice in enumerate(self._neighbours):
            hidden_weights = self._mixing[:, position * dim : (position + 1) * dim]
            input_grads[:, context_slice] += (hidden_grads.T @ hidden_weights).reshape(
                len(sequences), RUN_LENGTH, dim
            )
        flat_indices = sequences[:, :, None] * dim + np.arange(dim)

        layer_grads = [
            np.bincount(
                flat_indices.ravel(), input_grads.ravel(), self._embeddings.size
            ),
            hidden_grads @ context,
            hidden_grads.sum(axis=1),
            logit_grads @ hidden.T,
            logit_grads.sum(axis=1),
        ]
        return np.concatenate([grad.ravel() for grad in layer_grads], dtype=np.float32)

    def _forward(
        self, sequences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return context embeddings (one row per token), and hidden activations and logits (one column per token)."""
        context_ids = np.stack(
            [sequences[:, context_slice] for context_slice in self._neighbours], axis=2
        )
        context = self._embeddings.take(context_ids, axis=0).reshape(
            len(sequences) * RUN_LENGTH, -1
        )
        hidden = np.maximum(self._mixing @ context.T + self._offsets, 0)
        logits = self._output @ hidden
        logits += self._priors
        logits -= logits.max(axis=0)
        return context, hidden, logits
