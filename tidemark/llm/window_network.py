"""A small neural network that predicts the target at each position from its context window."""

from dataclasses import dataclass
from math import prod

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: embeddings, one tanh layer over the context window, and a softmax.

    Parameters are stored in one flat vector, which makes them easy to update, send and average. An
    input sequence has ``radius`` extra context tokens on each side of the positions to predict.
    The centre token of each window is masked, so it never affects its own prediction.
    """

    inputs: int
    outputs: int
    radius: int = 2
    embedding: int = 16
    hidden: int = 32

    def initial(self, priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict ``priors`` regardless of the context."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(sum(map(prod, self._shapes())), np.float32)
        embeddings, w_hidden, _, _, b_output = self._layers(parameters)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        w_hidden[:] = rng.normal(
            0, (2 * self.radius * self.embedding) ** -0.5, w_hidden.shape
        )
        b_output[:, 0] = np.log(priors)
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the target at each position."""
        _, _, logits = self._forward(parameters, inputs)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(
        self, parameters: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, ignoring targets of -1."""
        embedded, hidden, d_logits = self._forward(parameters, inputs)
        target_mask = targets >= 0
        np.exp(d_logits, out=d_logits)
        d_logits *= target_mask / d_logits.sum(axis=0)
        d_logits[targets, np.arange(len(targets))] -= target_mask

        _, w_hidden, _, w_output, _ = self._layers(parameters)
        gradient = np.zeros_like(parameters)
        d_embeddings, d_w_hidden, d_b_hidden, d_w_output, d_b_output = self._layers(
            gradient
        )
        d_w_output[:], d_b_output[:, 0] = d_logits @ hidden.T, d_logits.sum(axis=1)
        d_hidden = (w_output.T @ d_logits) * (1 - hidden * hidden)
        d_b_hidden[:, 0] = d_hidden.sum(axis=1)
        d_embedded = np.zeros_like(embedded)
        for i, context_slice in enumerate(self._neighbours(len(targets))):
            d_w_hidden[i] = d_hidden @ embedded[context_slice]
            d_embedded[context_slice] += d_hidden.T @ w_hidden[i]
        flat_indices = inputs[:, None] * self.embedding + np.arange(self.embedding)
        np.add.at(d_embeddings.ravel(), flat_indices.ravel(), d_embedded.ravel())
        return gradient

    def _forward(
        self, parameters: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return embeddings, activations and logits. The last two have one column per position."""
        embeddings, w_hidden, b_hidden, w_output, b_output = self._layers(parameters)
        embedded = embeddings.take(inputs, axis=0)
        num_positions = len(inputs) - 2 * self.radius
        hidden = np.repeat(b_hidden, num_positions, axis=1)
        for i, context_slice in enumerate(self._neighbours(num_positions)):
            hidden += w_hidden[i] @ embedded[context_slice].T
        logits = w_output @ np.tanh(hidden, out=hidden)
        logits += b_output
        logits -= logits.max(axis=0)
        return embedded, hidden, logits

    def _neighbours(self, num_positions: int) -> list[slice]:
        offsets = (
            offset for offset in range(2 * self.radius + 1) if offset != self.radius
        )
        return [slice(offset, offset + num_positions) for offset in offsets]

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.inputs, self.embedding),
            (2 * self.radius, self.hidden, self.embedding),
            (self.hidden, 1),
            (self.outputs, self.hidden),
            (self.outputs, 1),
        ]

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        layers, start = [], 0
        for shape in self._shapes():
            layers.append(
                parameters[start : (start := start + prod(shape))].reshape(shape)
            )
        return layers
