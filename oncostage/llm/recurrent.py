"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays have time as their first axis and the batch as their last. Both directions are computed in the same
matrix products, stacked along an axis of size two.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for `input_size` features per step and `hidden_size` units per direction."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "key": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over a batch of windows, producing one logit per window.

    `features` has shape (steps, features, windows), and attention skips the steps where `mask` is false.
    The gate activations that `gradients` needs are cached only when `training` is true.
    """

    def __init__(
        self,
        weights: Weights,
        features: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ) -> None:
        self._weights, self._gates = weights, []
        self._inputs = np.stack([features, features[::-1]], axis=1)
        hidden_size = weights["recurrent"].shape[-1]
        self._states = np.zeros(
            (len(features) + 1, 2, hidden_size, mask.shape[1]), features.dtype
        )
        for step, inputs in enumerate(self._inputs):
            input_proj = weights["input"] @ inputs + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ self._states[step]
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            self._states[step + 1] = candidate + update * (
                self._states[step] - candidate
            )
            if training:
                self._gates.append(
                    (reset, update, candidate, hidden_proj[:, -hidden_size:])
                )

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self._keys = np.tanh(weights["key"] @ self._both)
        scores = np.where(mask, weights["query"] @ self._keys, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("tb,thb->hb", self._attention, self._both)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `d_logits` and return the loss gradients with respect to the weights and features."""
        weights = self._weights
        attention = self._attention
        d_pooled = np.outer(weights["output"], d_logits)
        d_attention = np.einsum("thb,hb->tb", self._both, d_pooled)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - self._keys**2)
        d_forward, d_backward = np.split(
            attention[:, None] * d_pooled + weights["key"].T @ d_keys, 2, axis=1
        )
        d_input_proj, d_hidden_proj = self._through_time(
            np.stack([d_forward, d_backward[::-1]], axis=1)
        )

        d_weights = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "key": (d_keys @ self._both.mT).sum(axis=0),
            "query": np.einsum("tkb,tb->k", self._keys, d_scores),
            "output": self._pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_input_proj
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _through_time(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_input_proj, d_hidden_proj, d_state = [], [], 0
        for step in reversed(range(len(d_states))):
            reset, update, candidate, hidden_proj = self._gates[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_state = (
                d_state * update + self._weights["recurrent"].mT @ d_hidden_proj[-1]
            )
        return np.stack(d_input_proj[::-1]), np.stack(d_hidden_proj[::-1])


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
