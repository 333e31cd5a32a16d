"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (step, feature, window), so each gate of a time step is contiguous in memory.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (1, -1)


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. The first axis of the recurrent weights is the direction."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "state": rng.normal(0, n_hidden**-0.5 / 2, (2, 3 * n_hidden, n_hidden)),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": np.zeros(2 * n_hidden),
        "output": np.zeros(2 * n_hidden),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    _, pooled = _attend(weights, _compute_hidden_states(weights, inputs))
    return weights["output"] @ pooled + weights["bias"]


def gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients of the mean logistic loss with respect to the weights and inputs."""
    caches = [], []
    states = _compute_hidden_states(weights, inputs, caches)
    attention, pooled = _attend(weights, states)
    d_logits = (sigmoid(weights["output"] @ pooled + weights["bias"]) - labels) / len(
        labels
    )
    d_scores = attention * (weights["output"] @ (states - pooled)) * d_logits
    d_states = weights["output"][:, None] * (attention * d_logits)[:, None]
    d_states += weights["attention"][:, None] * d_scores[:, None]

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["output"], grads["bias"] = pooled @ d_logits, d_logits.sum(keepdims=True)
    grads["attention"] = np.einsum("thw,tw->h", states, d_scores)
    d_inputs = np.zeros_like(inputs)
    for dir_index, d_dir_states in enumerate(np.split(d_states, 2, axis=1)):
        d_state = 0
        for t in range(len(inputs))[:: -_DIRECTIONS[dir_index]]:
            step = caches[dir_index].pop()
            d_state = d_state + d_dir_states[t]
            d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.before - step.candidate)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate])
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * step.reset]
            )
            grads["input"][dir_index] += d_input_proj @ inputs[t].T
            grads["state"][dir_index] += d_hidden_proj @ step.before.T
            grads["gate_bias"][dir_index] += d_input_proj.sum(axis=1, keepdims=True)
            d_inputs[t] += weights["input"][dir_index].T @ d_input_proj
            d_state = (
                d_state * step.update + weights["state"][dir_index].T @ d_hidden_proj
            )
    return grads, d_inputs


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, caches: tuple[list, list] | None = None
):
    """Return both directions' states at every step, saving activations in ``caches`` for backprop."""
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["state"].shape[-1]
    states = np.empty((n_steps, 2, n_hidden, n_windows), inputs.dtype)
    for dir_index, direction in enumerate(_DIRECTIONS):
        state = np.zeros((n_hidden, n_windows), inputs.dtype)
        for t in range(n_steps)[::direction]:
            input_proj = (
                weights["input"][dir_index] @ inputs[t]
                + weights["gate_bias"][dir_index]
            )
            hidden_proj = weights["state"][dir_index] @ state
            update, reset = sigmoid(
                input_proj[:-n_hidden] + hidden_proj[:-n_hidden]
            ).reshape(2, n_hidden, -1)
            candidate = np.tanh(
                input_proj[-n_hidden:] + reset * hidden_proj[-n_hidden:]
            )
            if caches:
                caches[dir_index].append(
                    _Step(state, update, reset, hidden_proj[-n_hidden:], candidate)
                )
            states[t, dir_index] = state = candidate + update * (state - candidate)
    return states.reshape(n_steps, 2 * n_hidden, n_windows)


def _attend(weights: Weights, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scores = weights["attention"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, np.einsum("tw,thw->hw", attention, states)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._n_steps = 0
        self._means = dict.fromkeys(weights, 0)
        self._squares = dict.fromkeys(weights, 0)

    def step(self, grads: Weights) -> None:
        """Apply one update step using the given gradients."""
        self._n_steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for name, gradient in grads.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.999 * self._squares[name] + 0.001 * gradient**2
            self._weights[name] -= (
                step_size * self._means[name] / (self._squares[name] ** 0.5 + 1e-8)
            )
