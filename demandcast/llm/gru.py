"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have the shape (steps, features, windows), so every operation is vectorized over the batch of windows. Both
directions are computed together, stacked along the first axis of the recurrent weights.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights for ``hidden_size`` units per direction. Gates are stacked as reset, update, candidate."""
    return {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }


@dataclass
class ForwardCache:
    """Activations saved during the forward pass for use in :func:`backward`."""

    steps: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    pooling: tuple[np.ndarray, ...] = ()


def forward(
    weights: Weights, inputs: np.ndarray, cache: ForwardCache | None = None
) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    seq_len, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    for step in range(seq_len):
        step_input = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_input + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        if cache:
            cache.steps.append(
                (
                    step_input,
                    state,
                    reset,
                    update,
                    candidate,
                    hidden_proj[:, -hidden_size:],
                )
            )
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    attention_scores = weights["attention"] @ states
    step_logits = weights["output"] @ states
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)
    if cache:
        cache.pooling = states, attention, step_logits - pooled
    return pooled + weights["output_bias"]


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the loss gradient ``d_logits`` and return the weight and input gradients."""
    states, attention, centered_logits = cache.pooling
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * centered_logits
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    gradients["attention"] = np.einsum("tfw,tw->f", states, d_scores)
    gradients["output"] = np.einsum("tfw,tw->f", states, d_step_logits)
    gradients["output_bias"] = d_logits.sum(keepdims=True)
    d_states = (
        weights["attention"][:, None] * d_scores[:, None]
        + weights["output"][:, None] * d_step_logits[:, None]
    )

    hidden_size = weights["recurrent"].shape[2]
    d_inputs = np.zeros(
        (len(states), weights["input"].shape[2], len(d_logits)), states.dtype
    )
    d_state = np.zeros((2, hidden_size, len(d_logits)), states.dtype)
    for step, (
        step_input,
        prev_state,
        reset,
        update,
        candidate,
        hidden_proj,
    ) in reversed(list(enumerate(cache.steps))):
        d_state += np.stack(
            [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ step_input.mT
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_input_fwd, d_input_bwd = weights["input"].mT @ d_input_proj
        d_inputs[step] += d_input_fwd
        d_inputs[-1 - step] += d_input_bwd
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba, ICLR 2015). Updates weights in place."""

    def __init__(self, learning_rate: float) -> None:
        self._rate = learning_rate
        self._steps = 0
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def step(self, weights: Weights, gradients: Weights, lr_scale: float = 1.0) -> None:
        """Update the weights that have a gradient, scaling the learning rate by ``lr_scale``."""
        self._steps += 1
        step_size = (
            lr_scale
            * self._rate
            * (1 - 0.99**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0.0, 0.0))
            mean, mean_sq = self._moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.99 * mean_sq + 0.01 * gradient**2,
            )
            weights[name] -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
