"""A bidirectional GRU with attention pooling that outputs one logit per window of word vectors.

Arrays are laid out as (time, direction, feature, window), so each time step is a few vectorised row operations.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

# Hidden states lie in [-1, 1]. This scale lets attention focus on one word of a long window while weights are small.
SHARPNESS = 3.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise weights. Gates are stacked as reset, update, candidate; the `heads` rows are attention and value."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "state": (2, 3 * n_hidden, n_hidden),
        "heads": (2, 2 * n_hidden),
    }
    weights = {
        name: rng.normal(0, 0.5 / shape[-1] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * n_hidden, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class ForwardPass:
    """The `logits` for a batch of windows, with the activations cached for `backward`."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    attention: np.ndarray
    values: np.ndarray


def _compute_gates(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the reset gate, update gate, candidate state, and the recurrent term that the reset gate scales."""
    n = state.shape[-2]
    input_proj = weights["input"] @ inputs
    state_proj = weights["state"] @ state
    input_proj += weights["gate_bias"]
    gates = sigmoid(input_proj[..., : 2 * n, :] + state_proj[..., : 2 * n, :])
    reset = gates[..., :n, :]
    update = gates[..., n:, :]
    recurrent = state_proj[..., 2 * n :, :]
    return (
        reset,
        update,
        np.tanh(input_proj[..., 2 * n :, :] + reset * recurrent),
        recurrent,
    )


def forward(weights: Weights, vectors: np.ndarray, mask: np.ndarray) -> ForwardPass:
    """Run the model on (time, window, feature) vectors. `mask` is false on padding; no window may be all padding."""
    inputs = np.stack([vectors, vectors[::-1]], axis=1).swapaxes(2, 3)
    states = np.zeros(
        (len(inputs) + 1, 2, weights["state"].shape[-1], mask.shape[1]), vectors.dtype
    )
    for t, step_inputs in enumerate(inputs):
        _, update, candidate, _ = _compute_gates(weights, step_inputs, states[t])
        np.add(candidate, update * (states[t] - candidate), out=states[t + 1])
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores, values = (SHARPNESS * weights["heads"] @ outputs).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return ForwardPass(
        (attention * values).sum(axis=0) + weights["bias"],
        inputs,
        states,
        outputs,
        attention,
        values,
    )


def backward(
    weights: Weights, fwd: ForwardPass, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `grad_logits` and return the loss gradients with respect to the weights and input vectors."""

    def sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left @ right.swapaxes(-1, -2)).sum(axis=0)

    grad_value = fwd.attention * grad_logits
    grad_heads = SHARPNESS * np.stack(
        [grad_value * (fwd.values - (fwd.logits - weights["bias"])), grad_value], axis=1
    )
    grad_forward, grad_reverse = np.split(weights["heads"].T @ grad_heads, 2, axis=1)
    grad_state = np.stack([grad_forward, grad_reverse[::-1]], axis=1)
    prev_states = fwd.states[:-1]

    reset, update, candidate, recurrent = _compute_gates(
        weights, fwd.inputs, prev_states
    )
    d_candidate = (1 - update) * (1 - candidate**2)
    d_gates = [
        d_candidate * recurrent * reset * (1 - reset),
        (prev_states - candidate) * update * (1 - update),
    ]
    d_state_proj = np.concatenate([*d_gates, d_candidate * reset], axis=2)
    for t in range(len(prev_states) - 1, 0, -1):
        grad_state_proj = np.tile(grad_state[t], (3, 1)) * d_state_proj[t]
        grad_state[t - 1] += (
            grad_state[t] * update[t]
            + weights["state"].swapaxes(1, 2) @ grad_state_proj
        )

    grad_state_tiled = np.tile(grad_state, (3, 1))
    grad_input_proj = grad_state_tiled * np.concatenate([*d_gates, d_candidate], axis=2)
    grad_input = grad_input_proj.swapaxes(2, 3) @ weights["input"]
    gradients = {
        "input": sum_outer_products(grad_input_proj, fwd.inputs),
        "state": sum_outer_products(grad_state_tiled * d_state_proj, prev_states),
        "heads": sum_outer_products(grad_heads, fwd.outputs),
        "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
        "bias": grad_logits.sum(keepdims=True),
    }
    return gradients, grad_input[:, 0] + grad_input[::-1, 1]
