"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, windows, features). Internally, the two directions are stacked and the
window axis comes last, so that each gate is one contiguous block across all windows.
"""

from collections.abc import Callable

import numpy as np

from shoptally.llm.arrays import sigmoid

Parameters = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Parameters, np.ndarray]]

_MASKED_LOGIT = np.float32(-1e4)


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialise random weights. Gate order: reset, update, candidate. Heads: attention, output."""
    parameters = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "heads": rng.normal(0, (2 * hidden_size) ** -0.5, (2, 2, hidden_size)),
        "bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def forward(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray, remember: bool = False
) -> tuple[np.ndarray, Backward]:
    """Return the logit of each window and a backward function.

    Only steps where ``mask`` is true receive attention. Set ``remember`` to cache the activations
    needed by the backward function, which takes the loss gradient with respect to the logits and
    returns the gradients with respect to the parameters and the inputs.
    """
    n_steps, n_windows, _ = inputs.shape
    hidden_size = parameters["recurrent"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
    head_outputs = np.empty((n_steps, 2, 2, n_windows), inputs.dtype)
    cache = []
    for step in range(n_steps):
        input_proj = parameters["input"] @ bidir_inputs[step].mT
        input_proj += parameters["gate_bias"]
        hidden_proj = parameters["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        prev_state = state
        state = candidate + update * (state - candidate)
        head_outputs[step] = parameters["heads"] @ state
        if remember:
            cache.append((prev_state, state, reset, update, candidate_proj, candidate))

    attention_logits, outputs = (head_outputs[:, 0] + head_outputs[::-1, 1]).swapaxes(
        0, 1
    )
    attention_logits = np.where(mask, attention_logits, _MASKED_LOGIT)
    attention = np.exp(attention_logits - attention_logits.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * outputs).sum(axis=0)

    def backward(grad_logits):
        grad_head_sums = (grad_logits * attention)[:, None] * np.stack(
            [(outputs - pooled) * mask, np.ones_like(outputs)], axis=1
        )
        grad_head_outputs = np.stack([grad_head_sums, grad_head_sums[::-1]], axis=1)
        gradients, grad_inputs = _backprop_through_time(
            parameters, bidir_inputs, cache, grad_head_outputs
        )
        return (
            gradients | {"bias": grad_logits.sum(keepdims=True)},
            grad_inputs[:, 0] + grad_inputs[::-1, 1],
        )

    return pooled + parameters["bias"], backward


def _backprop_through_time(
    parameters: Parameters,
    bidir_inputs: np.ndarray,
    cache: list[tuple],
    grad_head_outputs: np.ndarray,
) -> tuple[Parameters, np.ndarray]:
    gradients = {name: np.zeros_like(value) for name, value in parameters.items()}
    grad_inputs = np.empty_like(bidir_inputs)
    grad_state = 0
    for step in reversed(range(len(cache))):
        prev_state, state, reset, update, candidate_proj, candidate = cache[step]
        grad_state = grad_state + parameters["heads"].mT @ grad_head_outputs[step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
        grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
        grad_input_proj = np.concatenate(
            [grad_reset, grad_update, grad_candidate], axis=1
        )
        grad_hidden_proj = np.concatenate(
            [grad_reset, grad_update, grad_candidate * reset], axis=1
        )

        gradients["heads"] += grad_head_outputs[step] @ state.mT
        gradients["input"] += grad_input_proj @ bidir_inputs[step]
        gradients["gate_bias"] += grad_input_proj.sum(axis=-1, keepdims=True)
        gradients["recurrent"] += grad_hidden_proj @ prev_state.mT
        grad_inputs[step] = grad_input_proj.mT @ parameters["input"]
        grad_state = grad_state * update + parameters["recurrent"].mT @ grad_hidden_proj
    return gradients, grad_inputs


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay."""

    def __init__(self, parameters: Parameters, weight_decay: float) -> None:
        self._decay = weight_decay
        self._parameters = parameters
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Apply one optimisation step to every parameter."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._parameters[name] *= 1 - learning_rate * self._decay
            self._parameters[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / rms
            )
