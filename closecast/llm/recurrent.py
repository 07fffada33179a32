"""A small bidirectional GRU with attention pooling, including its backward pass.

Inputs are windows of token embeddings, shaped (step, feature, window), with a ``mask`` marking the
non-padding steps. Both directions are computed together, along a leading axis of size two.
"""

import numpy as np

Parameters = dict[str, np.ndarray]


def initialize_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    def init_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": init_weights(2, 3 * hidden_size, input_size),
        "state": init_weights(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": init_weights(2 * hidden_size) / 4,
        "output": init_weights(2 * hidden_size) / 4,
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass that computes per-window ``logits`` and caches activations for backprop."""

    def __init__(self, parameters: Parameters, inputs: np.ndarray, mask: np.ndarray):
        self.parameters = parameters
        self.hidden = parameters["state"].shape[-1]
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self.masks = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        self.states = np.zeros(
            (len(inputs) + 1, 2, self.hidden, inputs.shape[-1]), inputs.dtype
        )
        self.gates = [self._step(step) for step in range(len(inputs))]

        self.joined = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(mask, parameters["attention"] @ self.joined, -1e9)
        self.attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.votes = parameters["output"] @ self.joined
        self.pooled = (self.attention * self.votes).sum(axis=0)
        self.logits = self.pooled + parameters["output_bias"]

    def _step(self, step: int) -> tuple[np.ndarray, ...]:
        size, state = self.hidden, self.states[step]
        input_proj = (
            self.parameters["input"] @ self.inputs[step] + self.parameters["gate_bias"]
        )
        state_proj = self.parameters["state"] @ state
        gates = sigmoid(input_proj[:, : 2 * size] + state_proj[:, : 2 * size])
        update = gates[:, :size]
        reset = gates[:, size:]
        candidate_proj = state_proj[:, 2 * size :]
        candidate = np.tanh(input_proj[:, 2 * size :] + reset * candidate_proj)
        self.states[step + 1] = state + self.masks[step] * update * (candidate - state)
        return update, reset, candidate_proj, candidate

    def gradients(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate through time and return the parameter and input gradients."""
        parameters = self.parameters
        d_step_logits = self.attention * d_logits
        d_attn_scores = d_step_logits * (self.votes - self.pooled)
        d_outputs = (
            parameters["output"][:, None] * d_step_logits[:, None]
            + parameters["attention"][:, None] * d_attn_scores[:, None]
        )
        d_states = np.stack(
            [d_outputs[:, : self.hidden], d_outputs[::-1, self.hidden :]], axis=1
        )

        d_input_proj = []
        d_state_proj = []
        d_recurrent = 0
        for step in reversed(range(len(self.gates))):
            update, reset, candidate_proj, candidate = self.gates[step]
            d_state = d_states[step] + d_recurrent
            d_gated = d_state * self.masks[step] * update
            d_update = d_gated * (1 - update) * (candidate - self.states[step])
            d_candidate = d_gated * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_state_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_recurrent = d_state - d_gated + parameters["state"].mT @ d_state_proj[-1]

        d_input_proj = np.stack(d_input_proj[::-1])
        d_state_proj = np.stack(d_state_proj[::-1])
        d_inputs = parameters["input"].mT @ d_input_proj
        return {
            "input": (d_input_proj @ self.inputs.mT).sum(axis=0),
            "state": (d_state_proj @ self.states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfw,sw->f", self.joined, d_attn_scores),
            "output": np.einsum("sfw,sw->f", self.joined, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Parameters):
        self.parameters, self.steps = parameters, 0
        self.moments = {name: (0.0, 0.0) for name in parameters}

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            mean, mean_square = self.moments[name]
            mean = 0.9 * mean + 0.1 * gradient
            mean_square = 0.99 * mean_square + 0.01 * gradient**2
            self.moments[name] = mean, mean_square
            self.parameters[name] -= (
                learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
            )
