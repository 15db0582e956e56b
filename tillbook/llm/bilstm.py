"""A NumPy bidirectional LSTM for sequence labelling.

Variable-length sequences are packed by time step, longest first, to avoid padding and truncation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillbook.llm.ragged import ranges, sizes_to_offsets

Weights = dict[str, np.ndarray]

# Per-step features, labels and sample weights for one sequence.
Example = tuple[np.ndarray, np.ndarray, np.ndarray]

_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class BiLstm:
    """A dense layer, one LSTM per direction, and a sigmoid output over both hidden states."""

    weights: Weights

    @classmethod
    def untrained(
        cls, num_features: int, units: int, rng: np.random.Generator
    ) -> "BiLstm":
        def init_weights(inputs: int, *outputs: int) -> np.ndarray:
            return rng.normal(0, inputs**-0.5, (inputs, *outputs))

        weights = {
            "dense": init_weights(num_features, units),
            "dense_bias": np.zeros(units),
        }
        for direction in _DIRECTIONS:
            weights[f"{direction}_input"] = init_weights(units, 4 * units)
            weights[f"{direction}_state"] = init_weights(units, 4 * units)
            weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], units)
            weights[f"{direction}_output"] = init_weights(units)
        weights["output_bias"] = np.zeros(1)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict a probability per row of `features`, which concatenates sequences of `lengths`."""
        return self._run(features, lengths)[0]

    def gradients(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> Weights:
        """Compute gradients of the weighted cross-entropy sum by backpropagation through time."""
        probs, embedded, passes = self._run(features, lengths)
        d_logits = (probs - labels) * sample_weights
        grads = {"output_bias": d_logits.sum(keepdims=True)}
        d_embedded = np.zeros_like(embedded)
        for direction, lstm in passes.items():
            d_states = np.outer(
                d_logits[lstm.order], self.weights[f"{direction}_output"]
            )
            d_gates = lstm.backward(d_states, self.weights[f"{direction}_state"])
            grads[f"{direction}_output"] = d_logits[lstm.order] @ lstm.states
            grads[f"{direction}_input"] = embedded[lstm.order].T @ d_gates
            grads[f"{direction}_state"] = lstm.earlier_states.T @ d_gates
            grads[f"{direction}_bias"] = d_gates.sum(axis=0)
            d_embedded[lstm.order] += d_gates @ self.weights[f"{direction}_input"].T
        d_dense = d_embedded * (1 - embedded**2)
        return grads | {
            "dense": features.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
        }

    def _run(self, features: np.ndarray, lengths: np.ndarray):
        embedded = np.tanh(
            features @ self.weights["dense"] + self.weights["dense_bias"]
        )
        logits = np.repeat(self.weights["output_bias"], len(features))
        passes = {}
        for direction in _DIRECTIONS:
            inputs = (
                embedded @ self.weights[f"{direction}_input"]
                + self.weights[f"{direction}_bias"]
            )
            lstm = _LstmPass(
                inputs,
                lengths,
                self.weights[f"{direction}_state"],
                direction == "backward",
            )
            logits[lstm.order] += lstm.states @ self.weights[f"{direction}_output"]
            passes[direction] = lstm
        return _sigmoid(logits), embedded, passes


class _LstmPass:
    """A single-direction LSTM pass over a batch of sequences. Arrays are in packed `order`."""

    def __init__(
        self,
        inputs: np.ndarray,
        lengths: np.ndarray,
        recurrent_weights: np.ndarray,
        reverse: bool,
    ):
        seq_length, timestep = np.repeat(lengths, lengths), ranges(0, lengths)
        if reverse:
            timestep = seq_length - 1 - timestep
        self.order = np.lexsort((-seq_length, timestep))
        self.steps = [
            slice(*bounds)
            for bounds in pairwise(sizes_to_offsets(np.bincount(timestep)).tolist())
        ]
        units = len(recurrent_weights)
        self.gates = inputs[self.order].reshape(-1, 4, units)
        self.states, self.cells, self.earlier_states, self.earlier_cells = np.zeros(
            (4, len(inputs), units), inputs.dtype
        )
        state = cell = np.zeros((len(lengths), units), inputs.dtype)
        for step in self.steps:
            gates = self.gates[step]
            state = state[: len(gates)]
            cell = cell[: len(gates)]
            self.earlier_states[step], self.earlier_cells[step] = state, cell
            gates += (state @ recurrent_weights).reshape(gates.shape)
            gates[:, :3], gates[:, 3] = _sigmoid(gates[:, :3]), np.tanh(gates[:, 3])
            input_gate, forget_gate, output_gate, candidate = gates.transpose(1, 0, 2)
            self.cells[step] = cell = forget_gate * cell + input_gate * candidate
            self.states[step] = state = output_gate * np.tanh(cell)

    def backward(
        self, d_states: np.ndarray, recurrent_weights: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the loss gradient from the hidden states to the gate pre-activations."""
        d_gates = np.zeros((len(d_states), recurrent_weights.shape[1]), d_states.dtype)
        d_state_next = d_cell_next = d_states[:0]
        for step in reversed(self.steps):
            input_gate, forget_gate, output_gate, candidate = self.gates[
                step
            ].transpose(1, 0, 2)
            tanh_cell = np.tanh(self.cells[step])
            d_state = d_states[step]
            d_state[: len(d_state_next)] += d_state_next
            d_cell = d_state * output_gate * (1 - tanh_cell**2)
            d_cell[: len(d_cell_next)] += d_cell_next
            d_gates[step] = np.hstack(
                [
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell * self.earlier_cells[step] * forget_gate * (1 - forget_gate),
                    d_state * tanh_cell * output_gate * (1 - output_gate),
                    d_cell * input_gate * (1 - candidate**2),
                ]
            )
            d_state_next = d_gates[step] @ recurrent_weights.T
            d_cell_next = d_cell * forget_gate
        return d_gates


def train(
    model: BiLstm,
    next_batch: Callable[[], Sequence[Example]],
    steps: int,
    learning_rate: float = 0.02,
) -> BiLstm:
    """Train a copy of `model` with Adam, decaying the learning rate linearly to zero."""
    weights = {name: values.copy() for name, values in model.weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch = next_batch()
        features, labels, sample_weights = map(np.concatenate, zip(*batch))
        lengths = np.array([len(example[0]) for example in batch])
        grads = BiLstm(weights).gradients(
            features, lengths, labels, sample_weights / sample_weights.sum()
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return BiLstm(weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
