"""A bidirectional LSTM (Hochreiter and Schmidhuber, 1997) that outputs one logit per position.

Sequences are concatenated. Each time step processes all still-active sequences in both directions,
so no padding is needed. In arrays with a leading axis of size 2, that axis is the direction.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shoptrail.llm.workers import sizes_to_bounds


class _Step(NamedTuple):
    places: np.ndarray
    seen: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


class BiLstm:
    """A BiLSTM with ``input_size`` features per position and ``size`` hidden units per direction."""

    def __init__(
        self, input_size: int, size: int, rng: np.random.Generator, dtype=np.float32
    ):
        self.size = size
        shape = (2, input_size + size, 4 * size)
        self.weights = rng.normal(0, (input_size + size) ** -0.5, shape).astype(dtype)
        # Gate order: input, forget, output, candidate. The forget bias starts at 1 to retain state.
        self.bias = np.tile(np.repeat([0, 1, 0, 0], size), (2, 1, 1)).astype(dtype)
        self.output = rng.normal(0, size**-0.5, (2, size, 1)).astype(dtype)

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [self.weights, self.bias, self.output]

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``inputs``, which holds sequences of the given lengths."""
        return self._read_out(self._steps(inputs, lengths), len(inputs))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Backpropagate the mean logistic loss and return the input and parameter gradients.

        Positions with a NaN label provide context but are masked from the loss.
        """
        steps = list(self._steps(inputs, lengths))
        probs = _sigmoid(self._read_out(steps, len(inputs)))
        grad_logits = (np.nan_to_num(probs - labels) / len(labels)).astype(inputs.dtype)
        grad_inputs = np.zeros((2, *inputs.shape), inputs.dtype)
        grad_weights, grad_bias, grad_output = map(np.zeros_like, self.parameters())
        grad_hidden_next, grad_cell_next = np.zeros(
            (2, 2, len(lengths), self.size), inputs.dtype
        )
        for step in reversed(steps):
            num_active = step.places.shape[1]
            grad_step_logits = grad_logits[step.places, None]
            input_gate, forget_gate, output_gate, candidate = self._split(step.gates)
            grad_output += step.hidden.mT @ grad_step_logits
            grad_hidden = (
                grad_hidden_next[:, :num_active] + grad_step_logits * self.output.mT
            )
            grad_cell = grad_cell_next[:, :num_active] + grad_hidden * output_gate * (
                1 - step.squashed**2
            )
            grad_gates = (
                grad_cell * candidate,
                grad_cell * step.cell_before,
                grad_hidden * step.squashed,
                grad_cell * input_gate,
            )
            derivatives = step.gates * (1 - step.gates)
            derivatives[..., 3 * self.size :] = 1 - candidate**2
            grad_preactivations = np.concatenate(grad_gates, axis=2) * derivatives
            grad_weights += step.seen.mT @ grad_preactivations
            grad_bias += grad_preactivations.sum(1, keepdims=True)
            grad_concat = grad_preactivations @ self.weights.mT
            grad_inputs[[[0], [1]], step.places] = grad_concat[..., : -self.size]
            grad_hidden_next[:, :num_active], grad_cell_next[:, :num_active] = (
                grad_concat[..., -self.size :],
                grad_cell * forget_gate,
            )
        return grad_inputs.sum(0), [grad_weights, grad_bias, grad_output]

    def _steps(self, inputs: np.ndarray, lengths: np.ndarray) -> Iterator[_Step]:
        longest_first = np.argsort(-lengths)
        bounds = sizes_to_bounds(lengths)
        positions = np.stack([bounds[:-1], bounds[1:] - 1])[:, longest_first]
        hidden = cell = np.zeros((2, len(lengths), self.size), inputs.dtype)
        for num_active in len(lengths) - np.cumsum(np.bincount(lengths))[:-1]:
            positions = positions[:, :num_active]
            prev_cell = cell[:, :num_active]
            concat_inputs = np.concatenate(
                [inputs[positions], hidden[:, :num_active]], axis=2
            )
            preactivations = concat_inputs @ self.weights + self.bias
            gates = _sigmoid(preactivations)
            input_gate, forget_gate, output_gate, candidate = self._split(gates)
            np.tanh(preactivations[..., 3 * self.size :], out=candidate)
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden = output_gate * cell_tanh
            yield _Step(positions, concat_inputs, gates, prev_cell, cell_tanh, hidden)
            positions = positions + [[1], [-1]]

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        return [
            gates[..., gate * self.size : (gate + 1) * self.size] for gate in range(4)
        ]

    def _read_out(self, steps: Iterator[_Step], num_positions: int) -> np.ndarray:
        logits_by_direction = np.zeros((2, num_positions))
        for step in steps:
            logits_by_direction[[[0], [1]], step.places] = (step.hidden @ self.output)[
                ..., 0
            ]
        return logits_by_direction.sum(0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5
