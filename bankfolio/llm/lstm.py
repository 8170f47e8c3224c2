"""A bidirectional LSTM that outputs one logit per element of variable-length sequences.

Sequences are packed by time step, longest first, so no padding or truncation is needed. Both
directions are stacked along the first axis and computed in the same array operations.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from bankfolio.llm.buffers import lengths_to_offsets, segment_ids, concat_ranges
from bankfolio.llm.fitting import Weights, sigmoid


class _ForwardCache(NamedTuple):
    """Forward pass state in packed order. `rows` maps positions to input rows, per direction."""

    rows: np.ndarray
    steps: list[tuple[slice, slice]]
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the packed row indices and the (current, previous) slices for each time step.

    The first step's previous slice points past the packed data, where the state is zero.
    """
    bounds = lengths_to_offsets(lengths)
    sequence_ids = segment_ids(bounds)
    time_steps = concat_ranges(0, lengths)
    forward = np.lexsort((-lengths[sequence_ids], time_steps))
    backward = (bounds[sequence_ids + 1] - 1 - time_steps)[forward]
    offsets = lengths_to_offsets(np.bincount(time_steps)).tolist()
    steps = [
        (slice(start, end), slice(prev_start, prev_start + end - start))
        for prev_start, start, end in zip([offsets[-1], *offsets], offsets, offsets[1:])
    ]
    return np.stack([forward, backward]), steps


@dataclass(frozen=True)
class BiLSTM:
    """Bidirectional LSTM with gate weights concatenated as input, forget, output, candidate."""

    weights: Weights

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLSTM":
        weights = {
            "input": rng.normal(0, 0.02, (2, input_size, 4 * hidden_size)),
            "recurrent": rng.normal(0, 0.05, (2, hidden_size, 4 * hidden_size)),
            "bias": np.zeros((2, 1, 4 * hidden_size)),
            "output": rng.normal(0, 0.3, (2, hidden_size, 1)),
            "offset": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        size = gates.shape[-1] // 4
        return [gates[..., start : start + size] for start in range(0, 4 * size, size)]

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        rows, steps = _pack_sequences(lengths)
        weights = self.weights
        hidden_size = self.weights["recurrent"].shape[1]
        gates = np.stack(
            [(inputs @ weight)[order] for weight, order in zip(weights["input"], rows)]
        )
        gates += weights["bias"]
        cells, hidden = np.zeros(
            (2, 2, len(inputs) + len(lengths), hidden_size), gates.dtype
        )
        for curr, prev in steps:
            step_gates = gates[:, curr]
            step_gates += hidden[:, prev] @ weights["recurrent"]
            step_gates[..., :-hidden_size] = sigmoid(step_gates[..., :-hidden_size])
            step_gates[..., -hidden_size:] = np.tanh(step_gates[..., -hidden_size:])
            in_gate, forget_gate, out_gate, candidate = self._split(step_gates)
            cells[:, curr] = forget_gate * cells[:, prev] + in_gate * candidate
            hidden[:, curr] = out_gate * np.tanh(cells[:, curr])
        direction_logits = (hidden[:, : len(inputs)] @ weights["output"]).ravel()
        logits = (
            np.bincount(rows.ravel(), direction_logits, len(inputs)) + weights["offset"]
        )
        return _ForwardCache(rows, steps, gates, cells, hidden, logits)

    def __call__(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of `inputs`, which holds the concatenated sequences."""
        return self._forward(inputs, lengths).logits

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean logistic loss by backpropagation through time."""
        rows, steps, gates, cells, hidden, logits = self._forward(inputs, lengths)
        errors = ((sigmoid(logits) - labels) / len(labels)).astype(gates.dtype)
        packed_errors = errors[rows][..., None]
        num_rows = len(inputs)
        d_cells = np.zeros_like(cells)
        d_hidden = np.zeros_like(hidden)
        d_hidden[:, :num_rows] = packed_errors * self.weights["output"].mT
        d_gates = np.empty_like(gates)
        prev_hidden = np.empty_like(hidden[:, :num_rows])
        for curr, prev in reversed(steps):
            in_gate, forget_gate, out_gate, candidate = self._split(gates[:, curr])
            tanh_cell = np.tanh(cells[:, curr])
            d_cell = d_cells[:, curr] + d_hidden[:, curr] * out_gate * (
                1 - tanh_cell**2
            )
            gate_grads = [
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * cells[:, prev] * forget_gate * (1 - forget_gate),
                d_hidden[:, curr] * tanh_cell * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            ]
            d_gates[:, curr], prev_hidden[:, curr] = (
                np.concatenate(gate_grads, -1),
                hidden[:, prev],
            )
            d_cells[:, prev] = d_cell * forget_gate
            d_hidden[:, prev] += d_gates[:, curr] @ self.weights["recurrent"].mT
        return {
            "input": inputs[rows].mT @ d_gates,
            "recurrent": prev_hidden.mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": hidden[:, :num_rows].mT @ packed_errors,
            "offset": errors.sum(keepdims=True),
        }
