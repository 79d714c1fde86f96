"""Small bidirectional recurrent networks that score every position of a symbol sequence.

The batch is the last axis of each array, so one time step over a thousand windows takes only a few
matrix operations. These networks process every byte of a corpus, so gates use a hard sigmoid and
states use softsign, which cost a tenth and a quarter as much as sigmoid and tanh, respectively.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shelfstar.llm.texts import expand_ranges, counts_to_offsets

Weights = dict[str, np.ndarray]

PADDING = 256

# Cap gates below 1 so that memory decays and long windows behave like the training windows.
_MAX_GATE_VALUE = 0.98
_INFERENCE_BATCH_SIZE = 1024


def _gate_activation(values: np.ndarray) -> np.ndarray:
    return values.clip(0, _MAX_GATE_VALUE)


def _gate_derivative(gates: np.ndarray) -> np.ndarray:
    return (gates > 0) & (gates < _MAX_GATE_VALUE)


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))


class Lstm:
    """LSTM cell. Its input is the previous hidden state concatenated with the symbol embedding."""

    # Initial biases for the input, forget and output gates and the candidate.
    biases = (0.5, 0.8, 0.6, 0.0)

    @staticmethod
    def step(matrix, inputs, cell_state):
        """Return the next hidden state, the next cell state and the cache for :meth:`back`."""
        size = cell_state.shape[1]
        preacts = matrix @ inputs
        gates = _gate_activation(preacts[:, : 3 * size])
        candidate = _softsign(preacts[:, 3 * size :])
        next_cell = gates[:, :size] * candidate
        next_cell += gates[:, size : 2 * size] * cell_state
        cell_output = _softsign(next_cell)
        return (
            gates[:, 2 * size :] * cell_output,
            next_cell,
            (inputs, cell_state, gates, candidate, cell_output),
        )

    @staticmethod
    def back(matrix, cache, d_state, d_cell):
        """Return one step's gradients for the weight matrix, inputs and cell state."""
        inputs, cell_state, gates, candidate, cell_output = cache
        size = cell_state.shape[1]
        d_cell = d_cell + d_state * gates[:, 2 * size :] * _softsign_derivative(
            cell_output
        )
        d_candidate = d_cell * gates[:, :size] * _softsign_derivative(candidate)
        parts = [
            d_cell * candidate,
            d_cell * cell_state,
            d_state * cell_output,
            d_candidate,
        ]
        d_preacts = np.concatenate(parts, axis=1)
        d_preacts[:, : 3 * size] *= _gate_derivative(gates)
        return (
            d_preacts @ inputs.mT,
            matrix.mT @ d_preacts,
            d_cell * gates[:, size : 2 * size],
        )


class Gru:
    """Gated recurrent unit (GRU) cell, which has a hidden state but no separate cell state."""

    # Initial biases for the update and reset gates and the candidate.
    biases = (0.2, 0.6, 0.0)

    @staticmethod
    def step(matrix, inputs, cell_state):
        """Return the next hidden state, the unused cell state and the cache for :meth:`back`."""
        size = cell_state.shape[1]
        gates = _gate_activation(matrix[:, : 2 * size] @ inputs)
        reset_inputs = inputs.copy()
        reset_inputs[:, :size] *= gates[:, size:]
        candidate = _softsign(matrix[:, 2 * size :] @ reset_inputs)
        state = inputs[:, :size] + gates[:, :size] * (candidate - inputs[:, :size])
        return state, cell_state, (inputs, gates, reset_inputs, candidate)

    @staticmethod
    def back(matrix, cache, d_state, d_cell):
        """Return one step's gradients for the weight matrix, inputs and cell state."""
        inputs, gates, reset_inputs, candidate = cache
        size = candidate.shape[1]
        prev_state = inputs[:, :size]
        update_gate = gates[:, :size]
        d_candidate = d_state * update_gate * _softsign_derivative(candidate)
        d_inputs = matrix[:, 2 * size :].mT @ d_candidate
        parts = [d_state * (candidate - prev_state), d_inputs[:, :size] * prev_state]
        d_gates = np.concatenate(parts, axis=1) * _gate_derivative(gates)
        d_inputs[:, :size] = d_inputs[:, :size] * gates[:, size:] + d_state * (
            1 - update_gate
        )
        d_inputs += matrix[:, : 2 * size].mT @ d_gates
        d_matrix = np.concatenate(
            [d_gates @ inputs.mT, d_candidate @ reset_inputs.mT], axis=1
        )
        return d_matrix, d_inputs, d_cell


@dataclass(frozen=True)
class Network:
    """An embedding layer, one cell per direction and a linear readout of both hidden states."""

    cell: type[Lstm | Gru]
    weights: Weights

    @classmethod
    def untrained(
        cls, cell, hidden: int, num_labels: int, rng: np.random.Generator
    ) -> "Network":
        """Create a network with random weights.

        Embeddings are the same size as the hidden state, and their first entry is the bias input.
        """
        embedding = rng.normal(0, 0.5, (PADDING + 1, hidden))
        embedding[:, 0] = 1
        matrix = rng.normal(
            0, 0.3 / np.sqrt(hidden), (2, len(cell.biases) * hidden, 2 * hidden)
        )
        matrix[:, -hidden:] *= 3
        matrix[:, :, hidden] = np.repeat(cell.biases, hidden)
        readout = rng.normal(0, 0.5, (2, num_labels, hidden))
        bias = np.zeros((num_labels, 1))
        weights = {
            "embedding": embedding,
            "matrix": matrix,
            "readout": readout,
            "bias": bias,
        }
        return cls(
            cell, {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def scores(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run the forward pass: (position, window) symbols to (position, label, window) scores."""
        embedding, matrix, readout = (
            self.weights[n] for n in ("embedding", "matrix", "readout")
        )
        (seq_len, batch_size), (_, num_labels, size) = symbols.shape, readout.shape
        state = cell_state = np.zeros((2, size, batch_size), matrix.dtype)
        scores = np.broadcast_to(
            self.weights["bias"], (seq_len, num_labels, batch_size)
        ).copy()
        for step, step_symbols in enumerate(_stack_bidirectional(symbols)):
            inputs = np.empty((2, 2 * size, batch_size), matrix.dtype)
            inputs[:, :size], inputs[:, size:] = (
                state,
                embedding.take(step_symbols, axis=0).mT,
            )
            state, cell_state, cache = self.cell.step(matrix, inputs, cell_state)
            forward, backward = readout @ state
            scores[step] += forward
            scores[-1 - step] += backward
            if tape is not None:
                tape.append((state, cache))
        return scores

    def gradients(
        self, symbols: np.ndarray, tape: list, d_scores: np.ndarray
    ) -> Weights:
        """Backpropagate through time using the ``tape`` recorded by :meth:`scores`."""
        matrix = self.weights["matrix"]
        readout = self.weights["readout"]
        size = readout.shape[2]
        d_outputs = _stack_bidirectional(d_scores)
        d_states = readout.mT @ d_outputs
        d_matrix = np.zeros_like(matrix)
        d_embedded = np.empty_like(d_states)
        d_state = d_cell = np.zeros_like(d_states[0])
        for step, (_, cache) in reversed(list(enumerate(tape))):
            d_state = d_state + d_states[step]
            d_step_matrix, d_inputs, d_cell = self.cell.back(
                matrix, cache, d_state, d_cell
            )
            d_matrix += d_step_matrix
            d_state, d_embedded[step] = d_inputs[:, :size], d_inputs[:, size:]

        symbol_ids = _stack_bidirectional(symbols).ravel()
        columns = [
            np.bincount(symbol_ids, d_embedded[:, :, i].ravel(), PADDING + 1)
            for i in range(size)
        ]
        return {
            "embedding": np.column_stack(columns),
            "matrix": d_matrix,
            "readout": (d_outputs @ np.stack([state for state, _ in tape]).mT).sum(
                axis=0
            ),
            "bias": d_scores.sum(axis=(0, 2))[:, None],
        }


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def softmax(scores: np.ndarray, axis: int) -> np.ndarray:
    """Convert scores to probabilities that sum to one along ``axis``."""
    exp_scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return np.divide(
        exp_scores, exp_scores.sum(axis=axis, keepdims=True), out=exp_scores
    )


def train(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Optimize ``weights`` in place with Adam, gradient clipping, warmup and linear rate decay."""
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        gradients = gradient_fn()
        grad_norm = np.sqrt(
            sum(np.square(gradient).sum() for gradient in gradients.values())
        )
        step_size = rate * min(step / 20, 1, 2 * (steps + 1 - step) / steps)
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for name, gradient in gradients.items():
            gradient = gradient / max(grad_norm, 1)
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * np.square(
                gradient
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


class Windows:
    """Sequences split into windows of ``stride`` positions, plus ``margin`` context on each side.

    Windows never cross sequence boundaries, so results do not depend on how sequences are batched.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, stride: int, margin: int = 0
    ):
        self._symbols = symbols
        self._stride = stride
        self._margin = margin
        window_counts = -(-np.diff(offsets) // stride)
        self.offsets = counts_to_offsets(window_counts)
        self.rows, window_indices = expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        self._lows, self._highs = offsets[self.rows], offsets[self.rows + 1]
        self._starts = self._lows + window_indices * stride

    def scored_by(self, network: Network):
        """Yield each batch's window slice, scores and non-padding mask, excluding the margins."""
        num_batches = -(-len(self.rows) // _INFERENCE_BATCH_SIZE)
        inner = slice(self._margin, self._margin + self._stride)
        relative_positions = np.arange(-self._margin, self._stride + self._margin)[
            :, None
        ]
        for batch in range(num_batches):
            batch_slice = slice(
                len(self.rows) * batch // num_batches,
                len(self.rows) * (batch + 1) // num_batches,
            )
            positions = self._starts[batch_slice] + relative_positions
            valid_mask = (positions >= self._lows[batch_slice]) & (
                positions < self._highs[batch_slice]
            )
            symbols = np.where(
                valid_mask,
                self._symbols.take(positions, mode="clip"),
                np.int16(PADDING),
            )
            yield batch_slice, network.scores(symbols)[inner], valid_mask[inner]
