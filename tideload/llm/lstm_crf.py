"""A NumPy BiLSTM-CRF (Huang, Xu and Yu, 2015) that tags every symbol in a window.

Windows are batched along the last axis, so each time step is a few vectorized operations over hundreds of windows.
The gates are piecewise linear, which costs a tenth of a sigmoid and makes it feasible to tag every character of a corpus.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tideload.llm.training import Adam

# Tag 0 marks symbols outside any span. It is also the initial CRF state of every window.
OUTSIDE_TAG = 0

# Clip the cell state so that it behaves the same in long windows as in the short training windows.
_CELL_CLIP = 2

# The span prefilter weights each path by `exp(_SHARPNESS * score)`, so low-scoring paths contribute little in total.
# Scores are clamped to the floor, which prevents underflow and can only send more windows to Viterbi.
_SHARPNESS, _SCORE_FLOOR = 3, -7


@dataclass(frozen=True)
class LstmCrf:
    """A BiLSTM-CRF tagger. The first axis of `recurrent` and `readout` is the direction (forward, backward).

    `recurrent` maps the previous hidden state and a symbol's embedding to the input, forget and output gates and the
    cell candidate. The last dimension of every embedding is initialized to 1, so it serves as the gate bias.
    """

    embeddings: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, symbols: int, tags: int, hidden: int, dimensions: int, seed: int = 0
    ) -> LstmCrf:
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.5, (symbols, dimensions))
        embeddings[:, -1] = 1
        recurrent = rng.normal(0, 0.1, (2, 4 * hidden, hidden + dimensions))
        recurrent[:, 3 * hidden :] *= 3
        recurrent[..., -1] = np.repeat([0.5, 0.75, 0.6, 0], hidden)
        readout = rng.normal(0, 0.3, (2, tags, hidden))
        params = (
            embeddings,
            recurrent,
            readout,
            np.zeros((tags, 1)),
            np.zeros((tags, tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        rate: float = 0.03,
    ) -> None:
        """Train in place on up to `steps` batches of symbols and tags, each of shape (time steps, windows)."""
        optimizer = Adam(vars(self), rate, steps)
        for _, (symbols, tags) in zip(range(steps), batches):
            gradients = self.gradients(symbols, tags)
            norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
            optimizer.step(
                {name: gradient / max(norm, 1) for name, gradient in gradients.items()}
            )

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the best tag sequence per window, skipping Viterbi where no path can beat the all-outside path."""
        scores = self.emissions(symbols)
        scores -= scores[:, OUTSIDE_TAG, None].copy()
        transitions = self.transitions - self.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        tags = np.full(symbols.shape, OUTSIDE_TAG, np.uint8)
        candidates = np.flatnonzero(_may_hold_span(scores, transitions))
        if len(candidates):
            tags[:, candidates] = _viterbi(scores.take(candidates, axis=2), transitions)
        return tags

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (steps, tags, windows).

        Unlike the training pass, this keeps only the current step's state, so it stays in the CPU cache.
        """
        (num_steps, num_windows), (_, num_tags, hidden) = (
            symbols.shape,
            self.readout.shape,
        )
        emissions = np.zeros((num_steps, num_tags, num_windows), self.recurrent.dtype)
        embeddings_t = self.embeddings.T.copy()
        for recurrent, readout, direction in zip(self.recurrent, self.readout, (1, -1)):
            gates, inputs, cell = (
                np.zeros((size, num_windows), recurrent.dtype)
                for size in (*recurrent.shape, hidden)
            )
            output = inputs[:hidden]
            for step_symbols, emission in zip(
                symbols[::direction], emissions[::direction]
            ):
                inputs[hidden:] = embeddings_t.take(step_symbols, axis=1)
                np.matmul(recurrent, inputs, out=gates)
                _lstm_step(gates, cell, output)
                emission += readout @ output
        emissions += self.tag_bias
        return emissions

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the negative log-likelihood of `tags`, averaged over the windows."""
        hidden, activations = self.readout.shape[2], []
        inputs = self._run(symbols, activations)
        d_emissions, d_transitions = _crf_gradients(
            self._read_out(inputs), self.transitions, tags
        )
        d_logits = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_outputs = self.readout.transpose(0, 2, 1) @ d_logits

        gates, cells = (np.stack(values) for values in zip(*activations))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        gate_min = np.repeat([0, 0, 0, -1], hidden)[:, None]
        local_grads = np.concatenate(
            [candidate, prev_cells, cells, input_gate], axis=2
        ) * ((gates > gate_min) & (gates < 1))
        unclipped = np.abs(cells) < _CELL_CLIP

        d_gates = np.empty_like(gates)
        d_inputs = np.zeros_like(inputs)
        d_cell = 0
        recurrent_t = self.recurrent.transpose(0, 2, 1).copy()
        for step in reversed(range(len(symbols))):
            d_hidden = d_outputs[step] + d_inputs[step + 1, :, :hidden]
            d_cell = (d_cell + d_hidden * output_gate[step]) * unclipped[step]
            d_gates[step] = (
                np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
                * local_grads[step]
            )
            np.matmul(recurrent_t, d_gates[step], out=d_inputs[step])
            d_cell = d_cell * forget_gate[step]

        d_embedded = (
            d_inputs[:-1, 0, hidden:] + d_inputs[-2::-1, 1, hidden:]
        ).swapaxes(0, 1)
        d_embeddings = [
            np.bincount(symbols.ravel(), row.ravel(), len(self.embeddings))
            for row in d_embedded
        ]
        grad_sums = {
            "embeddings": np.stack(d_embeddings, axis=1),
            "recurrent": (d_gates @ inputs[:-1].swapaxes(2, 3)).sum(axis=0),
            "readout": (d_logits @ inputs[1:, :, :hidden].swapaxes(2, 3)).sum(axis=0),
            "tag_bias": d_emissions.sum(axis=(0, 2))[:, None],
            "transitions": d_transitions,
        }
        return {
            name: grad_sum / symbols.shape[1] for name, grad_sum in grad_sums.items()
        }

    def _run(self, symbols: np.ndarray, activations: list | None = None) -> np.ndarray:
        """Run both directions and return each step's input: the previous hidden state, then the symbol embedding."""
        (num_steps, num_windows), hidden = symbols.shape, self.readout.shape[2]
        inputs = np.empty(
            (num_steps + 1, 2, self.recurrent.shape[2], num_windows),
            self.recurrent.dtype,
        )
        inputs[0, :, :hidden] = 0
        embeddings_t = self.embeddings.T.copy()
        symbols = symbols.astype(np.intp)
        for step in range(num_steps):
            inputs[step, 0, hidden:] = inputs[num_steps - 1 - step, 1, hidden:] = (
                embeddings_t.take(symbols[step], axis=1)
            )

        cell = np.zeros_like(inputs[0, :, :hidden])
        gates = np.empty((2, 4 * hidden, num_windows), inputs.dtype)
        for step in range(num_steps):
            np.matmul(self.recurrent, inputs[step], out=gates)
            _lstm_step(
                gates.swapaxes(0, 1),
                cell.swapaxes(0, 1),
                inputs[step + 1, :, :hidden].swapaxes(0, 1),
            )
            if activations is not None:
                activations.append((gates.copy(), cell.copy()))
        return inputs

    def _read_out(self, inputs: np.ndarray) -> np.ndarray:
        outputs = inputs[1:, :, : self.readout.shape[2]]
        emissions = self.readout[0] @ outputs[:, 0]
        emissions += self.readout[1] @ outputs[::-1, 1]
        emissions += self.tag_bias
        return emissions


def _lstm_step(gates: np.ndarray, cell: np.ndarray, output: np.ndarray) -> None:
    """Run one LSTM step in place: clip `gates`, update `cell` and write `output`. Hidden units are the first axis."""
    gates = gates.reshape(4, *cell.shape)
    hard_sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = (
        gates[:3],
        gates,
    )
    hard_sigmoid_gates.clip(0.0, 1.0, out=hard_sigmoid_gates)
    candidate.clip(-1.0, 1.0, out=candidate)
    cell *= forget_gate
    cell += np.multiply(input_gate, candidate, out=output)
    cell.clip(-_CELL_CLIP, _CELL_CLIP, out=cell)
    np.multiply(output_gate, cell, out=output)


def _may_hold_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False for windows where the all-outside path is provably best. Both arguments are relative to that path.

    The forward algorithm sums all path weights with one matrix product per step. The all-outside path has weight 1,
    so if the sum is well below 2, no other path can match it. A sum that overflows is treated as above the threshold.
    """
    alpha = np.zeros_like(scores[0])
    alpha[OUTSIDE_TAG] = 1
    with np.errstate(over="ignore", invalid="ignore"):
        transition_weights = np.exp(
            _SHARPNESS * np.maximum(transitions.T, _SCORE_FLOOR)
        )
        for step_scores in scores:
            scaled_scores = step_scores.clip(_SCORE_FLOOR, np.inf)
            scaled_scores *= _SHARPNESS
            alpha = transition_weights @ alpha
            alpha *= np.exp(scaled_scores, out=scaled_scores)
        return ~(alpha.sum(axis=0) < 1.5)


def _viterbi(best: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the best tags from scores relative to the all-outside path, which wins ties. Overwrites `best`."""
    batch_transitions = np.repeat(transitions[..., None], best.shape[2], axis=2)
    best[0] += batch_transitions[OUTSIDE_TAG]
    for step in range(1, len(best)):
        best[step] += (best[step - 1][:, None] + batch_transitions).max(axis=0)

    tags = np.empty_like(best[:, OUTSIDE_TAG], np.uint8)
    next_transitions = 0
    for step in reversed(range(len(best))):
        tags[step] = step_tags = (best[step] + next_transitions).argmax(axis=0)
        next_transitions = transitions[:, step_tags]
    return np.where(best[-1].max(axis=0) > 0, tags, OUTSIDE_TAG)


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using the scaled forward-backward algorithm."""
    emission_weights = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    transition_weights = np.exp(transitions, dtype=np.float64)
    alpha = np.zeros((len(emission_weights) + 1, *emission_weights.shape[1:]))
    beta = np.ones_like(emission_weights)
    alpha[0, OUTSIDE_TAG] = 1
    for step in range(len(emission_weights)):
        incoming_weights = transition_weights.T @ alpha[step]
        emission_weights[step] /= (incoming_weights * emission_weights[step]).sum(
            axis=0
        )
        alpha[step + 1] = incoming_weights * emission_weights[step]
    for step in reversed(range(1, len(emission_weights))):
        beta[step - 1] = transition_weights @ (beta[step] * emission_weights[step])

    one_hot = (
        np.vstack([np.full_like(tags[:1], OUTSIDE_TAG), tags])[:, None]
        == np.arange(len(transition_weights))[:, None]
    )
    one_hot = one_hot.astype(np.float64)
    expected_transitions = transition_weights * (
        alpha[:-1] @ (beta * emission_weights).swapaxes(1, 2)
    ).sum(axis=0)
    observed_transitions = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    return (alpha[1:] * beta - one_hot[1:]).astype(
        emissions.dtype
    ), expected_transitions - observed_transitions
