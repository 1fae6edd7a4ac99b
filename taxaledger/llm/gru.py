"""A GRU language model over token ids, with a class-factored softmax.

A token's probability is P(class) * P(token | class), so the cost of a step scales with about the
square root of the vocabulary size. Arrays are float32, with the batch along their last axis.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from taxaledger.llm.arrays import lengths_to_offsets, offsets_to_row_indices, ranges

# End-of-sequence token id. As an input, it starts a new sequence from a zero state.
END = 0
# Approximate number of hidden states batched into one softmax computation.
_SCORED_TOGETHER = 1 << 14


@dataclass(frozen=True)
class NetworkLayout:
    """The hidden size and class boundaries (each class's first token id, then the vocabulary size)."""

    hidden: int
    class_bounds: tuple[int, ...]

    @classmethod
    def for_counts(cls, counts: np.ndarray, hidden: int) -> NetworkLayout:
        """Split token ids, sorted by descending count, into classes with equal sums of sqrt(count)."""
        cumulative_mass = np.cumsum(np.sqrt(counts))
        cutoffs = np.linspace(0, cumulative_mass[-1], math.isqrt(len(counts) // 2) + 1)[
            1:-1
        ]
        return cls(
            hidden,
            tuple(
                sorted(
                    {
                        0,
                        *np.searchsorted(cumulative_mass, cutoffs).tolist(),
                        len(counts),
                    }
                )
            ),
        )

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        """Weight matrix shapes. The last column is a bias, except in `embedding` and `input`."""
        vocab_size = self.class_bounds[-1]
        num_classes = len(self.class_bounds) - 1
        hidden = self.hidden
        return {
            "embedding": (vocab_size, hidden),
            "input": (3 * hidden, hidden),
            "recurrent": (3 * hidden, hidden + 1),
            "classes": (num_classes, hidden + 1),
            "words": (vocab_size, hidden + 1),
        }

    def matrices(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return named matrix views of a flat weight or gradient vector."""
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        )
        return {
            name: part.reshape(self.shapes[name])
            for name, part in zip(self.shapes, parts)
        }

    def initial_weights(self, counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return small random weights, with output biases initialised to the unigram distribution."""
        num_params = sum(map(math.prod, self.shapes.values()))
        flat = np.random.default_rng(seed).normal(0, 0.1, num_params).astype(np.float32)
        weights = self.matrices(flat)
        class_counts = np.add.reduceat(counts, self.class_bounds[:-1])
        weights["classes"][:, -1] = np.log(class_counts / class_counts.sum())
        weights["words"][:, -1] = np.log(
            counts / class_counts.repeat(np.diff(self.class_bounds))
        )
        return flat


class GruNetwork:
    """A GRU backed by a flat weight vector, which may be updated in place."""

    def __init__(self, layout: NetworkLayout, flat: np.ndarray) -> None:
        self.layout = layout
        self.flat = flat
        self._weights = layout.matrices(flat)
        self._class_of = offsets_to_row_indices(np.array(layout.class_bounds)).astype(
            np.uint16
        )

    def blank_states(self, *batch: int) -> np.ndarray:
        """Return zero hidden states, each with a trailing constant 1 for the bias term."""
        states = np.zeros(
            (*batch[:-1], self.layout.hidden + 1, batch[-1]), self.flat.dtype
        )
        states[..., -1, :] = 1
        return states

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each `END`-terminated token sequence.

        Sequences are batched longest first and processed one window of time steps at a time. Hidden
        states carry across windows, so each result is independent of other sequences and window size.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        window_starts = (
            np.flatnonzero(
                np.diff(lengths_to_offsets(batch_sizes)[:-1] // _SCORED_TOGETHER)
            )
            + 1
        )
        inputs = np.roll(tokens, 1)
        state = self.blank_states(len(order))
        totals = 0

        for steps in np.split(np.arange(lengths[0]), window_starts):
            seq_indices = ranges(np.zeros_like(steps), batch_sizes[steps])
            positions = starts[seq_indices] + np.repeat(steps, batch_sizes[steps])
            input_projs = (
                self._weights["input"]
                @ self._weights["embedding"].take(inputs[positions], 0).T
            )
            states = self.blank_states(len(positions))
            bounds = lengths_to_offsets(batch_sizes[steps]).tolist()
            for start, end in zip(bounds, bounds[1:]):
                states[:-1, start:end] = self._step(
                    state[:, : end - start], input_projs[:, start:end]
                )[0]
                state = states[:, start:end]
            log_probs, _ = self._predict(states, tokens[positions])
            totals = totals + np.bincount(order[seq_indices], log_probs, len(order))
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Backpropagate through one window of token ids, shaped (steps, batch size), starting at `state`.

        Returns the summed loss, its gradient and the hidden state to carry into the next window.
        """
        weights, hidden, (num_steps, batch_size) = (
            self._weights,
            self.layout.hidden,
            inputs.shape,
        )
        embedded = weights["embedding"].take(inputs, 0)
        input_projs = weights["input"] @ embedded.transpose(0, 2, 1)
        carry_mask = (inputs != END).astype(state.dtype)
        h_prev = self.blank_states(num_steps, batch_size)
        h_next = self.blank_states(num_steps, batch_size)
        gates = []
        for step in range(num_steps):
            np.multiply(state[:-1], carry_mask[step], out=h_prev[step, :-1])
            h_next[step, :-1], *activations = self._step(
                h_prev[step], input_projs[step]
            )
            state = h_next[step]
            gates.append(activations)

        flat_grad = np.zeros_like(self.flat)
        grads = self.layout.matrices(flat_grad)
        log_probs, d_h_next = self._predict(np.hstack(h_next), targets.ravel(), grads)
        d_h_next = d_h_next[:-1].reshape(hidden, num_steps, batch_size)
        d_input_projs = np.empty_like(input_projs)
        d_state = 0
        for step in reversed(range(num_steps)):
            (update, reset, candidate, recurrent_term), d_proj = (
                gates[step],
                d_input_projs[step],
            )
            d_state = d_state + d_h_next[:, step]
            d_gated = d_state * update
            d_candidate = d_gated * (1 - candidate * candidate)
            d_proj[:hidden] = d_gated * (1 - update) * (candidate - h_prev[step, :-1])
            d_proj[-hidden:] = d_candidate * reset
            d_proj[hidden:-hidden] = d_proj[-hidden:] * (1 - reset) * recurrent_term
            grads["recurrent"] += d_proj @ h_prev[step].T
            d_state = (
                d_state - d_gated + weights["recurrent"].T[:-1] @ d_proj
            ) * carry_mask[step]
            # The reset gate scales only the candidate's recurrent term, not its input term.
            d_proj[-hidden:] = d_candidate

        grads["input"] += (d_input_projs @ embedded).sum(0)
        token_ids = inputs.ravel().astype(np.intp)
        for unit, d_unit in enumerate(np.hstack(weights["input"].T @ d_input_projs)):
            grads["embedding"][:, unit] = np.bincount(
                token_ids, d_unit, len(self._class_of)
            )
        return -float(log_probs.sum()), flat_grad, state

    def _step(
        self, state: np.ndarray, input_proj: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, followed by the activations needed for backpropagation."""
        hidden = self.layout.hidden
        recurrent_proj = self._weights["recurrent"] @ state
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[:-hidden] + recurrent_proj[:-hidden])
        )
        update = gates[:hidden]
        reset = gates[hidden:]
        recurrent_term = recurrent_proj[-hidden:]
        candidate = np.tanh(input_proj[-hidden:] + reset * recurrent_term)
        return (
            state[:-1] + update * (candidate - state[:-1]),
            update,
            reset,
            candidate,
            recurrent_term,
        )

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        grads: dict[str, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, if `grads` is given, the loss gradient for `states`."""
        classes = self._class_of[targets]
        bounds = self.layout.class_bounds
        weights = self._weights
        grad = grads and grads["classes"]
        log_probs, d_states = _softmax(weights["classes"], states, classes, grad)

        order = np.argsort(classes, kind="stable")
        class_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(bounds) - 1)
        ).tolist()
        states = states.take(order, 1)
        targets = targets[order]
        parts = []
        for start, end, start_id, end_id in zip(
            class_offsets, class_offsets[1:], bounds, bounds[1:]
        ):
            if start < end:
                word_weights = weights["words"][start_id:end_id]
                grad = grads and grads["words"][start_id:end_id]
                parts.append(
                    _softmax(
                        word_weights,
                        states[:, start:end],
                        targets[start:end] - start_id,
                        grad,
                    )
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs += np.concatenate([part for part, _ in parts])[inverse_order]
        if grads:
            d_states += np.hstack([part for _, part in parts]).take(inverse_order, 1)
        return log_probs, d_states


def truncated_gradients(
    network: GruNetwork, tokens: np.ndarray, batch_size: int, window_size: int
) -> Iterator[np.ndarray]:
    """Run truncated BPTT over `batch_size` parallel token streams, yielding each window's mean gradient.

    The hidden state carries from one window to the next, but gradients do not cross the boundary.
    The last stream is padded by wrapping around to the start of `tokens`.
    """
    num_steps = math.ceil(len(tokens) / batch_size)
    inputs, targets = (
        np.resize(ids, (batch_size, num_steps)).T
        for ids in (np.roll(tokens, 1), tokens)
    )
    state = network.blank_states(batch_size)
    for start in range(0, num_steps, window_size):
        window = slice(start, start + window_size)
        _, gradient, state = network.gradient(
            inputs[window].copy(), targets[window].copy(), state
        )
        yield gradient / (batch_size * window_size)


def _softmax(
    weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grad: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    logits = weights @ states
    logits -= logits.max(0)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    log_probs = logits.ravel()[target_indices]
    probs = np.exp(logits, out=logits)
    totals = probs.sum(0)
    log_probs -= np.log(totals)
    if grad is None:
        return log_probs, None
    probs *= 1 / totals
    probs.ravel()[target_indices] -= 1
    grad += probs @ states.T
    return log_probs, weights.T @ probs
