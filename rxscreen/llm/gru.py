"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Symbols are numbered by descending frequency and partitioned into classes. The network predicts the
next symbol's class and then the symbol within that class, which takes two small softmaxes instead
of a large one. A *window* is a matrix of symbols with one row per time step and one column per
sequence in the batch.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rxscreen.llm.learning import Adam, split_weights

BPTT_STEPS = 16
MAX_BATCH_SEQUENCES = 512
# Small inputs use a smaller batch size so that they still yield this many optimizer updates.
MIN_UPDATES = 64


class GRUWeights(NamedTuple):
    """Per-layer views of the flat weight vector. Gate order is update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_symbol: np.ndarray
    symbol_bias: np.ndarray


class GRUNetwork(NamedTuple):
    """A GRU language model. ``end`` is the end-of-document symbol; it resets the hidden state."""

    weights: np.ndarray
    class_offsets: np.ndarray
    n_hidden: int
    end: int

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        end_symbol: int,
        n_hidden: int,
        n_classes: int,
        seed: int,
    ) -> GRUNetwork:
        """Initialize a network that predicts the unigram distribution given by ``counts``.

        The counts must be positive and sorted in descending order.
        """
        cum_mass = np.cumsum(np.sqrt(counts))
        class_starts = np.searchsorted(
            cum_mass, np.arange(n_classes) * cum_mass[-1] / n_classes
        )
        network = cls(
            np.zeros(0), np.unique([*class_starts, len(counts)]), n_hidden, end_symbol
        )
        n_params = sum(np.prod(shape) for shape in network._shapes())
        network = network._replace(weights=np.zeros(n_params, np.float32))
        layers = network.layers()
        rng = np.random.default_rng(seed)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        for matrix in (layers.from_input, layers.from_state):
            matrix[:] = rng.normal(0, n_hidden**-0.5, matrix.shape)
        # Spread the update gate biases so that units start with both long and short time scales.
        layers.gate_bias[:n_hidden, 0] = np.linspace(-3, 1, n_hidden)
        class_counts = np.add.reduceat(counts, network.class_offsets[:-1])
        layers.class_bias[:, 0] = np.log(class_counts / counts.sum())
        layers.symbol_bias[:, 0] = np.log(counts / counts.sum())
        return network

    def layers(self, flat: np.ndarray | None = None) -> GRUWeights:
        """Return per-layer views of the weights, or of a same-sized vector such as the gradient."""
        return GRUWeights(
            *split_weights(self.weights if flat is None else flat, self._shapes())
        )

    def train(self, symbols: np.ndarray, optimizer: Adam, learning_rate: float) -> None:
        """Run one pass of truncated backpropagation through time over concatenated documents.

        Each sequence's hidden state carries over to its next window, but gradients stop at
        window boundaries.
        """
        batch_size = int(
            np.clip(len(symbols) // (BPTT_STEPS * MIN_UPDATES), 1, MAX_BATCH_SEQUENCES)
        )
        # Pad the last sequence by wrapping around to the start of the input.
        targets = np.resize(symbols, (batch_size, -(-len(symbols) // batch_size))).T
        inputs = np.resize(np.roll(symbols, 1), targets.T.shape).T
        state = np.zeros((self.n_hidden, batch_size), self.weights.dtype)
        for start in range(0, len(targets), BPTT_STEPS):
            window = slice(start, start + BPTT_STEPS)
            gradient = np.zeros_like(self.weights)
            _, state = self.read_window(
                inputs[window], targets[window], state, gradient
            )
            optimizer.step(gradient / (BPTT_STEPS * batch_size), learning_rate)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each document, without truncating its context."""
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), MAX_BATCH_SEQUENCES):
            active = longest_first[batch_start : batch_start + MAX_BATCH_SEQUENCES]
            n_done = 0
            state = np.zeros((self.n_hidden, len(active)), self.weights.dtype)
            while len(active := active[lengths[active] > n_done]):
                n_steps = min(
                    BPTT_STEPS * MAX_BATCH_SEQUENCES // len(active),
                    lengths[active[0]] - n_done,
                )
                steps = n_done + np.arange(n_steps)[:, None]
                idx = offsets[active] + np.minimum(steps, lengths[active] - 1)
                log_probs, state = self.read_window(
                    symbols[idx - 1], symbols[idx], state[:, : len(active)]
                )
                totals[active] += (log_probs * (steps < lengths[active])).sum(
                    axis=0, dtype=float
                )
                n_done += n_steps
        return totals

    def read_window(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass and return the target log-probabilities and the final hidden state.

        If ``gradient`` is given, the gradient of the negative log-likelihood is added to it.
        """
        params, h = self.layers(), self.n_hidden
        embedded = params.embedding.take(inputs, axis=0)
        gates = params.from_input @ embedded.transpose(0, 2, 1)
        state_mask = (inputs != self.end).astype(state.dtype)
        states = np.empty((*inputs.shape, h), state.dtype)
        cache = []
        for step, gate in enumerate(gates):
            prev_state = state * state_mask[step]
            recurrent = params.from_state @ prev_state
            gate += params.gate_bias
            sigmoid_gates = gate[: 2 * h]
            candidate = gate[2 * h :]
            np.tanh(0.5 * (sigmoid_gates + recurrent[: 2 * h]), out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            np.tanh(candidate + sigmoid_gates[h:] * recurrent[2 * h :], out=candidate)
            state = prev_state + sigmoid_gates[:h] * (candidate - prev_state)
            states[step] = state.T
            if gradient is not None:
                cache.append((prev_state, recurrent[2 * h :]))

        grads = None if gradient is None else self.layers(gradient)
        log_probs, d_outputs = self._predict(
            states.reshape(-1, h), targets.ravel(), params, grads
        )
        if grads is not None:
            d_outputs = d_outputs.reshape(states.shape)
            d_state = np.zeros_like(state)
            d_embedded = np.empty((h, *inputs.shape))
            for step in reversed(range(len(inputs))):
                (prev_state, recurrent), gate = cache[step], gates[step]
                update = gate[:h]
                reset = gate[h : 2 * h]
                candidate = gate[2 * h :]
                d_state = d_state + d_outputs[step].T
                d_gated = d_state * update
                d_candidate = d_gated * (1 - candidate * candidate)
                d_recurrent = d_candidate * reset
                d_update = d_gated * (candidate - prev_state) * (1 - update)
                d_reset = d_recurrent * recurrent * (1 - reset)
                d_gates = np.vstack([d_update, d_reset, d_candidate])
                grads.from_input[:] += d_gates @ embedded[step]
                grads.gate_bias[:, 0] += d_gates.sum(axis=1)
                d_embedded[:, step] = params.from_input.T @ d_gates
                d_gates[2 * h :] = d_recurrent
                grads.from_state[:] += d_gates @ prev_state.T
                d_state = (
                    d_state - d_gated + params.from_state.T @ d_gates
                ) * state_mask[step]
            input_ids = inputs.ravel().astype(np.intp)
            for unit, d_unit in enumerate(d_embedded):
                grads.embedding[:, unit] += np.bincount(
                    input_ids, d_unit.ravel(), len(params.embedding)
                )
        return log_probs.reshape(inputs.shape), state

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        params: GRUWeights,
        grads: GRUWeights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log-probabilities and, when training, each hidden state's gradient."""
        class_sizes = np.diff(self.class_offsets)
        classes = np.repeat(np.arange(len(class_sizes), dtype=np.int16), class_sizes)[
            targets
        ]
        order = np.argsort(classes, kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        classes = classes[order]
        log_probs = np.zeros(len(order), states.dtype)
        d_states = np.zeros_like(states)
        bounds = np.searchsorted(classes, np.arange(len(class_sizes) + 1)).tolist()
        for class_id, (start, end) in enumerate(pairwise(bounds)):
            if start == end:
                continue
            samples = slice(start, end)
            class_symbols = slice(*self.class_offsets[class_id : class_id + 2])
            for weight_name, bias_name, rows, labels in (
                ("to_class", "class_bias", slice(None), class_id),
                (
                    "to_symbol",
                    "symbol_bias",
                    class_symbols,
                    targets[samples] - class_symbols.start,
                ),
            ):
                logits = getattr(params, weight_name)[rows] @ states[samples].T
                logits += getattr(params, bias_name)[rows]
                logits -= logits.max(axis=0)
                label_idx = (labels, np.arange(end - start))
                log_probs[samples] += logits[label_idx]
                normalizer = np.exp(logits, out=logits).sum(axis=0)
                log_probs[samples] -= np.log(normalizer)
                if grads is not None:
                    logits /= normalizer
                    logits[label_idx] -= 1
                    getattr(grads, weight_name)[rows] += logits @ states[samples]
                    getattr(grads, bias_name)[rows, 0] += logits.sum(axis=1)
                    d_states[samples] += logits.T @ getattr(params, weight_name)[rows]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            None if grads is None else d_states.take(inverse_order, axis=0)
        )

    def _shapes(self) -> list[tuple[int, int]]:
        n = int(self.class_offsets[-1])
        c = len(self.class_offsets) - 1
        h = self.n_hidden
        return [
            (n, h),
            (3 * h, h),
            (3 * h, h),
            (3 * h, 1),
            (c, h),
            (c, 1),
            (n, h),
            (n, 1),
        ]
