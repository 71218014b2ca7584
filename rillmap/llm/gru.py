"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), in numpy.

Inputs and targets are *units*, where unit u is member `u % UNITS_PER_CLASS` of class `u // UNITS_PER_CLASS`. Predicting
the class and then the member takes `NUM_CLASSES + UNITS_PER_CLASS` outputs per token instead of their product.
Sequences are packed into the rows of a batch; arrays are indexed by `[step, batch]` or `[feature, step, batch]`.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rillmap.llm.adam import Adam, get_layer_views, zero_weights
from rillmap.llm.arrays import list_sums, concat_ranges

NUM_CLASSES = 32
UNITS_PER_CLASS = 32
NUM_UNITS = NUM_CLASSES * UNITS_PER_CLASS

# Backpropagation through time is truncated to this many steps. The hidden state carries over to the end of a sequence.
WINDOW_STEPS = 16

_MAX_BATCH_SIZE = 512
_START_UNIT = NUM_UNITS
_IGNORE_INDEX = -1


@dataclass(frozen=True)
class Window:
    """Consecutive time steps of a batch. Each input is the unit before its target, or `_START_UNIT` if there is none."""

    inputs: np.ndarray
    targets: np.ndarray


class Gru:
    """A GRU language model: its weights, forward pass and backward pass."""

    def __init__(self, hidden_size: int, weights: np.ndarray | None = None) -> None:
        # The last column of `reading` (the input projection), `classes` and `members` is the bias.
        self._shapes = {
            "embedding": (hidden_size, NUM_UNITS + 1),
            "reading": (3 * hidden_size, hidden_size + 1),
            "recurrence": (3 * hidden_size, hidden_size),
            "classes": (NUM_CLASSES, hidden_size + 1),
            "members": (NUM_CLASSES, UNITS_PER_CLASS, hidden_size + 1),
        }
        self.hidden, self.weights = hidden_size, (
            zero_weights(self._shapes) if weights is None else weights.copy()
        )
        self.layers = get_layer_views(self.weights, self._shapes)

    def __reduce__(self) -> tuple:
        return Gru, (self.hidden, self.weights)

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, hidden_size: int, seed: int
    ) -> "Gru":
        """Initialize an untrained model that predicts the unigram distribution regardless of context."""
        model = cls(hidden_size)
        rng = np.random.default_rng(seed)
        layers = model.layers
        by_class = np.maximum(frequencies, 1e-12).reshape(NUM_CLASSES, UNITS_PER_CLASS)
        layers.embedding[:] = rng.normal(0, 0.5, layers.embedding.shape)
        layers.reading[:, :-1], layers.recurrence[:] = rng.normal(
            0, hidden_size**-0.5, (2, *layers.recurrence.shape)
        )
        # Use increasing update gate biases so that the hidden state retains information over a range of timescales.
        layers.reading[:hidden_size, -1] = np.linspace(-1, 2, hidden_size)
        layers.classes[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        layers.members[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return model

    def log_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence of units. Sequences must be non-empty."""
        lengths = np.diff(offsets)
        batch_size = int(np.clip(len(units) // lengths.max(), 1, _MAX_BATCH_SIZE))
        starts, steps = _pack_sequences(lengths, batch_size)
        positions = concat_ranges(starts, lengths)
        state = self.fresh_state(batch_size)
        log_probs = []
        for window in _iter_windows(units, offsets, positions, batch_size, steps):
            states, _ = self._recur(window.inputs, state)
            log_probs.append(self._predict(states, window.targets))
            state = states[:-1, -1]
        return list_sums(
            np.concatenate(log_probs).T.ravel()[positions].astype(np.float64), offsets
        )

    def learn(
        self,
        units: np.ndarray,
        offsets: np.ndarray,
        optimizer: Adam,
        learning_rate: float,
        min_updates: int = 128,
    ) -> None:
        """Train for one epoch with truncated BPTT. Sequences are concatenated and split into equal-length batch rows."""
        batch_size = int(
            np.clip(len(units) // (WINDOW_STEPS * min_updates), 8, _MAX_BATCH_SIZE)
        )
        steps = -(-len(units) // batch_size)
        state = self.fresh_state(batch_size)
        for window_idx, window in enumerate(
            _iter_windows(units, offsets, slice(len(units)), batch_size, steps)
        ):
            _, gradient, state = self.gradient(window, state)
            optimizer.step(
                gradient, learning_rate * (1 - 0.9 * window_idx * WINDOW_STEPS / steps)
            )

    def fresh_state(self, batch_size: int) -> np.ndarray:
        """Return the all-zero initial hidden state."""
        return np.zeros((self.hidden, batch_size), self.weights.dtype)

    def gradient(
        self, window: Window, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss over one window, its gradient, and the final hidden state."""
        layers = self.layers
        size = self.hidden
        flat_grads = np.zeros_like(self.weights)
        grads = get_layer_views(flat_grads, self._shapes)
        states, cache = self._recur(window.inputs, state)
        d_states = np.empty_like(states[:-1])
        loss = -self._predict(states, window.targets, grads, d_states).sum()

        d_hidden = self.fresh_state(state.shape[1])
        d_gates = np.empty((3 * size, state.shape[1]), flat_grads.dtype)
        d_update = d_gates[:size]
        d_reset = d_gates[size : 2 * size]
        d_candidate = d_gates[2 * size :]
        d_inputs = np.empty_like(d_states)
        for step, (embedded, state_mask, prev_state, gates, gated_hidden) in reversed(
            list(enumerate(cache))
        ):
            update = gates[:size]
            reset = gates[size : 2 * size]
            candidate = gates[2 * size :]
            d_hidden += d_states[:, step]
            d_candidate_out = d_hidden * (1 - update)
            np.multiply(
                d_candidate_out, (prev_state - candidate) * update, out=d_update
            )
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, gated_hidden * (1 - reset), out=d_reset)
            d_gates[: 2 * size] *= 2
            grads.reading += d_gates @ embedded.T
            np.matmul(layers.reading[:, :-1].T, d_gates, out=d_inputs[:, step])
            d_candidate *= reset
            grads.recurrence += d_gates @ prev_state.T
            d_hidden = (d_hidden * update + layers.recurrence.T @ d_gates) * state_mask
        inputs = window.inputs.ravel().astype(np.intp)
        for grad_row, d_feature in zip(grads.embedding, d_inputs):
            grad_row[:] = np.bincount(inputs, d_feature.ravel(), NUM_UNITS + 1)
        return loss / inputs.size, flat_grads / inputs.size, states[:-1, -1]

    def _recur(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """Run the forward pass. Return each step's state, with a bias feature of 1 appended, and the backprop cache."""
        layers, size = self.layers, self.hidden
        embedded, states = np.empty((2, size + 1, *inputs.shape), state.dtype)
        layers.embedding.take(inputs, axis=1, out=embedded[:-1], mode="clip")
        embedded[-1] = states[-1] = 1
        cache = []
        for step, state_mask in enumerate((inputs != _START_UNIT).astype(state.dtype)):
            prev_state = state * state_mask
            gates = layers.reading @ embedded[:, step]
            hidden_proj = layers.recurrence @ prev_state
            sigmoid_gates = gates[: 2 * size]
            candidate = gates[2 * size :]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            sigmoid_gates += hidden_proj[: 2 * size]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            gated_hidden = sigmoid_gates[size:] * hidden_proj[2 * size :]
            candidate += gated_hidden
            np.tanh(candidate, out=candidate)
            states[:-1, step] = state = candidate + sigmoid_gates[:size] * (
                prev_state - candidate
            )
            cache.append(
                (embedded[:, step], state_mask, prev_state, gates, gated_hidden)
            )
        return states, cache

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads=None, d_states=None
    ) -> np.ndarray:
        """Return each target's log-probability. If `grads` and `d_states` are given, write loss gradients to them."""
        layers, count = self.layers, targets.size
        order = np.argsort(
            (targets.ravel() // UNITS_PER_CLASS).astype(np.int8), kind="stable"
        )
        num_padded = np.count_nonzero(targets == _IGNORE_INDEX)
        valid_idx = order[num_padded:]
        classes, members = np.divmod(
            targets.ravel()[valid_idx].astype(np.intp), UNITS_PER_CLASS
        )
        offsets = np.searchsorted(classes, np.arange(NUM_CLASSES + 1)).tolist()
        class_slices = [
            (class_id, slice(*offsets[class_id : class_id + 2]))
            for class_id in range(NUM_CLASSES)
            if offsets[class_id] < offsets[class_id + 1]
        ]

        features = states.reshape(-1, count).take(valid_idx, axis=1, mode="clip")
        class_logits = layers.classes @ features
        member_logits = np.empty((UNITS_PER_CLASS, len(valid_idx)), states.dtype)
        for class_id, columns in class_slices:
            np.matmul(
                layers.members[class_id],
                features[:, columns],
                out=member_logits[:, columns],
            )
        log_probs = np.zeros(count, states.dtype)
        compute_grad = grads is not None
        log_probs[valid_idx] = _log_softmax(
            class_logits, classes, compute_grad
        ) + _log_softmax(member_logits, members, compute_grad)
        if compute_grad:
            d_features = np.zeros((self.hidden, count), states.dtype)
            d_valid = np.matmul(
                layers.classes[:, :-1].T, class_logits, out=d_features[:, num_padded:]
            )
            grads.classes[:] = class_logits @ features.T
            for class_id, columns in class_slices:
                grads.members[class_id] = (
                    member_logits[:, columns] @ features[:, columns].T
                )
                d_valid[:, columns] += (
                    layers.members[class_id, :, :-1].T @ member_logits[:, columns]
                )
            inverse_order = np.empty(count, np.intp)
            inverse_order[order] = np.arange(count)
            d_features.take(
                inverse_order, axis=1, out=d_states.reshape(-1, count), mode="clip"
            )
        return log_probs.reshape(targets.shape)


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return each column's target log-probability. Always overwrites `logits`, with the gradient if `compute_grad`."""
    target_idx = targets * logits.shape[1] + np.arange(logits.shape[1])
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_idx)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits.ravel()[target_idx] -= 1
    return target_logits - np.log(sum_exp)


def _pack_sequences(lengths: np.ndarray, batch_size: int) -> tuple[np.ndarray, int]:
    """Assign each sequence, longest first, to the shortest batch row. Return flat start offsets and the row length."""
    heap = [(0, row) for row in range(batch_size)]
    assignments = np.empty((len(lengths), 2), np.int64)
    for seq_idx in np.argsort(-lengths, kind="stable"):
        assignments[seq_idx] = row_length, row = heap[0]
        heapq.heapreplace(heap, (row_length + int(lengths[seq_idx]), row))
    steps = max(heap)[0]
    return assignments[:, 1] * steps + assignments[:, 0], steps


def _iter_windows(
    units: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray | slice,
    batch_size: int,
    steps: int,
) -> Iterator[Window]:
    prev_units = np.roll(units, 1)
    prev_units[offsets[:-1]] = _START_UNIT
    inputs = np.full((batch_size, steps), _START_UNIT, np.int16)
    targets = np.full((batch_size, steps), _IGNORE_INDEX, np.int16)
    inputs.ravel()[positions], targets.ravel()[positions] = prev_units, units
    for step in range(0, steps, WINDOW_STEPS):
        yield Window(
            *(
                matrix[:, step : step + WINDOW_STEPS].T.copy()
                for matrix in (inputs, targets)
            )
        )
