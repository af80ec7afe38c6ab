"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Arrays are laid out as (time, direction, feature, window), so one matrix product advances both
directions of hundreds of windows by one time step.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from readerbase.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

OUTSIDE_TAG = 0
WINDOW_WIDTH = 128
# Adjacent windows overlap by twice this margin, so every character has left and right context.
# A long word that filled the whole margin would look like the start of a key.
WINDOW_MARGIN = 20
BATCH_WINDOWS = 24
# Constant for the first half of training, then decays linearly to zero.
LEARNING_RATE = 0.03

# ASCII characters use their code points as symbol ids. Two extra ids cover non-ASCII and padding.
_NON_ASCII, _PADDING = 128, 129
_WINDOWS_PER_PASS = 1000


class Tagger(NamedTuple):
    """Model weights. Tag 0 is ``OUTSIDE_TAG``; ``transitions[a, b]`` scores tag b after tag a."""

    embedding: np.ndarray
    recurrence: np.ndarray
    emission: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_tags: int, hidden_size: int, rng: np.random.Generator
    ) -> Tagger:
        """Initialise random weights, seeding the embeddings with character-class features."""
        chars = [*map(chr, range(_NON_ASCII)), "é", " "]
        predicates = (str.isalpha, str.isdigit, str.isspace, str.isupper)
        punctuation = ("@[]", ".", "-()+", '"=_')
        features = [
            [*(test(c) for test in predicates), *(c in p for p in punctuation)]
            for c in chars
        ]
        embedding = 2.0 * np.array(features) + rng.normal(0, 0.1, np.shape(features))
        recurrence = rng.normal(
            0, 0.2, (2, 4 * hidden_size, hidden_size + embedding.shape[1] + 1)
        )
        recurrence[:, 2 * hidden_size : 3 * hidden_size, -1] += 0.5
        emission = rng.normal(0, 0.3, (2, n_tags, hidden_size))
        weights = (
            embedding,
            recurrence,
            emission,
            np.zeros((n_tags, 1)),
            2.0 * np.eye(n_tags),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def spans(
        self, texts: Sequence[str], ignore_mask: np.ndarray
    ) -> list[tuple[int, int, int, int]]:
        """Return (text index, tag, start, end) for each tagged span outside ``ignore_mask``.

        Windows are decoded independently, and each character takes its tag from the window whose
        centre region contains it. Spans are merged across windows and labelled by majority vote.
        """
        symbols, lengths = encode_characters(texts)
        windows, text_ids, center_starts = split_into_windows(
            symbols, lengths, _PADDING
        )
        tags = np.zeros(windows.shape, np.uint8)
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            tags[batch] = self.best_paths(self.scores(windows[batch].T)[0]).T
        tags[split_into_windows(ignore_mask, lengths, True)[0]] = OUTSIDE_TAG
        window, column = np.nonzero(tags[:, WINDOW_MARGIN:-WINDOW_MARGIN])
        text_ids = text_ids[window]
        positions = center_starts[window] + column

        is_start = np.ones(len(positions), bool)
        is_start[1:] = (np.diff(positions) != 1) | (np.diff(text_ids) != 0)
        votes = np.zeros((is_start.sum(), len(self.transitions)), np.int64)
        np.add.at(
            votes, (np.cumsum(is_start) - 1, tags[window, column + WINDOW_MARGIN]), 1
        )
        columns = (
            text_ids[is_start],
            votes.argmax(axis=1),
            positions[is_start],
            positions[np.roll(is_start, -1)] + 1,
        )
        return list(zip(*(column.tolist() for column in columns)))

    def scores(
        self, symbols: np.ndarray, trace: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the emission scores, states, gates and cells.

        Gates and cells are retained for every step only if ``trace`` is set. The gate order is
        output, input, forget, candidate. Sigmoid gates use (1 + tanh z) / 2 = sigmoid(2z).
        """
        (n_steps, n_windows), hidden_size, dtype = (
            symbols.shape,
            self.emission.shape[2],
            self.bias.dtype,
        )
        # Each step's input is the previous output, the character embedding and a 1 for the bias.
        states = np.empty((n_steps + 1, 2, self.recurrence.shape[2], n_windows), dtype)
        states[0, :, :hidden_size], states[:, :, -1] = 0, 1
        states[:-1, 0, hidden_size:-1] = self.embedding.take(symbols, axis=0).transpose(
            0, 2, 1
        )
        states[:-1, 1, hidden_size:-1] = states[-2::-1, 0, hidden_size:-1]
        n_cached = n_steps if trace else 1
        gates = np.empty((n_cached, 2, 4, hidden_size, n_windows), dtype)
        cells = np.zeros((n_cached + 1, 2, hidden_size, n_windows), dtype)
        cell = cells[0]
        for step in range(n_steps):
            gate = gates[step % n_cached]
            np.matmul(self.recurrence, states[step], out=gate.reshape(2, -1, n_windows))
            sigmoid = np.tanh(gate, out=gate)[:, :3]
            sigmoid += 1
            sigmoid *= 0.5
            cell = np.multiply(cell, gate[:, 2], out=cells[step % n_cached + 1])
            cell += gate[:, 1] * gate[:, 3]
            np.multiply(
                gate[:, 0], np.tanh(cell), out=states[step + 1, :, :hidden_size]
            )
        scores = self.emission[0] @ states[1:, 0, :hidden_size]
        scores += self.emission[1] @ states[:0:-1, 1, :hidden_size]
        scores += self.bias
        return scores, states, gates, cells

    def best_paths(self, scores: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each window."""
        paths = np.zeros((len(scores), scores.shape[2]), np.uint8)
        if not len(candidates := np.flatnonzero(self._most_gain(scores) >= 0)):
            return paths
        best = scores[:, :, candidates]
        next_transition = 0
        for step in range(1, len(best)):
            best[step] += (best[step - 1][:, None] + self.transitions[:, :, None]).max(
                axis=0
            )
        for step in reversed(range(len(best))):
            paths[step, candidates] = tags = (best[step] + next_transition).argmax(
                axis=0
            )
            next_transition = self.transitions[:, tags]
        return paths

    def _most_gain(self, scores: np.ndarray) -> np.ndarray:
        """Return, per window, an upper bound on any span's score gain over the all-outside path.

        If the bound is negative, the Viterbi path is ``OUTSIDE_TAG`` throughout.
        """
        relative = self.transitions - self.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        enter = relative[0, 1:].max()
        stay = relative[1:, 1:].max()
        leave = relative[1:, 0].max()
        gains = scores[:, 1:].max(axis=1) - scores[:, OUTSIDE_TAG]
        for step in range(1, len(gains)):
            gains[step] += np.maximum(gains[step - 1] + stay, enter)
        gains[:-1] += leave
        return gains.max(axis=0)

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Tagger]:
        """Return the negative log-likelihood of the tags and its gradient for every weight."""
        scores, states, gates, cells = self.scores(symbols, trace=True)
        loss, d_scores, d_transitions = _crf_gradient(scores, self.transitions, tags)
        hidden_size = self.emission.shape[2]
        d_scores_bidir = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.emission.mT @ d_scores_bidir

        tanh_cells = np.tanh(cells[1:])
        d_output_d_cell = gates[:, :, 0] * (1 - tanh_cells**2)
        d_gates = 2 * gates * (1 - gates)
        d_gates[:, :, 3] = 1 - gates[:, :, 3] ** 2
        for gate, factor in enumerate(
            (tanh_cells, gates[:, :, 3], cells[:-1], gates[:, :, 1])
        ):
            d_gates[:, :, gate] *= factor
        d_gates_flat = d_gates.reshape(len(gates), 2, 4 * hidden_size, -1)
        recurrence_t = self.recurrence[:, :, :hidden_size].mT.copy()
        d_state = 0
        d_cell = 0
        for step in reversed(range(len(gates))):
            d_output = d_outputs[step] + d_state
            d_cell = d_cell + d_output * d_output_d_cell[step]
            d_gates[step, :, 0] *= d_output
            d_gates[step, :, 1:] *= d_cell[:, None]
            d_state = recurrence_t @ d_gates_flat[step]
            d_cell = d_cell * gates[step, :, 2]

        d_inputs = self.recurrence[:, :, hidden_size:-1].mT @ d_gates_flat
        d_features = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        d_embedding = [
            np.bincount(symbols.ravel(), d.ravel(), _PADDING + 1) for d in d_features
        ]
        return loss, Tagger(
            np.stack(d_embedding, axis=1).astype(scores.dtype),
            (d_gates_flat @ states[:-1].mT).sum(axis=0),
            (d_scores_bidir @ states[1:, :, :hidden_size].mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )


def train(
    texts: Sequence[str],
    tags: np.ndarray,
    n_tags: int,
    hidden_size: int,
    n_steps: int,
    seed: int,
) -> Tagger:
    """Train with Adam on mini-batches of windows. ``tags`` has one tag per character of all texts."""
    rng = np.random.default_rng(seed)
    symbols, lengths = encode_characters(texts)
    windows = split_into_windows(symbols, lengths, _PADDING)[0]
    labels = split_into_windows(tags, lengths, OUTSIDE_TAG)[0]
    if not len(windows):
        raise ValueError("there is no labelled text to learn from")
    tagger = Tagger.untrained(n_tags, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(array) for array in tagger] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(windows), size=BATCH_WINDOWS)
        _, gradient = tagger.gradient(windows[batch].T, labels[batch].T)
        grad_norm = np.sqrt(sum(np.square(array).sum() for array in gradient))
        lr = LEARNING_RATE * min(1, 2 * (1 - step / (n_steps + 1)))
        lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, m, v in zip(tagger, gradient, first_moments, second_moments):
            grad /= max(grad_norm, len(batch))
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-6)
    return tagger


def encode_characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbol ids of all texts, and the length of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return np.minimum(code_points, _NON_ASCII).astype(np.uint8), np.fromiter(
        map(len, texts), np.int64
    )


def split_into_windows(
    values: np.ndarray, lengths: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into overlapping windows whose centre regions tile the text.

    Return the windows, each window's text index, and the offset of its centre region in that text.
    """
    stride = WINDOW_WIDTH - 2 * WINDOW_MARGIN
    counts = -(-lengths // stride)
    text_ids = lengths_to_segment_ids(counts)
    center_starts = concat_ranges(0, counts) * stride
    # Pad each text by a full window so that its windows never overlap an adjacent text.
    offsets = lengths_to_offsets(lengths)
    padded = np.insert(values, np.repeat(offsets, WINDOW_WIDTH), pad_value)
    starts = (
        offsets[text_ids]
        + (text_ids + 1) * WINDOW_WIDTH
        + center_starts
        - WINDOW_MARGIN
    )
    return (
        np.lib.stride_tricks.sliding_window_view(padded, WINDOW_WIDTH)[starts],
        text_ids,
        center_starts,
    )


def _crf_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using scaled forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scale = np.empty_like(potentials[:, :1])
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    potentials /= scale
    for step in range(len(scores) - 1, 0, -1):
        potentials[step] *= backward[step]
        np.matmul(exp_transitions, potentials[step], out=backward[step - 1])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        scores.dtype
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = (forward[:-1] @ potentials[1:].mT).sum(axis=0) * exp_transitions
    loss = (
        np.log(scale).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    d_scores = forward * backward - one_hot
    d_transitions = expected_counts - observed_counts
    return loss, d_scores.astype(scores.dtype), d_transitions.astype(scores.dtype)
