"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark 2003).

Each state is a history seen in training, and each arc is a token observed after it. Any other token
follows the failure arc, backing off to the history without its oldest token. Smoothing uses a
Dirichlet prior (MacKay and Peto 1995), which needs only raw counts:

    P(w | h) = (c(h w) + prior * P(w | h')) / (c(h) + prior)      P(w) = (c(w) + 1) / (N + V + 1)

The failure arc of h therefore has weight prior / (c(h) + prior), and the root has a self-loop for
out-of-vocabulary tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from landledger.llm.words import combine_hashes

# End-of-text label. It also serves as the initial history of the next text.
END = 0

_ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Tokens:
    """A batch of ``END``-terminated texts as a single label stream, with the hash of each label."""

    labels: np.ndarray
    hashes: np.ndarray

    def ngrams(self, max_order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram end positions and hashes for each order from 1 to ``max_order``."""
        token_hashes = keys = self.hashes[self.labels]
        is_valid = np.ones(len(token_hashes), bool)
        for order in range(1, max_order + 1):
            if order > 1:
                keys = combine_hashes(np.roll(keys, 1), token_hashes)
            if order > 2:
                is_valid = is_valid & np.roll(self.labels != END, order - 2)
            yield np.flatnonzero(is_valid), keys[is_valid]


class Automaton:
    """The states and arcs of the corpus model reachable from ``tokens``, with log10 weights.

    ``counts`` holds, per order, the training counts of the distinct n-grams in ``tokens``, sorted
    by hash. ``root_mass`` is N + V + 1.
    """

    def __init__(
        self, tokens: Tokens, counts: Sequence[np.ndarray], root_mass: int, prior: float
    ):
        self._n_labels = len(tokens.hashes)
        self._history_tokens = len(counts) - 1
        # Node 0 is the root. Every other node is an n-gram, acting as a state and its incoming arc.
        count = np.concatenate([[0], *counts]).astype(np.float64)
        probability = np.full(len(count), 1 / root_mass)
        source, label, target, suffix = np.zeros((4, len(count)), np.int64)
        prev_node_at = np.full(len(tokens.labels), _ROOT)
        offset = 1
        for order, (ends, keys) in enumerate(tokens.ngrams(len(counts)), 1):
            nodes = offset + np.arange(len(counts[order - 1]))
            node_at = np.full(len(tokens.labels), _ROOT)
            node_at[ends] = offset + np.unique(keys, return_inverse=True)[1]
            positions = np.zeros(len(nodes), np.int64)
            positions[node_at[ends] - offset] = ends
            source[nodes], suffix[nodes] = (
                prev_node_at[positions - 1],
                prev_node_at[positions],
            )
            label[nodes] = tokens.labels[positions]
            if order == 1:
                probability[nodes] = (count[nodes] + 1) / root_mass
                target[nodes] = nodes if len(counts) > 1 else _ROOT
                self.token_counts = count[node_at]
            else:
                smoothed = count[nodes] + prior * probability[suffix[nodes]]
                probability[nodes] = smoothed / (count[source[nodes]] + prior)
                is_history = (order < len(counts)) & (label[nodes] != END)
                target[nodes] = np.where(is_history, nodes, target[suffix[nodes]])
            prev_node_at = node_at
            offset = offset + len(nodes)

        seen = np.flatnonzero(count)
        arc_keys = source[seen] * self._n_labels + label[seen]
        sort_indices = np.argsort(arc_keys)
        # The root's self-loop is a sentinel: no key matches it, and it keeps searches in bounds.
        arcs = np.append(seen[sort_indices], _ROOT)
        self._arc_keys = np.append(arc_keys[sort_indices], np.iinfo(np.int64).max)
        self._arc_targets = target[arcs]
        self._arc_weights = np.log10(probability[arcs])
        self._failure_targets = suffix
        self._failure_weights = np.log10(prior / (count + prior))

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, reading from left to right.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        few tokens, so each lane gets its initial state by warming up on the previous lane's tail.
        """
        n_warmup = self._history_tokens
        padded = np.concatenate(
            [np.full(n_warmup, END), labels, np.full(_LANE_TOKENS, END)]
        )
        starts = np.arange(0, len(labels), _LANE_TOKENS)
        states, weights = np.full(len(starts), _ROOT), []
        for step in range(n_warmup + _LANE_TOKENS):
            states, weight = self.read(states, padded[starts + step])
            weights.append(weight)
        return np.stack(weights[n_warmup:], axis=1).ravel()[: len(labels)]

    def read(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until each label matches, and return the next states and weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = states[pending] * self._n_labels + labels[pending]
            arcs = np.searchsorted(self._arc_keys, keys)
            found = self._arc_keys[arcs] == keys
            done = found | (states[pending] == _ROOT)
            selected_arcs = np.where(found, arcs, -1)[done]
            resolved, pending = pending[done], pending[~done]
            weights[resolved] += self._arc_weights[selected_arcs]
            states[resolved] = self._arc_targets[selected_arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, weights
