"""An n-gram model represented as a weighted automaton with failure arcs.

Follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models" (2003). Each state is a history seen in training, and each arc is a token seen after it.
If a state has no arc for a token, its failure arc backs off by dropping the oldest history token.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

END = 0
ROOT = 0
LANE_TOKENS = 32


class Grams(NamedTuple):
    """The sorted distinct n-grams of one order. ``prefix`` indexes into the (n-1)-grams."""

    prefix: np.ndarray
    token: np.ndarray
    count: np.ndarray


class SmoothingConfig(NamedTuple):
    """Parameters for interpolating each history with the next lower-order model.

    For a history seen c times, the lower order gets a pseudo-count of ``strength * c ** growth``.
    This approximates the number of distinct tokens in c observations, as in Witten-Bell smoothing.
    """

    strength: float = 8.0
    growth: float = 0.7


def count_grams(tokens: np.ndarray, count_mask: np.ndarray, order: int) -> list[Grams]:
    """Return the n-grams of ``END``-terminated texts, counted only where ``count_mask`` is true.

    ``END`` also marks the start of a text, and n-grams never cross a text boundary.
    """
    vocab_size = int(tokens.max()) + 1
    unigram_counts = np.bincount(tokens[count_mask], minlength=vocab_size)
    levels = [
        Grams(np.zeros(vocab_size, np.int64), np.arange(vocab_size), unigram_counts)
    ]
    prefix_ids = np.roll(tokens, 1)
    for length in range(2, order + 1):
        has_prefix = prefix_ids >= 0
        keys = (prefix_ids * vocab_size + tokens)[has_prefix]
        unique_keys, counts = np.unique(keys, return_counts=True)
        skipped_keys, skipped_counts = np.unique(
            keys[~count_mask[has_prefix]], return_counts=True
        )
        counts[np.searchsorted(unique_keys, skipped_keys)] -= skipped_counts
        levels.append(Grams(*np.divmod(unique_keys, vocab_size), counts))
        if length < order:
            prefix_ids[has_prefix] = np.searchsorted(unique_keys, keys)
            prefix_ids[tokens == END] = -1
            prefix_ids = np.roll(prefix_ids, 1)
    return levels


class Automaton:
    """An automaton over the given n-grams, weighted by their corpus-wide counts.

    The root has an arc for every token, with probability ``(count + 1) / unigram_total``.
    """

    def __init__(
        self, levels: Sequence[Grams], unigram_total: int, smoothing: SmoothingConfig
    ):
        self.order = len(levels)
        self.size = len(levels[0].token)
        self.failures = np.array([ROOT])
        self.failure_weights = np.zeros(1)
        self.arcs = levels[0].token
        self.weights = np.log10((levels[0].count + 1) / unigram_total)
        self.targets = np.full(self.size, ROOT)
        self.start = ROOT
        arc_ids = np.arange(self.size)
        for histories, ngrams in zip(levels, levels[1:], strict=False):
            priors = smoothing.strength * histories.count**smoothing.growth
            state_ids = self._add_states(histories, arc_ids, priors)
            arc_ids = self._add_arcs(ngrams, state_ids, histories.count, priors)

    def follow(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token and return the next states and log10 path weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_keys = states[pending] * self.size + tokens[pending]
            # Sort the keys to improve cache locality across consecutive binary searches.
            order = np.argsort(arc_keys)
            pending = pending[order]
            arc_keys = arc_keys[order]
            arc_ids = np.searchsorted(self.arcs, arc_keys, "right") - 1
            has_arc = self.arcs[arc_ids] == arc_keys
            matched = pending[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.weights[arc_ids[has_arc]]
            states[matched] = self.targets[arc_ids[has_arc]]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one left-to-right pass.

        Tokens are processed in vectorized lanes. A state depends on at most the last ``order - 1``
        tokens, so each lane first replays those as a warm-up to reach its initial state.
        """
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        n_warmup = self.order - 1
        padded = np.pad(tokens, (n_warmup, LANE_TOKENS), constant_values=END)
        states = np.full(len(lane_starts), self.start)
        weights = np.empty((n_warmup + LANE_TOKENS, len(lane_starts)))
        for step in range(n_warmup + min(LANE_TOKENS, len(tokens))):
            states, weights[step] = self.follow(states, padded[lane_starts + step])
        return weights[n_warmup:].T.ravel()[: len(tokens)]

    def _add_states(
        self, ngrams: Grams, arc_ids: np.ndarray, priors: np.ndarray
    ) -> np.ndarray:
        """Add a state per observed n-gram, backing off to the previous target of its arc."""
        is_first_level = len(self.failures) == 1
        observed = np.flatnonzero(
            (ngrams.count > 0) & (is_first_level | (ngrams.token != END))
        )
        state_ids = np.full(len(ngrams.count), ROOT)
        state_ids[observed] = len(self.failures) + np.arange(len(observed))
        backoff_mass = priors[observed] / (ngrams.count[observed] + priors[observed])
        self.failures = np.append(self.failures, self.targets[arc_ids[observed]])
        self.failure_weights = np.append(self.failure_weights, np.log10(backoff_mass))
        self.targets[arc_ids[observed]] = state_ids[observed]
        self.start = self.targets[END]
        return state_ids

    def _add_arcs(
        self,
        ngrams: Grams,
        state_ids: np.ndarray,
        history_counts: np.ndarray,
        priors: np.ndarray,
    ) -> np.ndarray:
        """Add an arc per observed n-gram from its history's state, keeping the arcs sorted."""
        observed = np.flatnonzero(ngrams.count)
        prefixes = ngrams.prefix[observed]
        tokens = ngrams.token[observed]
        backoff_arcs = np.searchsorted(
            self.arcs, self.failures[state_ids][prefixes] * self.size + tokens
        )
        counts = (
            ngrams.count[observed] + priors[prefixes] * (10**self.weights)[backoff_arcs]
        )
        arc_ids = len(self.arcs) + np.cumsum(ngrams.count > 0) - 1
        totals = (history_counts + priors)[prefixes]
        self.arcs = np.append(self.arcs, state_ids[prefixes] * self.size + tokens)
        self.weights = np.append(self.weights, np.log10(counts / totals))
        self.targets = np.append(self.targets, self.targets[backoff_arcs])
        return arc_ids
