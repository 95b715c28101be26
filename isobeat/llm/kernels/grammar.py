"""Re-Pair grammars (Larsson and Moffat, "Off-line Dictionary-based Compression", 2000).

Re-Pair replaces the most frequent pair of adjacent symbols with a new symbol until no pair
repeats. A replacement never increases the frequency of the pair at a gap, so a pair more frequent
than every pair overlapping it is guaranteed to be replaced. Each pass replaces all such pairs.
"""

import numpy as np
import pyarrow as pa

from isobeat.llm.kernels.ragged import lengths_to_bounds, concat_ranges

# Break ties by hash rather than text order, so each pass shrinks a long repeat along its full length.
HASH_MULTIPLIER = 0x9E3779B1


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive zero-based ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class Grammar:
    """Binary grammar for a batch of texts. The texts must use disjoint word ids.

    Gap ``i`` precedes word ``i``, and ``rule_at`` holds the rule whose two ``halves`` meet at that
    gap. Rule ``r`` has symbol id ``terminals + r``. The first ``repeated`` rules come from Re-Pair.
    The rest merge the remaining symbols into balanced trees, but never across a word pair that
    occurs only once in its text, since no repeated sequence can contain such a pair.
    """

    def __init__(self, word_ids: np.ndarray, bounds: np.ndarray):
        self.terminals, self.rules = len(word_ids), 0
        self.halves = np.zeros((len(word_ids), 2), np.int64)
        self.lengths = np.ones(2 * len(word_ids), np.int64)
        self.rule_at = np.full(len(word_ids) + 1, -1)
        self._ending = np.append(0, word_ids)
        self._starting = np.append(word_ids, 0)

        is_interior = np.ones(len(word_ids) + 1, bool)
        is_interior[bounds] = False
        gaps = mergeable_gaps = self._replace_pairs(np.flatnonzero(is_interior))
        while len(gaps):
            gaps = self._replace_pairs(gaps)
        self.repeated = self.rules

        gaps = mergeable_gaps[self.rule_at[mergeable_gaps] < 0]
        while len(gaps):
            is_selected = _mark_alternating(self._share_a_symbol(gaps))
            self._join(gaps[is_selected], np.arange(is_selected.sum()))
            gaps = gaps[~is_selected]

        merged_gaps = np.flatnonzero(self.rule_at >= 0)
        self._joints = merged_gaps[np.argsort(self.rule_at[merged_gaps])]
        self._joint_bounds = lengths_to_bounds(np.bincount(self.rule_at[merged_gaps]))

    def examples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per rule, the gap of one occurrence and the word count of each half."""
        left_lengths, right_lengths = self.lengths[self.halves[: self.rules]].T
        return self._joints[self._joint_bounds[:-1]], left_lengths, right_lengths

    def uses(self, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``rules`` and the gap for every occurrence of the given rules."""
        counts = np.diff(self._joint_bounds)[rules]
        gaps = self._joints[concat_ranges(self._joint_bounds[rules], counts)]
        return np.repeat(np.arange(len(rules)), counts), gaps

    def _replace_pairs(self, gaps: np.ndarray) -> np.ndarray:
        """Run one replacement pass and return the unmerged gaps whose pair may still repeat."""
        if not len(gaps):
            return gaps
        pair_ids = dense_ids(
            self._ending[gaps] * len(self.lengths) + self._starting[gaps]
        )
        overlaps = self._share_a_symbol(gaps)
        is_counted = _mark_alternating(overlaps & (pair_ids[1:] == pair_ids[:-1]))
        counts = np.bincount(pair_ids[is_counted])
        priority_diff = np.diff(
            (counts << 32 | np.arange(len(counts)) * HASH_MULTIPLIER & 0xFFFFFFFF)[
                pair_ids
            ]
        )
        should_replace = counts > 1
        should_replace[pair_ids[:-1][overlaps & (priority_diff > 0)]] = False
        should_replace[pair_ids[1:][overlaps & (priority_diff < 0)]] = False
        is_selected = is_counted & should_replace[pair_ids]
        self._join(
            gaps[is_selected], (np.cumsum(should_replace) - 1)[pair_ids[is_selected]]
        )
        return gaps[~is_selected & (counts > 1)[pair_ids]]

    def _share_a_symbol(self, gaps: np.ndarray) -> np.ndarray:
        return np.diff(gaps) == self.lengths[self._starting[gaps[:-1]]]

    def _join(self, gaps: np.ndarray, rule_offsets: np.ndarray) -> None:
        """Replace the pairs at ``gaps`` with new rules, numbered from 0 by ``rule_offsets``."""
        left = self._ending[gaps]
        right = self._starting[gaps]
        rules = self.rules + rule_offsets
        left_lengths = self.lengths[left]
        right_lengths = self.lengths[right]
        symbols = self.terminals + rules
        self.rule_at[gaps] = rules
        self.halves[rules] = np.column_stack([left, right])
        self.lengths[symbols] = left_lengths + right_lengths
        self._starting[gaps - left_lengths] = self._ending[gaps + right_lengths] = (
            symbols
        )
        self.rules += int(rule_offsets.max(initial=-1)) + 1


def _mark_alternating(is_linked: np.ndarray) -> np.ndarray:
    """Mark every other element in each chain of linked neighbours, starting with the first."""
    positions = np.arange(len(is_linked) + 1)
    chain_starts = np.maximum.accumulate(positions * np.append(True, ~is_linked))
    return (positions - chain_starts) & 1 == 0
