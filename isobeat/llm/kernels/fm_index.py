"""Bidirectional FM-index over a word list (Lam et al., 2009), with vectorized pattern search.

Words are concatenated into a cyclic text, each preceded by a delimiter. A pattern is represented
by its suffix array intervals in the forward and reversed texts. Extending the pattern at either
end narrows both intervals, so a search can switch direction at any step.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isobeat.llm.kernels.ragged import lengths_to_bounds, from_bytes

DELIMITER = 0
LEFT, RIGHT = -1, 1


class Searches(NamedTuple):
    """A batch of search states: query index, next text position (``place``) and both intervals."""

    query: np.ndarray
    place: np.ndarray
    rank: np.ndarray
    mirrored_rank: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray) -> "Searches":
        """Select searches by boolean mask or index array."""
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return self._make(field[indices] for field in self)

    def plus(self, others: Iterable["Searches"]) -> "Searches":
        """Concatenate this batch with ``others``."""
        return self._make(map(np.concatenate, zip(self, *others, strict=True)))


class WordIndex:
    """FM-index over distinct words sorted by code point, stored in ``text`` at offsets ``starts``.

    When a pattern matches a whole word and both delimiters, its ``rank`` is that word's index.
    """

    def __init__(self, words: pa.Array):
        utf32_bytes = from_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        self.lengths = pc.utf8_length(words).to_numpy()
        self.starts = lengths_to_bounds(self.lengths + 1)[:-1] + 1
        self.text = np.insert(symbols, lengths_to_bounds(self.lengths), DELIMITER)
        cyclic_text = self.text[:-1]
        self._sides = {
            LEFT: _WaveletMatrix(cyclic_text),
            RIGHT: _WaveletMatrix(cyclic_text[::-1]),
        }

    def begin(self, positions: np.ndarray) -> Searches:
        """Start an empty-pattern search at each text position."""
        zeros = np.zeros(len(positions), np.int32)
        return Searches(
            np.arange(len(positions)),
            positions,
            zeros,
            zeros,
            zeros + len(self.text) - 1,
        )

    def extend(self, searches: Searches, side: int) -> Searches:
        """Extend each pattern on ``side`` with its next symbol. Intervals may become empty."""
        ranges = self._sides[side].narrow(
            *_orient_ranges(searches[2:], side), self.text[searches.place]
        )
        return Searches(
            searches.query, searches.place + side, *_orient_ranges(ranges, side)
        )

    def replace(self, searches: Searches, side: int) -> Searches:
        """Like ``extend``, but branch on every substitution of the next symbol that has a match."""
        parents, symbols, ranges = self._sides[side].split(
            *_orient_ranges(searches[2:], side)
        )
        positions = searches.place[parents]
        branches = Searches(
            searches.query[parents], positions + side, *_orient_ranges(ranges, side)
        )
        return branches.take((symbols != DELIMITER) & (symbols != self.text[positions]))

    def finish(self, searches: Searches, side: int) -> Searches:
        """Extend searches through the next delimiter and return those that still match."""
        finished = []
        while len(searches.query):
            at_delimiter = self.text[searches.place] == DELIMITER
            searches = self.extend(searches, side)
            finished.append(searches.take((searches.size > 0) & at_delimiter))
            searches = searches.take((searches.size > 0) & ~at_delimiter)
        return searches.plus(finished)


def _orient_ranges(ranges: tuple, side: int) -> tuple:
    """Swap the forward and reverse ranks when extending right. Applying it twice is a no-op."""
    rank, other_rank, size = ranges
    return (rank, other_rank, size) if side == LEFT else (other_rank, rank, size)


class _WaveletMatrix:
    """Wavelet matrix (Claude et al., 2015) over the Burrows-Wheeler transform of a cyclic text.

    Each level partitions the symbols by one bit, most significant first, and stores prefix counts
    of zeros. Traversing the levels counts a symbol, and all smaller symbols, within an interval.
    """

    def __init__(self, cyclic_text: np.ndarray):
        symbols = cyclic_text[_build_suffix_array(cyclic_text) - 1]
        self.levels = []
        for bit in reversed(range(int(cyclic_text.max()).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self.levels.append((bit, lengths_to_bounds(is_zero).astype(np.int32)))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.shifts = lengths_to_bounds(np.bincount(cyclic_text)).astype(np.int32)
        self.shifts[symbols[run_starts]] -= run_starts

    def narrow(
        self,
        low: np.ndarray,
        other_low: np.ndarray,
        size: np.ndarray,
        symbols: np.ndarray,
    ) -> tuple:
        """Return the intervals after prepending one symbol to each pattern (backward search)."""
        for bit, zeros in self.levels:
            zeros_before = zeros[low]
            n_zeros = zeros[low + size] - zeros_before
            bit_value = symbols >> bit & 1
            low = zeros_before + bit_value * (zeros[-1] + low - 2 * zeros_before)
            other_low = other_low + bit_value * n_zeros
            size = n_zeros + bit_value * (size - 2 * n_zeros)
        return low + self.shifts[symbols], other_low, size

    def split(self, low: np.ndarray, other_low: np.ndarray, size: np.ndarray) -> tuple:
        """Return the pattern index, symbol and intervals for each symbol preceding a pattern."""
        parents, symbols = np.arange(len(low)), np.zeros(len(low), np.int32)
        for bit, zeros in self.levels:
            zeros_before = zeros[low]
            n_zeros = zeros[low + size] - zeros_before
            nonempty = np.flatnonzero(np.concatenate([n_zeros, size - n_zeros]))
            parents, symbols, low, other_low, size = (
                np.concatenate(children)[nonempty]
                for children in (
                    (parents, parents),
                    (symbols, symbols | 1 << bit),
                    (zeros_before, zeros[-1] + low - zeros_before),
                    (other_low, other_low + n_zeros),
                    (n_zeros, size - n_zeros),
                )
            )
        return parents, symbols, (low + self.shifts[symbols], other_low, size)


def _build_suffix_array(cyclic_text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a cyclic text of distinct words by prefix doubling."""
    keys, prefix_len = cyclic_text.astype(np.int64), 1
    while True:
        while (radix := int(keys.max()) + 1) < 2**31 and prefix_len < len(cyclic_text):
            keys = keys * radix + np.roll(keys, -prefix_len)
            prefix_len = 2 * prefix_len
        order = np.argsort(keys)
        ranks = lengths_to_bounds(np.diff(keys[order]) > 0)
        if ranks[-1] == len(cyclic_text) - 1:
            return order
        keys[order] = ranks
