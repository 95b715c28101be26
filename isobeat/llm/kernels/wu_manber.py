"""Search texts for sliding windows of benchmark items, using words as the alphabet.

The algorithm follows Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). To
vectorise it, the texts are split into lanes that advance together, each by its own shift.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from isobeat.llm.kernels.ragged import (
    lengths_to_bounds,
    list_sums,
    iter_chunks,
    concat_ranges,
    runs,
    to_lists,
)
from isobeat.llm.kernels.words import (
    NON_ALPHANUMERIC,
    CHUNK_BYTES,
    split_words,
    iter_text_chunks,
)

LANE_WORDS = 128
MAX_BLOCK_LENGTH = 3
PAIRS_PER_CHUNK = 2**20
WINDOWS_AT_ONCE = 2**17


class PatternTable:
    """The shift table and suffix buckets for the ``windows`` at the given ``starts``.

    The windows may be a view of the items' words and are not copied: patterns are referenced by
    start offset. Identical windows are deduplicated into one pattern, whose start offsets are
    delimited by consecutive ``bounds``.
    """

    def __init__(self, windows: np.ndarray, starts: np.ndarray):
        self.windows = windows
        self.width = windows.shape[1]
        self.block = min(MAX_BLOCK_LENGTH, (self.width + 1) // 2)
        self.slot_bits = min(26, (8 * len(starts) * self.width).bit_length())
        max_shift = self.width - self.block + 1
        self.shifts = np.full(
            2**self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        chunks = np.array_split(starts, len(starts) // WINDOWS_AT_ONCE + 1)
        for end, chunk in product(range(self.block, self.width + 1), chunks):
            self.shifts[self._slots(windows[chunk, end - self.block : end])] = (
                self.width - end
            )

        keys = np.concatenate([self._bucket_keys(windows[chunk]) for chunk in chunks])
        self.starts = starts[np.argsort(keys)]
        keys.sort()
        is_new = np.append(True, keys[1:] != keys[:-1])
        for same_key_idx in np.array_split(np.flatnonzero(~is_new), len(chunks)):
            current = windows[self.starts[same_key_idx]]
            previous = windows[self.starts[same_key_idx - 1]]
            is_new[same_key_idx] = (current != previous).any(axis=1)
        self.keys = keys[is_new]
        self.bounds = np.flatnonzero(np.append(is_new, True)).astype(starts.dtype)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match."""
        if len(symbols) < self.width:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        windows = sliding_window_view(symbols, self.width)
        starts = self.candidates(windows)
        keys = self._bucket_keys(windows[starts])
        first_patterns = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - first_patterns
        starts = np.repeat(starts, sizes)
        patterns = concat_ranges(first_patterns, sizes)
        is_match = (
            windows[starts] == self.windows[self.starts[self.bounds[patterns]]]
        ).all(axis=1)
        return starts[is_match], patterns[is_match]

    def candidates(self, windows: np.ndarray) -> np.ndarray:
        """Return the offsets of windows with a zero shift, whose last block may end a pattern."""
        last_blocks = windows[:, -self.block :]
        positions = np.arange(0, len(windows), LANE_WORDS)
        lane_ends = np.minimum(positions + LANE_WORDS, len(windows))
        candidate_starts = []
        while len(positions):
            shifts = self.shifts[self._slots(last_blocks[positions])]
            candidate_starts.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, lane_ends = (
                positions[positions < lane_ends],
                lane_ends[positions < lane_ends],
            )
        return np.concatenate(candidate_starts)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> (64 - self.slot_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Build keys from the suffix bucket and a prefix hash used to search within the bucket."""
        suffix = windows[:, -self.block :]
        prefix = windows[:, : -self.block]
        return self._slots(suffix) << 32 | _hash_rows(prefix) >> 32


class Matcher:
    """Searches texts for the windows of a bounded set of benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_size: int):
        self.item_ids = item_ids.drop_null().unique().sort()
        self.ranks = pc.index_in(item_ids, self.item_ids).fill_null(-1).to_numpy()
        split_chunks = [
            split_words(texts[chunk], NON_ALPHANUMERIC)
            for chunk in iter_text_chunks(texts)
        ]
        encoded = pa.chunked_array(
            [words for words, _ in split_chunks], "binary"
        ).combine_chunks()
        encoded = encoded.dictionary_encode()
        lengths = np.concatenate(
            [np.zeros(0, np.int64), *(np.diff(bounds) for _, bounds in split_chunks)]
        )
        self.vocabulary = encoded.dictionary
        self.bounds = lengths_to_bounds(lengths)
        widths = np.minimum(lengths, window_size)
        # Each width has its own table, so that short items do not shorten the others' shifts.
        self.tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            items = np.flatnonzero(widths == width)
            starts = concat_ranges(
                self.bounds[items], lengths[items] - width + 1
            ).astype(np.int32)
            windows = sliding_window_view(encoded.indices.to_numpy(), width)
            self.tables.append(PatternTable(windows, starts))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words``, ``n_hit``, ``hit_spans`` and sorted ``item_ids``."""
        # The vocabulary is rehashed for every chunk, so chunks should be at least as large as it.
        chunks = iter_text_chunks(texts, max(CHUNK_BYTES, self.vocabulary.nbytes))
        return pa.concat_arrays([self._search(texts[chunk]) for chunk in chunks])

    def _search(self, texts: pa.Array) -> pa.Array:
        words, bounds = split_words(texts, NON_ALPHANUMERIC)
        symbols = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(symbols), bool)
        pairs = [np.zeros(0, np.int64)]
        for table in self.tables:
            starts, patterns = table.search(symbols)
            rows = np.searchsorted(bounds, starts, "right") - 1
            in_bounds = starts + table.width <= bounds[rows + 1]
            for offset in range(table.width):
                is_hit[starts[in_bounds] + offset] = True
            rows, patterns = np.divmod(
                np.unique(rows[in_bounds] << 32 | patterns[in_bounds]), 2**32
            )
            counts = table.bounds[patterns + 1] - table.bounds[patterns]
            for chunk in iter_chunks(lengths_to_bounds(counts), PAIRS_PER_CHUNK):
                positions = table.starts[
                    concat_ranges(table.bounds[patterns[chunk]], counts[chunk])
                ]
                items = self.ranks[np.searchsorted(self.bounds, positions, "right") - 1]
                row_item_keys = np.repeat(rows[chunk], counts[chunk]) << 32 | items
                pairs.append(np.unique(row_item_keys[items >= 0]))
        rows, items = np.divmod(np.unique(np.concatenate(pairs)), 2**32)
        item_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        fields = {
            "n_words": np.diff(bounds),
            "n_hit": list_sums(is_hit, bounds, np.int64),
            "hit_spans": _hits_to_spans(is_hit, bounds),
            "item_ids": to_lists(self.item_ids.take(items), item_bounds),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes += column.astype(np.uint64)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _hits_to_spans(is_hit: np.ndarray, bounds: np.ndarray) -> pa.Array:
    starts, ends = runs(is_hit, bounds)
    span_bounds = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_lists(spans, span_bounds)
