"""Byte-pair encoding (BPE): repeatedly merge a word's lowest-ranked pair, leftmost first."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from isobeat.llm.kernels.ragged import from_bytes, to_lists

# Maximum word length for vectorized merging, which takes time quadratic in that length.
SHORT_WORD_BYTES = 48
NO_TOKEN = -1


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into a single int64 key."""
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class Merges:
    """BPE merge table: id per byte, sorted ``pairs`` with their ``ranks``, and merged id per rank."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_ids: np.ndarray

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token ids. Words must be non-empty."""
        data, bounds = from_bytes(words)
        lengths = np.diff(bounds)
        long_indices = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        long_encoded = [
            self._encode_one(data[bounds[i] : bounds[i + 1]]) for i in long_indices
        ]
        done_indices = [long_indices]
        encoded = [pa.array(long_encoded, pa.list_(pa.int32()))]

        # Each row is a word padded with NO_TOKEN at both ends. Each merge removes one column.
        max_width = min(lengths.max(initial=0), SHORT_WORD_BYTES)
        active_indices = long_indices[:0]
        ids = np.zeros((0, max_width + 2), np.int32)
        ranks = ids[:, 1:]
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_rows = np.full((len(new_indices), width + 2), NO_TOKEN, np.int32)
            new_rows[:, 1:-1] = self.byte_ids[
                data[bounds[new_indices, None] + np.arange(width)]
            ]
            active_indices = np.append(active_indices, new_indices)
            ids = np.vstack([ids, new_rows])
            ranks = np.vstack([ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])])
            is_done = ranks.min(axis=1) == len(self.merged_ids)
            done_indices.append(active_indices[is_done])
            final_ids = ids[is_done, 1:-1].ravel()
            encoded.append(to_lists(final_ids, np.arange(0, len(final_ids) + 1, width)))
            active_indices = active_indices[~is_done]
            ids, ranks = self._merge_once(ids[~is_done], ranks[~is_done])
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(done_indices)))

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_rows, n_pairs = ranks.shape
        rows = np.arange(n_rows)
        merge_pos = ranks.argmin(axis=1)
        merged = self.merged_ids[ranks[rows, merge_pos]]
        keep_mask = np.arange(n_pairs + 1) != merge_pos[:, None]
        ids = ids[keep_mask].reshape(n_rows, n_pairs)
        ranks = ranks[keep_mask[:, :-1]].reshape(n_rows, n_pairs - 1)
        ids[rows, merge_pos] = merged
        ranks[rows, merge_pos - 1] = self._rank(ids[rows, merge_pos - 1], merged)
        ranks[rows, merge_pos] = self._rank(merged, ids[rows, merge_pos + 1])
        return ids, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``len(merged_ids)`` if it has no merge rule."""
        keys = pair_keys(left, right)
        indices = np.searchsorted(self.pairs[:-1], keys)
        return np.where(
            self.pairs[indices] == keys, self.ranks[indices], len(self.merged_ids)
        )

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))

    def _encode_one(self, word: np.ndarray) -> list[int]:
        """Encode a single word of any length using a min-heap over a doubly linked list."""
        ids = [NO_TOKEN, *self.byte_ids[word].tolist(), NO_TOKEN]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        heap = []
        push_candidates(*range(1, len(word)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self.merged_ids[rank]), NO_TOKEN
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidates(prev_pos[pos], pos)
        return [token for token in ids if token != NO_TOKEN]
