"""A minimal acyclic transducer from words to lists of ids (Mihov and Maurel, 2001).

A lookup follows one arc per byte, and each arc emits zero or more ids. An id is emitted on the
earliest arc whose words all share it. Common suffixes then have identical arcs, which are merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isobeat.llm.kernels.ragged import (
    lengths_to_bounds,
    common_prefix_lengths,
    from_bytes,
    from_lists,
    concat_ranges,
    to_bytes,
    to_lists,
)

# This byte never occurs in valid UTF-8. It labels the arcs into the single final state.
WORD_END = b"\xff"
FINAL = 0
MASKS_PER_STATE = 4


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as flat, memory-mappable arrays. The last state is the start state.

    Each state has four 64-bit ``masks``, with a bit set for each byte that has an outgoing arc. A
    mask's arcs are stored contiguously, starting at its entry in ``first_arcs``. Each arc has a
    target state and an output, which is the index of a list of ids.
    """

    masks: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    output_ids: np.ndarray
    output_bounds: np.ndarray

    @classmethod
    def compile(cls, words: pa.Array, ids: pa.ListArray) -> "Transducer":
        """Build the minimal transducer for ``words``, a non-empty array without duplicates."""
        terminated_words = _append_word_end(words)
        order = pc.sort_indices(terminated_words)
        values, bounds = from_lists(ids.take(order))
        sources, labels, heights, starts, sizes = _build_trie(
            terminated_words.take(order), values, bounds
        )
        outputs, output_ids, output_bounds = _deduplicate_lists(
            values[concat_ranges(starts, sizes)], sizes
        )
        arcs, degrees = _merge_equivalent_states(sources, labels, outputs, heights)

        labels, outputs, targets = np.ascontiguousarray(arcs.T)
        slots = np.repeat(np.arange(len(degrees)) * MASKS_PER_STATE, degrees) + (
            labels >> 6
        )
        masks = np.zeros(len(degrees) * MASKS_PER_STATE, np.uint64)
        np.bitwise_or.at(masks, slots, _label_bitmask(labels))
        first_arcs = lengths_to_bounds(np.bitwise_count(masks)).astype(np.int32)
        return cls(masks, first_arcs, targets, outputs, output_ids, output_bounds)

    @property
    def states(self) -> int:
        """The number of states."""
        return len(self.masks) // MASKS_PER_STATE

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return whether each word was found, and its ids, which are valid only if it was."""
        data, bounds = from_bytes(_append_word_end(words))
        positions = bounds[:-1]
        states = np.full(len(words), self.states - 1)
        emitted = np.full(len(data), -1, np.int32)
        while len(positions):
            labels = data[positions]
            slots = states * MASKS_PER_STATE + (labels >> 6)
            bits = _label_bitmask(labels)
            masks = self.masks[slots]
            matched = np.flatnonzero(masks & bits)
            arcs = (self.first_arcs[slots] + np.bitwise_count(masks & (bits - 1)))[
                matched
            ]
            positions = positions[matched]
            states = self.targets[arcs]
            emitted[positions] = self.outputs[arcs]
            positions = positions[states != FINAL] + 1
            states = states[states != FINAL]
        id_lists = to_lists(self.output_ids, self.output_bounds).take(
            np.maximum(emitted, 0)
        )
        ids = to_lists(id_lists.flatten(), id_lists.offsets.to_numpy()[bounds])
        return emitted[bounds[1:] - 1] >= 0, ids


def _append_word_end(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(words, WORD_END, b"")


def _label_bitmask(labels: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (labels & 63).astype(np.uint64)


def _adjacent_prefix_lengths(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    lengths = np.diff(bounds)
    limits = np.minimum(lengths[:-1], lengths[1:])
    return np.append(
        0, common_prefix_lengths(values, bounds[:-2], bounds[1:-1], limits)
    )


def _build_trie(words: pa.Array, ids: np.ndarray, id_bounds: np.ndarray) -> np.ndarray:
    """Return the trie arcs of sorted words in breadth-first order, so arc k leads to node k + 1.

    The rows are the source node, label, target height, and the start and count of the output ids.
    """
    data, bounds = from_bytes(words)
    lengths = np.diff(bounds)
    id_counts = np.diff(id_bounds)
    byte_prefix_lengths = _adjacent_prefix_lengths(data, bounds)
    id_prefix_lengths = _adjacent_prefix_lengths(ids, id_bounds)
    active = np.arange(len(words))
    nodes = np.zeros_like(active)
    n_emitted = np.zeros_like(active)
    levels = []
    for depth in range(lengths.max()):
        is_new_arc = byte_prefix_lengths[active] <= depth
        group_starts = np.flatnonzero(is_new_arc)
        arcs = np.cumsum(is_new_arc) - 1
        n_shared = np.where(is_new_arc, id_counts[active], id_prefix_lengths[active])
        n_shared = np.minimum.reduceat(n_shared, group_starts)
        heights = np.maximum.reduceat(lengths[active], group_starts) - depth - 1
        first_words = active[group_starts]
        id_offsets = n_emitted[group_starts]
        labels = data[bounds[first_words] + depth]
        starts = id_bounds[first_words] + id_offsets
        first_node = 1 + sum(level.shape[1] for level in levels)
        levels.append(
            np.array(
                [nodes[group_starts], labels, heights, starts, n_shared - id_offsets],
                np.int32,
            )
        )
        has_more = lengths[active] > depth + 1
        active = active[has_more]
        nodes = first_node + arcs[has_more]
        n_emitted = n_shared[arcs[has_more]]
    return np.concatenate(levels, axis=1)


def _merge_equivalent_states(
    sources: np.ndarray, labels: np.ndarray, outputs: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge nodes with identical outgoing arcs into one state, bottom-up.

    Returns each arc's label, output and target, grouped by state, and each state's out-degree.
    """
    heights = np.append(heights.max() + 1, heights)
    arc_counts = np.bincount(sources, minlength=len(heights))
    first_arcs = lengths_to_bounds(arc_counts)
    states = np.full(len(heights), FINAL, np.int32)
    arcs, degrees = [], [[0]]
    for height in range(1, heights[0] + 1):
        nodes = np.flatnonzero(heights == height)
        out_arcs = concat_ranges(first_arcs[nodes], arc_counts[nodes])
        signatures = np.column_stack(
            [labels[out_arcs], outputs[out_arcs], states[out_arcs + 1]]
        )
        signature_idx, unique_signatures, bounds = _deduplicate_lists(
            signatures.ravel(), 3 * arc_counts[nodes]
        )
        states[nodes] = sum(map(len, degrees)) + signature_idx
        arcs.append(unique_signatures.reshape(-1, 3))
        degrees.append(np.diff(bounds) // 3)
    return np.concatenate(arcs), np.concatenate(degrees)


def _deduplicate_lists(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode int32 lists; return the indices and the dictionary's values and bounds."""
    encoded = to_bytes(
        values.view(np.uint8), 4 * lengths_to_bounds(sizes)
    ).dictionary_encode()
    data, bounds = from_bytes(encoded.dictionary)
    return encoded.indices.to_numpy(), data.view(np.int32), bounds // 4
