"""Computes SimHash fingerprints and near-duplicate edges within small buckets."""

import numpy as np
import pyarrow as pa

from isobeat.llm.kernels.ragged import from_lists, list_sums, iter_chunks

VALUES_PER_CHUNK = 2**17


def majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Return the SimHash of each list of 64-bit hashes: the bits set in more than half of them."""
    _, all_bounds = from_lists(hash_lists)
    fingerprints = np.zeros(len(hash_lists), np.int64)
    for chunk in iter_chunks(all_bounds, VALUES_PER_CHUNK):
        hashes, bounds = from_lists(hash_lists[chunk])
        for bit in range(64):
            bit_counts = list_sums((hashes >> bit) & 1, bounds, np.int64)
            fingerprints[chunk] |= (2 * bit_counts > np.diff(bounds)).astype(
                np.int64
            ) << bit
    return pa.array(fingerprints)


def find_spanning_edges(
    buckets: pa.Array, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest connecting same-bucket pairs within Hamming ``max_distance``.

    Fingerprints are compared at index offset 1, then 2, and so on, across all buckets at once.
    Matching pairs are merged directly into a union-find structure, so they are never materialized.
    The result has at most one edge per fingerprint.
    """
    fingerprints, bounds = from_lists(buckets)
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    parents = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    remaining_in_bucket = np.repeat(bounds[1:], np.diff(bounds)) - left
    for offset in range(1, remaining_in_bucket.max(initial=0)):
        left = left[remaining_in_bucket[left] > offset]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        _union_sets(parents, node_ids[matches], node_ids[matches + offset])
    roots = nodes[_find_roots(parents, np.arange(len(nodes)))]
    return nodes[roots != nodes], roots[roots != nodes]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
