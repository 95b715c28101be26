"""Utilities for ragged arrays, stored as flat values plus Arrow-style offsets (``bounds``)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds (prefix sums starting at zero)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def list_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each list. Empty lists sum to zero."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True values, split at list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def common_prefix_lengths(
    values: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix length for each pair of start offsets, capped at ``limits``.

    The comparison block size doubles each round, so the cost is proportional to the match lengths.
    """
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.flatnonzero(limits > 0)
    block_size = 2
    while len(active):
        n_matched = lengths[active]
        sizes = np.minimum(limits[active] - n_matched, block_size)
        offsets = concat_ranges(n_matched, sizes)
        pair_ids = np.repeat(active, sizes)
        is_mismatch = (
            values[left_starts[pair_ids] + offsets]
            != values[right_starts[pair_ids] + offsets]
        )
        lengths[active] += sizes
        np.minimum.at(lengths, pair_ids[is_mismatch], offsets[is_mismatch])
        active = active[
            (lengths[active] == n_matched + block_size)
            & (limits[active] > n_matched + block_size)
        ]
        block_size *= 2
    return lengths


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and bounds."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def from_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a numeric list column, treating nulls as empty."""
    return column.flatten().to_numpy(), lengths_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a flat buffer and byte bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_chunks(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of whole lists with up to ``max_size`` values. Oversized lists get their own."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
