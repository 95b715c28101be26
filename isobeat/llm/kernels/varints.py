"""Unsigned LEB128 varints: seven bits per byte, low bits first; the top bit marks continuation."""

import numpy as np
import pyarrow as pa

from isobeat.llm.kernels.ragged import lengths_to_bounds, from_bytes, to_bytes


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each list of integers as one binary value."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 2**bits
    byte_bounds = lengths_to_bounds(widths)
    data = np.empty(byte_bounds[-1], np.uint8)
    positions = byte_bounds[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return to_bytes(data, byte_bounds[bounds])


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a binary column of varints into one flat array of integers, in row order."""
    data, _ = from_bytes(column)
    positions = np.flatnonzero(data <= 0x7F)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 0x7F)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        has_more = data[positions - 1] > 0x7F
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values
