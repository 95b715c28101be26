"""Split a batch of texts into words without creating a Python object per text or word."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isobeat.llm.kernels.ragged import (
    lengths_to_bounds,
    from_bytes,
    iter_chunks,
    runs,
    to_bytes,
)

WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
CHUNK_BYTES = 2**20


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that group whole texts into chunks of roughly ``chunk_bytes`` bytes."""
    return iter_chunks(
        lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy()), chunk_bytes
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, fold: bool = True
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and each text's bounds, lowercasing A-Z if ``fold`` is set."""
    data, bounds = from_bytes(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    starts, ends = runs(is_word_byte, bounds)
    lowercase_table = bytes(range(256)).lower() if fold else None
    word_bytes = np.frombuffer(raw.translate(lowercase_table, separators), np.uint8)
    return to_bytes(word_bytes, lengths_to_bounds(ends - starts)), np.searchsorted(
        starts, bounds
    )
