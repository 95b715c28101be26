"""Minimal perfect hashing for 32-byte digests.

Follows Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Each level is a bit array. A digest that hashes to a position without a collision sets that bit,
and colliding digests are rehashed at the next level. A digest's slot is the number of set bits
before its own, so n digests map to exactly the slots 0 to n - 1, using about 3.3 bits each.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from isobeat.llm.kernels.ragged import lengths_to_bounds, from_bytes, to_bytes

WORDS_PER_DIGEST = 4
BITS_PER_DIGEST = 2
NO_SLOT = -1


def digests_to_matrix(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a binary column (one or more digests per value) to a matrix with a row per digest."""
    return from_bytes(digests)[0].view("<u8").reshape(-1, WORDS_PER_DIGEST)


def build_levels(digests: np.ndarray) -> list[bytes]:
    """Build the bit array for each level of the hash function. Digests must be distinct."""
    levels = []
    while len(digests):
        n_bits = -(-BITS_PER_DIGEST * len(digests) // 64) * 64
        positions = _hash_positions(digests, len(levels), n_bits)
        is_unique = np.bincount(positions, minlength=n_bits) == 1
        levels.append(np.packbits(is_unique, bitorder="little").tobytes())
        digests = digests[~is_unique[positions]]
    return levels


def lookup_slots(levels: list[bytes], digests: np.ndarray) -> np.ndarray:
    """Return each digest's slot. Unknown digests map to another digest's slot or ``NO_SLOT``."""
    slots = np.full(len(digests), NO_SLOT)
    pending = np.arange(len(digests))
    slot_offset = 0
    for level, bits in enumerate(levels):
        words = np.frombuffer(bits, "<u8")
        ranks = slot_offset + lengths_to_bounds(
            np.bitwise_count(words).astype(np.int64)
        )
        word_idx, bit_idx = np.divmod(
            _hash_positions(digests[pending], level, 64 * len(words)), 64
        )
        mask = np.uint64(1) << bit_idx.astype(np.uint64)
        found = (words[word_idx] & mask) != 0
        slots[pending[found]] = (
            ranks[word_idx] + np.bitwise_count(words[word_idx] & (mask - 1))
        )[found]
        pending, slot_offset = pending[~found], ranks[-1]
    return slots


def build_shard(entries: pa.Table) -> pa.Table:
    """Build one row holding a shard's hash function, plus its digests and winners in slot order."""
    digests = digests_to_matrix(entries["digest"])
    levels = build_levels(digests)
    slot_order = np.argsort(lookup_slots(levels, digests))
    winners = entries["winner"].take(slot_order).combine_chunks()
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "levels": [levels],
            "digests": [digests[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays([0, len(winners)], winners),
        }
    )


def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the probes that match a stored digest on all 32 bytes, each with its ``winner``."""
    matched = slots = np.zeros(0, np.int64)
    if len(probes) and len(shard):
        digests = digests_to_matrix(probes["digest"])
        slots = lookup_slots(shard["levels"][0].as_py(), digests)
        is_match = (digests_to_matrix(shard["digests"])[slots] == digests).all(axis=1)
        matched = np.flatnonzero(is_match & (slots != NO_SLOT))
    winners = shard["winners"].combine_chunks().flatten().take(slots[matched])
    return pa.table({"digest": probes["digest"].take(matched), "winner": winners})


def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode stored shards into one (``digest``, ``winner``) row per slot."""
    for batch in batches:
        data, _ = from_bytes(batch["digests"])
        digests = to_bytes(data, np.arange(0, len(data) + 1, 8 * WORDS_PER_DIGEST))
        yield pa.record_batch({"digest": digests, "winner": batch["winners"].flatten()})


def _hash_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        hashes = (hashes ^ word) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return (hashes % np.uint64(n_bits)).astype(np.int64)
