"""Request/reply steps that give each document block the corpus-wide counts of its n-grams.

A block sends each distinct n-gram once, as a 64-bit hash with its local count, to the shard that
owns the hash. The shard returns the totals in request order, so replies need no join keys.

Shards are range partitions of the hash space. Oversized shards are handled by relays: each relay
pre-aggregates the requests of several blocks, queries the sub-shards of that range as if it were
a block itself, and routes the totals back.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from isobeat.llm.kernels.automaton import END, Automaton, SmoothingConfig, count_grams
from isobeat.llm.kernels.ragged import (
    lengths_to_bounds,
    from_bytes,
    list_sums,
    to_bytes,
    to_lists,
)
from isobeat.llm.kernels.varints import pack, unpack
from isobeat.llm.kernels.words import split_words, iter_text_chunks

BLOCK_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths array<long>, vocabulary binary, "
    "tokens binary, n_types long, n_tokens long, train_tokens long"
)
REQUEST_SCHEMA = "block long, length long, shard long, hashes binary, counts binary"
REPLY_SCHEMA = "block long, length long, shard long, counts binary, seen_types long"
SCORE_SCHEMA = "doc_id long, in_training boolean, n_tokens long, n_known long, base_score double, score double"


def make_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Pack documents into a single row of token ids, assigned in descending frequency order."""
    texts = docs["text"]
    word_chunks = [split_words(texts[chunk]) for chunk in iter_text_chunks(texts)]
    n_words = np.concatenate([np.diff(bounds) for _, bounds in word_chunks])
    dict_encoded = pa.concat_arrays(
        [words for words, _ in word_chunks]
    ).dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(word_ids), kind="stable")
    token_ids = np.empty(len(frequency_order), np.int32)
    token_ids[frequency_order] = END + 1 + np.arange(len(frequency_order))
    tokens = np.insert(token_ids[word_ids], np.cumsum(n_words), END)
    vocabulary = [b"", *dict_encoded.dictionary.take(frequency_order).to_pylist()]
    lengths = n_words + 1
    block_bounds = np.array([0, len(docs)])
    return pa.record_batch(
        {
            "doc_ids": to_lists(docs["doc_id"], block_bounds),
            "training": to_lists(docs["training"], block_bounds),
            "lengths": to_lists(lengths, block_bounds),
            "vocabulary": [
                np.fromiter(map(xxh3_64_intdigest, vocabulary), "<u8").tobytes()
            ],
            "tokens": pack(tokens, np.array([0, len(tokens)])),
            "n_types": [len(vocabulary)],
            "n_tokens": [len(tokens)],
            "train_tokens": [lengths[np.asarray(docs["training"])].sum()],
        }
    )


class Block:
    """A deserialized block with its local n-gram counts."""

    def __init__(self, row: pa.RecordBatch, order: int):
        self.id = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.training = row["training"].flatten()
        self.lengths = row["lengths"].flatten().to_numpy()
        self.vocabulary = from_bytes(row["vocabulary"])[0].view("<u8")
        self.tokens = unpack(row["tokens"])
        is_training = np.repeat(np.asarray(self.training), self.lengths)
        self.levels = count_grams(self.tokens, is_training, order)

    def deal(
        self, length: int, n_shards: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash-partition n-grams of one length, returning hashes, shard ids and the send order."""
        hashes = self.vocabulary
        for ngrams in self.levels[1:length]:
            hashes = (hashes ^ hashes >> 32) * np.uint64(0x9E3779B97F4A7C15)
            hashes = hashes[ngrams.prefix] + self.vocabulary[ngrams.token]
        shard_ids = _assign_shards(hashes, n_shards)
        return hashes, shard_ids, np.argsort(shard_ids, kind="stable")


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes. With k times as many shards, shard s splits into [k*s, k*s + k)."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def request_counts(
    batches: Iterable[pa.RecordBatch], lengths: Sequence[int], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram hashes and local training counts, one request row per block, length and shard."""
    for batch in batches:
        for row in range(len(batch)):
            yield from _iter_block_requests(
                Block(batch.slice(row, 1), max(lengths)), lengths, n_shards
            )


def _iter_block_requests(
    block: Block, lengths: Sequence[int], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for length in lengths:
        hashes, shard_ids, order = block.deal(length, n_shards)
        counts = block.levels[length - 1].count
        yield _build_shard_requests(
            block.id, length, shard_ids[order], hashes[order], counts[order]
        )


def _build_shard_requests(
    sender_id: int,
    length: int,
    shard_ids: np.ndarray,
    hashes: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build one request per shard. The n-grams must be sorted by ``shard_ids``."""
    shards, sizes = np.unique(shard_ids, return_counts=True)
    bounds = lengths_to_bounds(sizes)
    return pa.record_batch(
        {
            "block": np.full(len(shards), sender_id),
            "length": np.full(len(shards), length),
            "shard": shards.astype(np.int64),
            "hashes": to_bytes(hashes, bounds * hashes.itemsize),
            "counts": pack(counts, bounds),
        }
    )


def answer_requests(requests: pa.Table) -> pa.Table:
    """Reply with one shard's summed counts. The first reply carries the shard's ``seen_types``."""
    hashes, bounds = _unpack_request_hashes(requests)
    ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    totals = np.bincount(ngram_ids, unpack(requests["counts"])).astype(np.int64)
    return _build_replies(requests, totals[ngram_ids], bounds, np.count_nonzero(totals))


def forward_requests(requests: pa.Table, n_shards: int) -> pa.Table:
    """Sum one relay's counts by n-gram and build requests for the next level's ``n_shards``."""
    hashes, ngram_ids = np.unique(
        _unpack_request_hashes(requests)[0], return_inverse=True
    )
    counts = np.bincount(ngram_ids, unpack(requests["counts"])).astype(np.int64)
    relay_id = requests["relay"][0].as_py()
    length = requests["length"][0].as_py()
    return pa.table(
        _build_shard_requests(
            relay_id, length, _assign_shards(hashes, n_shards), hashes, counts
        )
    )


def return_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    """Answer a relay's incoming requests using the replies to its forwarded requests."""
    hashes, bounds = _unpack_request_hashes(requests)
    ngram_ids = np.unique(hashes, return_inverse=True)[1]
    totals = unpack(replies.sort_by("shard")["counts"])
    return _build_replies(
        requests, totals[ngram_ids], bounds, pc.sum(replies["seen_types"]).as_py()
    )


def _unpack_request_hashes(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, byte_bounds = from_bytes(requests["hashes"])
    hashes = data.view("<u8")
    return hashes, byte_bounds // hashes.itemsize


def _build_replies(
    requests: pa.Table, totals: np.ndarray, bounds: np.ndarray, n_seen: int
) -> pa.Table:
    seen_types = np.zeros(len(requests), np.int64)
    seen_types[0] = n_seen
    return (
        requests.select(["block", "length", "shard"])
        .append_column("counts", pack(totals, bounds))
        .append_column("seen_types", pa.array(seen_types))
    )


def score_block(
    row: pa.Table,
    replies: pa.Table,
    shards_per_length: Sequence[int],
    unigram_total: int,
    smoothing: SmoothingConfig,
) -> pa.Table:
    """Build the part of the automaton reachable from a block and score the block's documents."""
    block = Block(row.to_batches()[0], len(shards_per_length))
    replies = replies.sort_by("shard")
    for length, ngrams in enumerate(block.levels, 1):
        totals = unpack(replies["counts"].filter(pc.equal(replies["length"], length)))
        ngrams.count[block.deal(length, shards_per_length[length - 1])[2]] = totals
    unigrams = block.levels[0]
    automaton = Automaton(block.levels, unigram_total, smoothing)
    bounds = lengths_to_bounds(block.lengths)
    unigram_log_probs = np.log10((unigrams.count + 1) / unigram_total)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_training": block.training,
            "n_tokens": block.lengths,
            "n_known": list_sums((unigrams.count > 0)[block.tokens], bounds, np.int64),
            "base_score": list_sums(unigram_log_probs[block.tokens], bounds),
            "score": list_sums(automaton.traverse(block.tokens), bounds),
        }
    )
