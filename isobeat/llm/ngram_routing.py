"""Fetches corpus-wide n-gram counts for each block, keeping requests batched at any scale.

The numbers of blocks and shards both grow with the corpus. An all-to-all exchange would produce
quadratically many rows, each shrinking to a single hash. Instead, a sender splits its n-grams into
at most ``FAN_OUT`` partitions, and relays split them further at each hop. A hop has about one relay
per block. Each relay receives about one block's worth of n-grams, deduplicates and forwards them.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from isobeat.llm.kernels.memory import small_pages
from isobeat.llm.kernels.ngram_blocks import (
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
    answer_requests,
    forward_requests,
    request_counts,
    return_replies,
)
from isobeat.storage.scratch import materialize

GRAMS_PER_SHARD = 500_000
FAN_OUT = 1024


def plan_route(n_grams: int) -> list[int]:
    """Return the hash-range fan-out of each hop. Their product is the number of shards."""
    n_shards, n_hops = n_grams // GRAMS_PER_SHARD + 1, 1
    while FAN_OUT**n_hops < n_shards:
        n_hops += 1
    return [next(n for n in range(1, FAN_OUT + 1) if n**n_hops >= n_shards)] * n_hops


def corpus_counts(
    blocks: DataFrame, n_blocks: int, lengths: Sequence[int], route: Sequence[int]
) -> DataFrame:
    """Return corpus counts for each block's n-grams of the given ``lengths``, by first-hop shard."""

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with small_pages():
            yield from request_counts(batches, lengths, route[0])

    return _route_requests(
        blocks.mapInArrow(request, REQUEST_SCHEMA), n_blocks, route[0], route[1:]
    )


def _route_requests(
    requests: DataFrame, n_blocks: int, n_shards: int, fan_outs: Sequence[int]
) -> DataFrame:
    """Route requests from ``n_shards`` shards through the remaining hops and return the replies."""

    def answer(received: pa.Table) -> pa.Table:
        with small_pages():
            return answer_requests(received)

    def forward(received: pa.Table) -> pa.Table:
        with small_pages():
            return forward_requests(received, n_shards * fan_outs[0])

    def relay_replies(received: pa.Table, downstream_replies: pa.Table) -> pa.Table:
        with small_pages():
            return return_replies(received, downstream_replies)

    if not fan_outs:
        return requests.groupBy("length", "shard").applyInArrow(answer, REPLY_SCHEMA)

    relay = pmod(xxhash64("block", lit(n_shards)), lit(math.ceil(n_blocks / n_shards)))
    relays = materialize(requests.withColumn("relay", relay)).groupBy(
        "length", "shard", "relay"
    )
    forwarded = relays.applyInArrow(forward, REQUEST_SCHEMA)
    replies = materialize(
        _route_requests(forwarded, n_blocks, n_shards * fan_outs[0], fan_outs[1:])
    )
    keyed_replies = replies.withColumn("wider_shard", expr(f"shard div {fan_outs[0]}"))
    cogrouped = relays.cogroup(keyed_replies.groupBy("length", "wider_shard", "block"))
    return cogrouped.applyInArrow(relay_replies, REPLY_SCHEMA)
