"""Score documents with a backoff n-gram model trained on the corpus itself.

The model contains every n-gram of the training texts, so it can outgrow a single machine.
The corpus is therefore stored as blocks of token ids. Each block fetches the corpus-wide counts
of its own n-grams, uses them to build the reachable part of the automaton, and traverses it.
A frequent n-gram is shuffled only once per block, and hash partitioning distributes the n-grams
evenly across the shards.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from isobeat.llm.kernels.automaton import SmoothingConfig
from isobeat.llm.kernels.memory import small_pages
from isobeat.llm.kernels.ngram_blocks import (
    BLOCK_SCHEMA,
    SCORE_SCHEMA,
    make_block,
    score_block,
)
from isobeat.llm.kernels.words import iter_text_chunks
from isobeat.llm.ngram_routing import corpus_counts, plan_route
from isobeat.llm.text import text_or_empty
from isobeat.operators.joins import repartition_if_small
from isobeat.storage.scratch import materialize

BLOCK_BYTES = 14 * 2**20


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 2,
    smoothing: SmoothingConfig = SmoothingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score the full text of every row.

    Tokens are the words, with A-Z lowercased, followed by an end token. A null or empty text has
    only the end token. Duplicate rows are each counted and scored, and ids may be null. Words and
    n-grams are identified by 64-bit hashes. Without training rows every token has probability one.
    Texts are never truncated, other columns are dropped, and empty input gives empty output.

    Returns per row ``doc_id``, ``in_training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, the add-one unigram model's log10 probability as ``base_score``,
    the full model's as ``score``, and the ``perplexity`` per token.
    """
    if order < 1:
        raise ValueError("the order must be at least one")
    blocks = _materialize_blocks(docs, is_training, block_bytes)
    totals = blocks.agg(
        count("*"), *map(F.sum, ["n_types", "n_tokens", "train_tokens"])
    ).first()
    n_blocks, n_types, n_tokens, train_tokens = (total or 0 for total in totals)
    routes = [plan_route(size) for size in [n_types] + [n_tokens] * (order - 1)]
    shards = [route[0] for route in routes]

    ngram_counts = materialize(corpus_counts(blocks, n_blocks, [1], routes[0]))
    unigram_total = (
        train_tokens + (ngram_counts.agg(F.sum("seen_types")).first()[0] or 0) + 1
    )
    if order > 1:
        higher_order_counts = corpus_counts(
            blocks, n_blocks, range(2, order + 1), routes[1]
        )
        ngram_counts = ngram_counts.unionByName(higher_order_counts)

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        with small_pages():
            return score_block(block, counts, shards, unigram_total, smoothing)

    cogrouped = blocks.groupBy("block").cogroup(ngram_counts.groupBy("block"))
    return cogrouped.applyInArrow(score, SCORE_SCHEMA).withColumns(
        {
            "train_tokens": lit(train_tokens).cast("long"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )


def _materialize_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Materialize the blocks so a retried task requests and receives counts for the same block."""

    def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with small_pages():
            for batch in batches:
                for chunk in iter_text_chunks(batch["text"], block_bytes):
                    yield make_block(batch[chunk])

    texts = repartition_if_small(docs).select(
        col("doc_id").cast("long"),
        coalesce(is_training, lit(False)).alias("training"),
        text_or_empty().alias("text"),
    )
    blocks = texts.mapInArrow(make_blocks, BLOCK_SCHEMA)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))
