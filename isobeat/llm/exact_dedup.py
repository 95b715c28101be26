"""Exact text deduplication against a persisted minimal perfect hash index of historical texts.

Texts are duplicates if they are identical after ASCII lowercasing. Null is treated as empty.
"""

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from isobeat.llm.distributed import look_up, flag_with_bloom_filter
from isobeat.llm.kernels.perfect_hash import build_shard, list_entries, probe_shard
from isobeat.llm.rows import build_row_index, row_hash, replicate_docs
from isobeat.llm.text import lowercase_ascii, text_or_empty
from isobeat.operators.joins import repartition_if_small
from isobeat.storage.scratch import materialize

DIGESTS_PER_SHARD = 50_000
PROBES_PER_TASK = 500_000
ENTRY_SCHEMA = "digest binary, winner long"
SHARD_SCHEMA = "shard long, levels array<binary>, digests binary, winners array<long>"


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the ASCII-lowercased UTF-8 text."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [sha256(text.lower()).digest() for text in encoded], pa.binary()
        )

    return arrow_udf(hash_texts, "binary")(text_or_empty(text))


@dataclass(frozen=True)
class DigestIndex:
    """An index of distinct historical texts, stored as Parquet with one row per shard.

    Each shard has a minimal perfect hash of its digests. Each slot holds the full digest and its
    ``winner``: the largest ``doc_id`` among the historical documents with that text.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls, history: DataFrame, path: str, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> "DigestIndex":
        """Index all rows of ``history`` and write the index to a new directory."""
        texts = repartition_if_small(history.select("doc_id", "text"))
        digests = texts.select(
            col("doc_id").cast("long"), text_digest("text").alias("digest")
        )
        entries = digests.groupBy("digest").agg(F.max("doc_id").alias("winner"))
        return cls._store(entries, path, digests_per_shard)

    def extended(
        self,
        decisions: DataFrame,
        path: str,
        digests_per_shard: int = DIGESTS_PER_SHARD,
    ) -> "DigestIndex":
        """Write a new index that adds the new digests ``find_duplicates`` kept. Reads no text."""
        new = decisions.filter("kept AND NOT in_history").selectExpr(
            "digest", "doc_id AS winner"
        )
        old = self.shards.mapInArrow(list_entries, ENTRY_SCHEMA).join(
            new, "digest", "left_anti"
        )
        return self._store(old.unionByName(new), path, digests_per_shard)

    @classmethod
    def _store(
        cls, entries: DataFrame, path: str, digests_per_shard: int
    ) -> "DigestIndex":
        entries = materialize(entries)
        shard_count = entries.count() // digests_per_shard + 1
        grouped = entries.withColumn("shard", _shard_of(shard_count)).groupBy("shard")
        shards = grouped.applyInArrow(build_shard, SHARD_SCHEMA)
        shards.withColumn("shard_count", lit(shard_count)).write.parquet(path)
        return cls.load(entries.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index from ``path``."""
        shards = spark.read.schema(f"{SHARD_SCHEMA}, shard_count int").parquet(path)
        first_row = shards.select("shard_count").first()
        return cls(
            shards.drop("shard_count"), first_row.shard_count if first_row else 1
        )

    def locate(self, digests: DataFrame, max_probes: int) -> DataFrame:
        """Look up distinct ``digests`` and return the ``digest`` and ``winner`` of each match.

        ``max_probes`` is an upper bound on the number of digests. Probes are shuffled to their
        shard, and shards are replicated when needed to bound the number of probes per task.
        """
        n_replicas = max_probes // (self.shard_count * PROBES_PER_TASK) + 1
        replica_id = pmod(F.hash("digest"), lit(n_replicas)).alias("copy")
        probes = digests.select(
            "digest", _shard_of(self.shard_count).alias("shard"), replica_id
        )
        shards = self.shards.withColumn(
            "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        cogrouped = probes.groupBy("shard", "copy").cogroup(
            shards.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(probe_shard, ENTRY_SCHEMA)


def find_duplicates(
    docs: DataFrame, index: DigestIndex, history: DataFrame
) -> DataFrame:
    """Decide whether to keep or drop each row of ``docs``, given the index of ``history``.

    A row is ``in_history`` if its digest is in the index and its lowercased text matches the
    indexed winner's byte for byte. Such a row is dropped unless it is the winner itself, so
    ``docs`` may include the history. The remaining rows are deduplicated among themselves, keeping
    the largest id. Null ids rank lowest, and ties between identical rows keep exactly one copy.
    Texts are compared in full regardless of length, other columns only distinguish rows, and empty
    input produces empty output.

    Returns ``key``, ``doc_id``, ``digest``, ``in_history``, ``keep_id``, ``kept``, and the
    ``group_size`` within ``docs``.
    """
    rows = build_row_index(
        docs, doc_id=col("doc_id").cast("long"), digest=text_digest("text")
    )
    index_hits = materialize(
        index.locate(rows.select("digest").distinct(), rows.count())
    )
    rows = look_up(
        rows, index_hits.withColumn("located", lit(True)), "digest", how="left"
    )
    is_winner = col("doc_id").eqNullSafe(col("winner"))
    false_positives = _find_false_positives(
        rows.filter(col("located") & ~is_winner), docs, history
    )
    rows = look_up(rows, false_positives, "key", how="left")
    rows = materialize(
        rows.withColumn("in_history", isnotnull("located") & isnull("refuted"))
    )

    is_eligible = ~col("in_history") | is_winner
    sort_key = struct("doc_id", "key", "repeat")
    groups = rows.groupBy("digest", "in_history").agg(
        F.count("*").alias("group_size"),
        F.max(when(is_eligible, sort_key)).alias("best"),
    )
    keep_id = when(col("in_history"), col("winner")).otherwise(col("best.doc_id"))
    return look_up(rows, materialize(groups), "digest", "in_history").select(
        "key",
        "doc_id",
        "digest",
        "in_history",
        keep_id.alias("keep_id"),
        sort_key.eqNullSafe(col("best")).alias("kept"),
        "group_size",
    )


def drop_duplicates(
    docs: DataFrame, index: DigestIndex, history: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_duplicates`` keeps, unchanged."""
    return replicate_docs(
        docs, find_duplicates(docs, index, history), col("kept").cast("int")
    )


def _shard_of(count: int) -> Column:
    return pmod(xxhash64("digest"), lit(count))


def _find_false_positives(
    candidates: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the keys of candidates whose winner is missing from ``history`` or differs in text.

    Bloom filters prune most unrelated texts before the shuffle, and text is never broadcast.
    """
    candidates = materialize(candidates.select("key", "digest", "winner").distinct())
    history_texts = history.select(col("doc_id").cast("long").alias("key"), "text")
    winner_texts = materialize(
        flag_with_bloom_filter(
            history_texts, candidates.select(col("winner").alias("key")), "is_wanted"
        )
        .filter("is_wanted")
        .select(
            col("key").alias("winner"),
            text_digest("text").alias("digest"),
            lowercase_ascii("text").alias("original"),
        )
        .dropDuplicates(["winner", "digest"])
    )
    flagged = flag_with_bloom_filter(
        docs.select(row_hash(docs).alias("key"), "text"), candidates, "is_wanted"
    )
    texts = flagged.filter("is_wanted").dropDuplicates(["key"])
    candidate_texts = materialize(texts.join(candidates.hint("merge"), "key"))
    joined = look_up(
        candidate_texts,
        winner_texts,
        "winner",
        "digest",
        how="left",
        salt=col("key"),
        has_text=True,
    )
    mismatches = joined.filter(~lowercase_ascii("text").eqNullSafe(col("original")))
    return materialize(mismatches.select("key", lit(True).alias("refuted")).distinct())
