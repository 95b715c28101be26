"""Groups near-duplicate texts by the Hamming distance between their 64-bit SimHash fingerprints."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    getbit,
    isnull,
    lit,
    struct,
    transform,
)

from isobeat.llm.distributed import connected_components, look_up
from isobeat.llm.kernels.fingerprints import majority_bits, find_spanning_edges
from isobeat.llm.rows import number_duplicates, row_hash, replicate_docs
from isobeat.llm.text import shingle_hashes
from isobeat.operators.frames import union_all
from isobeat.operators.joins import repartition_if_small
from isobeat.storage.scratch import materialize

FINGERPRINT_BITS = 64
BUCKET_SIZE = 256


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes.
    """
    # Spark cannot plan a Python UDF directly over nested lambdas, so separate them with an explode.
    hashes = explode(array(shingle_hashes("text", shingle_words))).alias("hashes")
    hashed = repartition_if_small(docs).select(
        row_hash(docs).alias("key"), "doc_id", hashes
    )
    majority_udf = arrow_udf(majority_bits, "long")
    return hashed.select("key", "doc_id", majority_udf("hashes").alias("fingerprint"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within ``max_distance`` bits.

    Returns each row's ``key``, ``doc_id``, ``fingerprint``, ``group_size``, ``component_id`` (the
    group's smallest id) and ``kept`` (true for exactly one row per group, which has that id). Null
    and empty texts have fingerprint zero and are matched normally. ``component_id`` is null only if
    all ids in the group are null. Texts are never truncated, duplicate rows share a group, other
    columns are only used to distinguish rows, and empty input produces empty output.
    """
    rows = number_duplicates(fingerprints(docs, shingle_words))
    edges = find_near_duplicate_edges(
        materialize(rows.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    grouped = look_up(rows, components, "fingerprint", how="left")
    grouped = grouped.withColumn("group", coalesce("group", "fingerprint"))

    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "key", "repeat")
    groups = grouped.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    # Most groups are singletons, which can be left out of the lookup table.
    duplicate_groups = materialize(groups.filter(col("group_size") > 1))
    representative = coalesce("first", sort_key)
    return look_up(grouped, duplicate_groups, "group", how="left").select(
        "key",
        "doc_id",
        "fingerprint",
        coalesce("group_size", lit(1)).alias("group_size"),
        representative["doc_id"].alias("component_id"),
        sort_key.eqNullSafe(representative).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the one row per group that ``find_near_duplicates`` marks as ``kept``, unchanged."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return replicate_docs(docs, groups, col("kept").cast("int"))


def find_near_duplicate_edges(
    simhashes: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges that span the near-duplicate components of distinct ``fingerprint`` values.

    Fingerprints are split into ``max_distance // 2 + 1`` segments, so any pair within the distance
    has a segment that differs by at most one bit. The pair therefore shares a *bucket*: the
    fingerprints with the same ``signature`` under a ``mask`` covering that segment minus at most
    one bit. Candidates are verified within each bucket, yielding at most one edge per member.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 4:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS // 4 - 1}")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = find_spanning_edges(batch["members"], max_distance)
            yield pa.record_batch(list(endpoints), ["one", "other"])

    members = _bucket_members(simhashes, max_distance // 2 + 1)
    members = _split_oversized_buckets(members, max_distance, bucket_size)
    buckets = members.groupBy("mask", "signature")
    buckets = buckets.agg(collect_set("fingerprint").alias("members"))
    return buckets.select("members").mapInArrow(
        verify_candidates, "one long, other long"
    )


def _bucket_members(simhashes: DataFrame, segment_count: int) -> DataFrame:
    """Return ``mask`` and ``fingerprint`` for each member of every non-singleton bucket.

    Wildcard variants are generated from distinct segment values, not from fingerprints. Each
    variant therefore matches at most two values, one per wildcard bit value, which avoids join skew.
    """
    bounds = [
        FINGERPRINT_BITS * index // segment_count for index in range(segment_count + 1)
    ]
    spans = [range(low, high) for low, high in zip(bounds, bounds[1:], strict=False)]
    masks = [_signed_long_literal(sum(1 << pos for pos in span)) for span in spans]
    segment_at = array(
        *(mask for mask, span in zip(masks, spans, strict=True) for _ in span)
    )
    segment, value, signature, pos = map(
        col, ("segment", "value", "signature", "place")
    )

    segments = simhashes.withColumn("segment", explode(array(*masks)))
    segments = segments.withColumn("value", segment.bitwiseAND(col("fingerprint")))
    value_counts = materialize(segments.groupBy(segment, value).count())
    wildcards = value_counts.withColumn(
        "place", explode(lit(list(range(FINGERPRINT_BITS))))
    )
    wildcards = wildcards.filter(getbit(segment, pos) == 1)
    variant = value.bitwiseAND(bitwise_not(_bit_mask(pos))).alias("signature")
    with_zero, with_one = (
        wildcards.filter(getbit(value, pos) == bit).select(variant, pos)
        for bit in (0, 1)
    )
    one_bit_matches = with_zero.join(
        with_one.hint("merge"), ["signature", "place"]
    ).select(
        segment_at[pos].alias("segment"),
        explode(array(signature, signature.bitwiseOR(_bit_mask(pos)))).alias("value"),
        segment_at[pos].bitwiseXOR(_bit_mask(pos)).alias("mask"),
    )
    exact_matches = value_counts.filter(col("count") > 1).select(
        segment, value, segment.alias("mask")
    )
    buckets = materialize(one_bit_matches.unionByName(exact_matches))
    return look_up(segments, buckets, "segment", "value").select("mask", "fingerprint")


def _split_oversized_buckets(
    members: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Split buckets that are too large to compare at once, preserving all near-duplicate pairs.

    Bits outside the mask are assigned round-robin to ``max_distance + 1`` blocks, and each sub-bucket
    adds one block to the mask. Near duplicates agree on a whole block, so they share a sub-bucket.
    """
    mask, n_blocks = col("mask"), max_distance + 1
    free_bits = F.filter(
        lit(list(range(FINGERPRINT_BITS))), lambda pos: getbit(mask, pos) == 0
    )

    def extend_mask(block: Column) -> Column:
        positions = F.filter(free_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            positions, mask, lambda acc, pos: acc.bitwiseOR(_bit_mask(pos))
        )

    child_masks = transform(lit(list(range(n_blocks))), extend_mask).alias("finer")
    # A bucket above this size has a free bit for every block, so each split makes progress.
    max_size = max(bucket_size, 2**max_distance)
    signature = mask.bitwiseAND(col("fingerprint"))
    finalized = []
    while True:
        members = materialize(members.withColumn("signature", signature))
        oversized = (
            members.groupBy(mask, "signature").count().filter(col("count") > max_size)
        )
        oversized = materialize(oversized.select(mask, "signature", child_masks))
        if oversized.isEmpty():
            return union_all([*finalized, members])
        flagged = look_up(members, oversized, "mask", "signature", how="left")
        finalized.append(flagged.filter(isnull("finer")).drop("finer"))
        members = flagged.select(
            explode("finer").alias("mask"), "fingerprint"
        ).distinct()


def _bit_mask(pos: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), pos)


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast("long")
