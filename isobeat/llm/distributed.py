"""Skew-tolerant lookup joins, prefix sums and connected components."""

from collections.abc import Callable, Sequence
from itertools import cycle
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from isobeat.operators.joins import broadcast_if_small, is_broadcastable, join_null_safe
from isobeat.storage.scratch import materialize

ROWS_PER_SALT = 100_000
MAX_FILTER_WORDS = 2**22
KEYS_PER_FILTER_WORD = 4
BITS_PER_KEY = 4

Tool = TypeVar("Tool")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "inner",
    salt: Column | None = None,
    has_text: bool = False,
) -> DataFrame:
    """Join a materialized lookup table that has few rows per key, using null-safe equality.

    A small lookup table is broadcast. Otherwise hot keys are salted with a hash of ``salt``, or of
    all columns, and their lookup rows are replicated to every salt bucket. Setting ``has_text``
    disables the broadcast, because file size is a poor estimate of the in-memory size of text.
    """
    if not has_text and is_broadcastable(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), *keys, how=how)
    salt_counts = df.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_parts")
    )
    hot_keys = broadcast_if_small(materialize(salt_counts.filter(col("_parts") > 1)))
    n_salts = coalesce("_parts", lit(1))
    row_salt = pmod(xxhash64(*(df.columns if salt is None else [salt])), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    left, right = (
        join_null_safe(side, hot_keys, *keys, how="left")
        .withColumn("_part", bucket)
        .drop("_parts")
        for side, bucket in ((df, row_salt), (lookup_df, all_salts))
    )
    right = right.hint("merge") if has_text else right
    return join_null_safe(left, right, *keys, "_part", how=how).drop("_part")


def flag_with_bloom_filter(
    df: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose ``key`` may be in the materialized ``keys_df``, without shuffling ``df``.

    Uses a blocked Bloom filter with all bits for a key in one 64-bit word (Putze et al., 2007). At
    most ``MAX_FILTER_WORDS`` words are broadcast. Beyond that capacity the false positive rate
    rises, but there are never false negatives.
    """
    n_words = min(keys_df.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    word_idx = pmod(xxhash64("key"), lit(n_words)).alias("_word")
    mask = expr(
        " | ".join(f"shiftleft(1L, hash(key, {seed}))" for seed in range(BITS_PER_KEY))
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_idx).agg(bit_or(mask).alias("_bits"))
    )
    joined = df.withColumn("_word", word_idx).join(bloom_filter, "_word", "left")
    might_contain = mask.bitwiseAND(col("_bits")).eqNullSafe(mask)
    return joined.withColumn(flag_col, might_contain).drop("_word", "_bits")


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every column in ``amounts``.

    Rows are range-partitioned and summed per partition, so no task processes a whole large group.
    Only groups that continue from an earlier partition need an offset: at most one per partition.
    """
    ranged = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged = materialize(ranged).withColumns(amounts)
    keys = ["_range", *group_by]

    def sum_preceding(
        table: DataFrame, partition_by: Sequence[str], *by: Column | str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return table.withColumns({name: F.sum(name).over(window) for name in amounts})

    subtotals = ranged.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = sum_preceding(subtotals, group_by, "_range").dropna(
        how="all", subset=list(amounts)
    )
    offsets = F.broadcast(offsets.select(*keys, struct(*amounts).alias("_offset")))
    joined = join_null_safe(
        sum_preceding(ranged, keys, *order_by), offsets, *keys, how="left"
    )
    totals = {
        name: zeroifnull(name) + zeroifnull(col("_offset")[name]) for name in amounts
    }
    return joined.withColumns(totals).drop("_range", "_offset")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its smallest reachable node as ``component``, ignoring self-loops.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and a chain
    of n nodes converges in O(log n) steps. Each step is materialized to avoid recomputation.
    """
    src, dst = edges.columns
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges = edges.filter(col(src) != col(dst)).select(*endpoints)
    for join_key in cycle(("low", "high")):
        edges = materialize(edges.distinct())
        lower_neighbors = edges.toDF("node", "below")
        low_endpoints = edges.select(col("low").alias("node"))
        nodes = materialize(
            lower_neighbors.unionByName(low_endpoints, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                coalesce(F.min("below"), "node").alias("component"),
                ((count("below") == 0) | (count("*") == 1)).alias("in_star"),
            )
        )
        if nodes.filter(~col("in_star")).isEmpty():
            return nodes.select("node", "component")
        edges = look_up(
            edges, nodes.select(col("node").alias(join_key), "component"), join_key
        )
        new_high = col("high")
        if join_key == "high":
            new_high = when(col("low") == col("component"), new_high).otherwise(
                col("low")
            )
        edges = edges.select(new_high.alias("high"), col("component").alias("low"))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: Any
) -> Callable[[], Tool]:
    """Broadcast ``args`` and return a getter that lazily builds ``factory(*args)`` inside tasks.

    Each Python worker builds the object once and caches it for as long as it holds the broadcast.
    The caller is responsible for bounding the size of ``args``.
    """
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["parts"])
        return cache["tool"]

    return get_or_create
