"""Shuffles documents into shards stratified by source, preserving the corpus proportions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from isobeat.functions.numbers import uniform_hash
from isobeat.llm.distributed import look_up, running_totals
from isobeat.llm.rows import build_row_index, join_decisions_to_docs
from isobeat.storage.scratch import materialize


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Rows are ranked within each source in a seeded random order, and ranks are normalized by source
    size. Sorting by this fractional rank interleaves the sources evenly, so any contiguous range
    preserves their proportions. The rows are then split into ranges whose sizes differ by at most 1.

    Null is treated as a regular source, text only affects the random order, and duplicate rows are
    placed independently. The result depends on the rows and the seed, not on their partitioning.
    Ties in fractional rank are broken by row hash. Other columns pass through, including texts of
    any length, and empty input produces empty output.
    """
    index = build_row_index(docs, source=col("source"))
    assignments = assign_shard_slots(index, n_shards, seed).select(
        "key", "shard", "slot"
    )
    return join_decisions_to_docs(docs, index, assignments)


def assign_shard_slots(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Apply the ``assign_shards`` logic to ``build_row_index`` output with a ``source`` column."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sizes = materialize(rows.groupBy("source").agg(count("*").alias("source_rows")))
    total_rows = sizes.agg(F.sum("source_rows")).first()[0] or 1

    random_order = [xxhash64(lit(seed), "key", "repeat"), "key", "repeat"]
    ranked = running_totals(
        look_up(rows, sizes, "source"), ["source"], random_order, rank=lit(1)
    )
    # Use a random offset per source, or all single-row sources would land in the middle shard.
    fraction = (col("rank") + uniform_hash(lit(seed), "source")) / col("source_rows")
    interleaved = ranked.select(*rows.columns, fraction.alias("fraction"))
    numbered = running_totals(
        interleaved, [], ["fraction", "key", "repeat"], position=lit(1)
    )

    sharded = numbered.withColumn(
        "shard", expr(f"position * {n_shards} div {total_rows}")
    )
    slot = expr(f"position - (shard * {total_rows} + {n_shards - 1}) div {n_shards}")
    return sharded.select(*rows.columns, col("shard").cast("int"), slot.alias("slot"))


def sort_by_shard_slot(sharded: DataFrame, rows_per_chunk: int = 1000) -> DataFrame:
    """Repartition rows into sorted chunks of consecutive slots, so a large shard spans tasks."""
    chunk = expr(f"slot div {rows_per_chunk}")
    return sharded.repartition("shard", chunk).sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
