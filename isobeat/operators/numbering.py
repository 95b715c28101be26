"""Deterministic surrogate keys from 1 to N, generated without a global sort.

Rows are numbered within blocks. Only block sizes are sorted globally, to compute block offsets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number

from isobeat.operators.joins import join_null_safe, repartition_if_small

MAX_BROADCAST_FILES = 2_000_000


def number_rows(
    rows: DataFrame, name: str, block_key: Column, *order_by: Column | str
) -> DataFrame:
    """Number rows by ``block_key``, then ``order_by``, nulls first. The ordering must be unique."""
    with_block = rows.withColumn("_block", block_key)
    offsets = _block_offsets(
        with_block.groupBy("_block").agg(count("*").alias("_size"))
    )
    with_position = with_block.withColumn(
        "_position", row_number().over(Window.partitionBy("_block").orderBy(*order_by))
    )
    row_id = col("_offset") + col("_position")
    return join_null_safe(with_position, offsets, "_block").select(
        row_id.alias(name), *rows.columns
    )


def number_stored_rows(rows: DataFrame, name: str) -> DataFrame:
    """Number the rows of a Parquet scan by file path and row index.

    Large tables are not shuffled, duplicate rows get distinct numbers, and task retries produce the
    same numbers regardless of file splits. Filtered-out rows leave gaps in the sequence.
    """
    metadata = rows.metadataColumn("_metadata")
    with_position = rows.withColumns(
        {"_block": metadata["file_path"], "_position": metadata["row_index"] + 1}
    )
    offsets = _block_offsets(
        with_position.groupBy("_block").agg(F.max("_position").alias("_size"))
    )
    if len(rows._jdf.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    row_id = col("_offset") + col("_position")
    with_offset = repartition_if_small(with_position).join(offsets, "_block")
    return with_offset.select(row_id.alias(name), *rows.columns)


def _block_offsets(block_sizes: DataFrame) -> DataFrame:
    running_total = F.sum("_size").over(Window.orderBy("_block"))
    return block_sizes.select("_block", (running_total - col("_size")).alias("_offset"))
