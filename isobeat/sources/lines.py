"""Read text files with line numbers, so that rejected lines can be traced to their source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from isobeat.operators.joins import broadcast_if_small
from isobeat.storage.scratch import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` (full path), 1-based ``line_no`` and ``line_text`` of every line.

    Large files are read in multiple splits. Lines are numbered within each split, then offset by
    the line count of the preceding splits, which avoids shuffling the text.
    """
    split_keys = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offset = running_total - col("size") - col("first") + 1
    split_offsets = materialize(split_stats.select(*split_keys, offset.alias("shift")))
    return lines.join(broadcast_if_small(split_offsets), split_keys).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )
