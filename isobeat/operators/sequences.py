"""Consecutive runs and change detection over ordered rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lag,
    max_by,
    min_by,
    row_number,
    unix_seconds,
    when,
)

SECONDS_PER_BLOCK = 3600


def consecutive_run_id(keys: Sequence[str], position_col: str) -> Column:
    """Return an ID for each run of distinct, consecutive positions in a group (gaps and islands)."""
    return col(position_col) - row_number().over(
        Window.partitionBy(*keys).orderBy(position_col)
    )


def value_at_month_offset(value_col: str, keys: Sequence[str], months: int) -> Column:
    """Return the group's value at ``date_id + months``, or null if there is no such row."""
    window = Window.partitionBy(*keys).orderBy("date_id")
    return F.max(value_col).over(window.rangeBetween(months, months))


def detect_value_changes(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return rows whose non-null value differs from the key's ``previous``, with a ``change_no``.

    Rows must be unique per key and timestamp. To mitigate skew, rows are compared within hourly
    blocks and only the block summaries are ordered per key, so a hot key is spread across tasks.
    """
    block_keys = [key, "_block"]
    current = col(value_col)
    previous = col("previous")
    block_window = Window.partitionBy(*block_keys).orderBy(time_col)
    hour = floor(unix_seconds(time_col) / SECONDS_PER_BLOCK)
    with_previous = df.withColumn("_block", hour).withColumn(
        "previous", lag(value_col).over(block_window)
    )

    summaries = with_previous.groupBy(*block_keys).agg(
        min_by(value_col, time_col).alias("first"),
        max_by(value_col, time_col).alias("last"),
        count_if(previous != current).alias("inner_changes"),
    )
    key_window = Window.partitionBy(key).orderBy("_block")
    change_count = col("inner_changes") + when(
        col("inherited") != col("first"), 1
    ).otherwise(0)
    block_start_state = summaries.withColumn(
        "inherited", lag("last").over(key_window)
    ).select(
        *block_keys,
        "inherited",
        (F.sum(change_count).over(key_window) - change_count).alias("earlier_changes")
    )

    change_no = col("earlier_changes") + row_number().over(block_window)
    return (
        with_previous.join(block_start_state, block_keys)
        .withColumn("previous", coalesce(previous, "inherited"))
        .filter(previous != current)
        .select(*df.columns, "previous", change_no.cast("int").alias("change_no"))
    )
