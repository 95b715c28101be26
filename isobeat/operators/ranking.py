"""Top-N, quantiles and sampling for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from isobeat.functions.numbers import uniform_hash

QUANTILE_SHARDS = 256
QUANTILE_STEPS = 1000


def top_per_group(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based ``position``.

    Spark also applies a row-number limit before the shuffle, so each task shuffles at most ``n``
    rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def most_frequent(label_col: str, count_col: str) -> Column:
    """Aggregate to the non-null label with the highest count, breaking ties by smallest label."""
    sort_key = struct(-col(count_col), col(label_col).alias("label"))
    return F.min(when(isnotnull(label_col), sort_key))["label"]


def weighted_percentiles(
    df: DataFrame, key: str, value_col: str, weight_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``row_count`` and a value per ``key`` and ``percentile``, within 0.1% rank error.

    ``weight_col`` holds the frequency of each distinct row. Each group is hashed into shards, each
    shard is reduced to 1,000 equal-weight buckets, and only those buckets are merged.
    """
    shard = pmod(xxhash64(*df.columns), lit(QUANTILE_SHARDS)).alias("shard")
    end_share = _cumulative_weight_share([key, "shard"], value_col)
    start_share = end_share - col("weight") / F.sum("weight").over(
        Window.partitionBy(key, "shard")
    )
    # A value that crosses a bucket boundary, such as a very frequent one, gets its own bucket.
    bucket = struct(
        floor(start_share * QUANTILE_STEPS), floor(end_share * QUANTILE_STEPS)
    )
    buckets = (
        df.select(key, shard, value_col, col(weight_col).alias("weight"))
        .withColumn("step", bucket)
        .groupBy(key, "shard", "step")
        .agg(F.max(value_col).alias(value_col), F.sum("weight").alias("weight"))
        .withColumn("share", _cumulative_weight_share([key], value_col))
        .withColumn("percentile", explode(lit(list(percentiles))))
    )
    candidate_value = when(col("share") * 100 >= col("percentile"), col(value_col))
    return buckets.groupBy(key, "percentile").agg(
        F.sum("weight").alias("row_count"), F.min(candidate_value).alias(value_col)
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], weight_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per group, uniformly and without replacement.

    ``weight_col`` holds the number of copies each distinct input row represents. Every copy gets an
    exponentially distributed arrival time, and the earliest are selected. A row's times are
    generated in order as a running sum of inter-arrival times, so a row with a billion copies costs
    no more than one with twenty.
    """
    value_cols = [column for column in df.columns if column != weight_col]
    copy_no = col("_copy")
    copy_count = col(weight_col)
    interarrival = -log(uniform_hash(lit(seed), *sorted(value_cols), copy_no)) / (
        copy_count - copy_no + 1
    )
    # A row can only be sampled if its first copy is among the earliest arrivals.
    candidates = top_per_group(df.withColumn("_copy", lit(1)), keys, size, interarrival)
    copy_numbers = explode(sequence(lit(1), least(copy_count, lit(size)).cast("int")))
    arrival_time = F.sum(interarrival).over(
        Window.partitionBy(*value_cols).orderBy(copy_no)
    )
    arrivals = candidates.withColumn("_copy", copy_numbers).withColumn(
        "_time", arrival_time
    )
    return top_per_group(arrivals, keys, size, "_time").select(*value_cols, "position")


def _cumulative_weight_share(keys: Sequence[str], value_col: str) -> Column:
    """Return the fraction of the group's total weight up to and including the current row."""
    window = Window.partitionBy(*keys).orderBy(value_col, "weight")
    running_total = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return running_total / F.sum("weight").over(full_window)
