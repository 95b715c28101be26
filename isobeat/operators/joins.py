"""Join helpers that keep large tables from being shuffled, copied or evaluated twice."""

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    inline,
    sort_array,
    struct,
    when,
)

from isobeat.storage.scratch import materialize

BROADCAST_LIMIT_BYTES = 32 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return a conservative size estimate for a DataFrame without running a job.

    Uses the larger of the input file size and Spark's own estimate. Spark assumes the worst case
    for joins, so join results must be materialized to be recognised as small.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return max(_scan_size_bytes(plan), int(plan.stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files."""
    return _scan_size_bytes(df._jdf.queryExecution().analyzed())


def is_input_small(df: DataFrame) -> bool:
    """Return whether the total size of a DataFrame's input files is within the broadcast limit."""
    return input_bytes(df) <= BROADCAST_LIMIT_BYTES


def _scan_size_bytes(plan: JavaObject) -> int:
    scans = plan.collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is known to fit the broadcast limit. Always false for streams."""
    return not df.isStreaming and estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise fall back to a shuffle join.

    Plan statistics do not account for ``explode``. For an exploded DataFrame, pass a size proxy
    as ``sized_like``; ``df`` must be at most a bounded multiple of its size.
    """
    return (
        broadcast(df)
        if is_broadcastable(df if sized_like is None else sized_like)
        else df
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys exist in ``lookup_df``."""
    keys_df = broadcast_if_small(lookup_df.select(*keys))
    return df.join(keys_df, list(keys), "left_semi").select(*df.columns)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never forces a group into one task."""
    aggregates_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_null_safe(df, broadcast_if_small(materialize(aggregates_df)), *keys)


def distinct_values_array(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery with a dimension column's distinct values as a sorted array.

    Use only for data that does not grow with the number of incidents: months, areas and manually
    maintained sheets.
    """
    return df.agg(sort_array(collect_set(column))).scalar()


def cross_join_axis(df: DataFrame, axis: DataFrame, column: str) -> DataFrame:
    """Cross join with the distinct values of a report axis, which must have bounded cardinality.

    Use this to densify a report that has to show zeros for missing combinations.
    """
    axis_values = distinct_values_array(axis, column)
    return df.withColumn(column, axis_values).withColumn(column, explode(column))


def select_with_pushdown_barrier(
    df: DataFrame, keep: Column, *columns: str
) -> DataFrame:
    """Select ``columns`` from the rows that satisfy ``keep``, evaluating each column only once.

    Predicate pushdown inlines a projection's expressions into the filter, so each condition on a
    parsed column would parse it again. The generator acts as a barrier to that pushdown.
    """
    return df.select(inline(when(keep, array(struct(*columns)))))


def task_count(spark: SparkSession) -> int:
    """Return a task count that keeps all cores busy, capped at the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data explicitly, so that AQE does not coalesce it."""
    return df.repartition(task_count(df.sparkSession), *keys)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame if it is too small for its input splits to keep all cores busy."""
    return repartition_for_parallelism(df) if is_broadcastable(df) else df
