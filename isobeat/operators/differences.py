"""Row-level diff between two snapshots of a table."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

CHANGE_TYPES = ("added", "removed", "changed")


def diff_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the keys of rows that differ, with a ``change`` column: added, removed or changed.

    Keys must be unique. Comparisons are null-safe, including on keys. Doubles are considered
    equal when ``abs(new - old) <= tolerance * (1 + abs(old))``.
    """
    value_types = {name: dtype for name, dtype in before_df.dtypes if name not in keys}

    def is_unchanged(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        if value_types[name] != "double":
            return old.eqNullSafe(new)
        # Spark orders NaN above all numbers, so infinity and NaN never pass the tolerance check.
        is_close = F.abs(new - old) / (1 + F.abs(old)) <= tolerance
        return old.eqNullSafe(new) | is_close

    old_df, new_df = (
        df.select(
            struct(*keys).alias("key"), struct(lit(True), *value_types).alias(side)
        )
        for side, df in (("old", before_df), ("new", after_df))
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(reduce(and_, map(is_unchanged, value_types), lit(True)), None)
        .otherwise("changed")
    )
    joined_df = old_df.join(new_df, "key", "full")
    return joined_df.select("key.*", change_type.alias("change")).filter(
        isnotnull("change")
    )
