"""Validate primary and foreign key constraints, which Parquet tables cannot enforce."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    concat,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    shiftright,
    struct,
    when,
)

from isobeat.functions.numbers import sum_or_zero, sum_where
from isobeat.functions.text import blank_to_null
from isobeat.operators.frames import union_all
from isobeat.operators.joins import broadcast_if_small


class KeyViolation(ValueError):
    """Raised when a key is null, duplicated, or has no matching parent row."""


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row of exact stats for an integer key: row, non-null and distinct counts, range.

    Keys are packed into 64-bit bitmaps, so a dense key shuffles only one row per 64 values.
    """
    value = col(key).cast("long")
    word_index = shiftright(value, 6)
    bit_index = value.bitwiseAND(63).cast("int")
    distinct_count = bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    )
    word_stats_df = df.groupBy(word_index).agg(
        count("*").alias("row_count"),
        count(value).alias("filled_keys"),
        distinct_count.alias("distinct_keys"),
        F.min(value).alias("min_key"),
        F.max(value).alias("max_key"),
    )
    return word_stats_df.agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("row_count", "filled_keys", "distinct_keys")
        ),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
    )


def require_primary_key(df: DataFrame, key: str) -> None:
    """Raise ``KeyViolation`` unless an integer key is non-null and unique."""
    stats = profile_key(df, key).first()
    if stats.distinct_keys != stats.row_count:
        raise KeyViolation(
            f"{key} is missing in {stats.row_count - stats.filled_keys} rows "
            f"and repeated in {stats.filled_keys - stats.distinct_keys}"
        )


def count_keys_by_state(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows by key ``state``, comparing trimmed keys case-insensitively.

    Returns one row per 'repeated' key, with its ``key_value``, one row for all 'unique' keys, and
    one for all 'missing' keys. A key is missing if any of its columns is null or blank.
    """
    normalized_keys = [
        lower(blank_to_null(col(name).cast("string"))).alias(name) for name in columns
    ]
    key_counts_df = df.groupBy(*normalized_keys).count()
    is_missing = isnull(concat(*columns))
    is_duplicate = ~is_missing & (col("count") > 1)
    state = (
        when(is_missing, "missing").when(is_duplicate, "repeated").otherwise("unique")
    )
    key_value = when(is_duplicate, array(*columns))
    return key_counts_df.groupBy(
        state.alias("state"), key_value.alias("key_value")
    ).agg(F.sum("count").alias("row_count"))


def match_foreign_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``child_rows`` and ``parent_rows`` for each ``key_column`` and ``key_value``.

    ``parents`` maps each integer foreign key column to the table it references. The child is
    scanned once and pre-aggregated, so a hot key becomes a single row. Every key column gets a
    row for the null value, even if both tables are empty.
    """
    key_values = array(*(col(column).cast("long") for column in parents))
    child_counts_df = (
        child.groupBy(*parents).count().select(posexplode(key_values), "count", lit(0))
    )
    count_dfs, zero = [child_counts_df], lit(0)
    single_row_df = child.sparkSession.range(1, numPartitions=1)
    for position, (column, parent_df) in enumerate(parents.items()):
        count_dfs.append(
            parent_df.select(lit(position), col(column).cast("long"), zero, lit(1))
        )
        count_dfs.append(single_row_df.select(lit(position), lit(None), zero, zero))
    count_cols = ("child_rows", "parent_rows")
    totals_df = (
        union_all(df.toDF("position", "key_value", *count_cols) for df in count_dfs)
        .groupBy("position", "key_value")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    key_column = get(lit(list(parents)), "position")
    return totals_df.select(
        key_column.alias("key_column"), "key_value", "child_rows", "parent_rows"
    )


def find_orphan_keys(matches_df: DataFrame) -> DataFrame:
    """Filter ``match_foreign_keys`` output to the non-null keys that have no parent row."""
    return matches_df.filter("key_value IS NOT NULL AND parent_rows = 0").drop(
        "parent_rows"
    )


def summarise_foreign_keys(matches_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count total, null-key and orphaned child rows, and unused parent rows, per foreign key."""
    is_null = isnull("key_value")
    return matches_df.groupBy(*group_cols).agg(
        F.sum("child_rows").alias("child_rows"),
        sum_where(is_null, "child_rows").alias("null_key_rows"),
        sum_where(~is_null & (col("parent_rows") == 0), "child_rows").alias(
            "orphan_rows"
        ),
        sum_where(is_null | (col("child_rows") == 0), "parent_rows").alias(
            "unused_parent_rows"
        ),
    )


def find_orphans(
    child: DataFrame, parents: Mapping[str, DataFrame], mandatory: Collection[str] = ()
) -> DataFrame:
    """Return orphaned keys, as ``find_orphan_keys`` does, plus nulls in ``mandatory`` columns.

    Parent keys must be unique. Keys are looked up while the child is scanned, so only violating
    rows reach the aggregation.
    """
    df, violation_checks = child.select(*parents), {}
    for column, parent_df in parents.items():
        parent_keys_df = parent_df.select(column, lit(True).alias(f"_has_{column}"))
        df = df.join(broadcast_if_small(parent_keys_df), column, "left")
        violation_checks[column] = isnull(f"_has_{column}") & (
            isnotnull(column) | (column in mandatory)
        )
    violation_structs = (
        when(is_violation, struct(lit(column), col(column).cast("long")))
        for column, is_violation in violation_checks.items()
    )
    violations_df = df.filter(reduce(or_, violation_checks.values())).select(
        inline(array_compact(array(*violation_structs))).alias(
            "key_column", "key_value"
        )
    )
    return violations_df.groupBy(violations_df.columns).agg(
        count("*").alias("child_rows")
    )


def require_foreign_keys(
    child: DataFrame, parents: Mapping[str, DataFrame], mandatory: Collection[str] = ()
) -> None:
    """Raise ``KeyViolation`` if a foreign key has no parent row or a ``mandatory`` key is null."""
    invalid_cols = (
        find_orphans(child, parents, mandatory)
        .agg(collect_set("key_column"))
        .first()[0]
    )
    if invalid_cols:
        raise KeyViolation(
            f"some values of {', '.join(sorted(invalid_cols))} point to nothing"
        )
