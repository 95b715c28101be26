"""Build dimension tables from a column's distinct labels, compared case-insensitively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lower, substring, zeroifnull

from isobeat.operators.joins import broadcast_if_small, join_null_safe
from isobeat.operators.numbering import number_rows


def folded(column: str) -> Column:
    """Lowercase a label column, keeping its name, for use as a grouping or join key."""
    return lower(column).alias(column)


def distinct_members(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate labels, including null, keeping the case variant that sorts first by code point."""
    # Drop exact duplicates first so that the large aggregation needs only a hash set.
    variants_df = df.select(column).distinct()
    return (
        variants_df.groupBy(lower(column))
        .agg(F.min(column).alias(column))
        .select(column)
    )


def merge_case_variants(
    counts_df: DataFrame, label_cols: Sequence[str], *keys: str
) -> DataFrame:
    """Merge rows whose ``label_cols`` differ only in case, keeping the variant that sorts first.

    All columns except ``label_cols`` and ``keys`` are summed. If ``counts_df`` covers every row of
    a table, the labels match those in its dimensions without another scan of that table.
    """
    for label_col in label_cols:
        counts_df = counts_df.withColumn(
            label_col, F.min(label_col).over(Window.partitionBy(lower(label_col)))
        )
    totals = [
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name not in (*label_cols, *keys)
    ]
    return counts_df.groupBy(*label_cols, *keys).agg(*totals)


def key_members(members: DataFrame, column: str) -> DataFrame:
    """Assign the surrogate key ``<column>_id``, numbering members from 1 in label order."""
    key = f"{column}_id"
    numbered_df = number_rows(members, key, substring(column, 1, 2), column)
    return numbered_df.withColumn(key, col(key).cast("int"))


def add_members(dimension_df: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Append new members to a dimension. Existing members keep their key and spelling."""
    key = f"{column}_id"
    existing_df = dimension_df.select(lower(column).alias("_label"))
    incoming_df = members.withColumn("_label", lower(column))
    new_members_df = join_null_safe(
        incoming_df, existing_df, "_label", how="left_anti"
    ).select(column)
    max_key = dimension_df.agg(zeroifnull(F.max(key))).scalar()
    inserts_df = key_members(new_members_df, column).withColumn(key, col(key) + max_key)
    return dimension_df.select(key, column).unionByName(inserts_df)


def update_member_spellings(
    dimension_df: DataFrame, members: DataFrame, column: str
) -> DataFrame:
    """Replace each dimension label with its case variant in ``members`` if that sorts first."""
    incoming_df = members.select(col(column).alias("_offered"))
    joined_df = dimension_df.join(
        incoming_df, lower(column) == lower("_offered"), "left"
    )
    return joined_df.withColumn(column, least(column, "_offered")).drop("_offered")


def look_up_member(df: DataFrame, dimension_df: DataFrame, column: str) -> DataFrame:
    """Spell a label as its dimension does, and add the dimension's other columns.

    A null label matches nothing, not even the null member, and keeps its row.
    """
    lookup_df = broadcast_if_small(dimension_df.withColumn("_label", lower(column)))
    normalized_df = df.withColumn("_label", lower(column)).drop(column)
    return normalized_df.join(lookup_df, "_label", "left").drop("_label")
