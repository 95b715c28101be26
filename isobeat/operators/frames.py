"""Helpers for building small literal DataFrames and for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct


def literal_table(
    spark: SparkSession, rows: Iterable[tuple[Any, ...]], schema: str
) -> DataFrame:
    """Build a small typed DataFrame from literals in the query plan, avoiding a Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.tvf.inline(structs.cast(f"array<struct<{schema}>>"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], column: str = "table_name"
) -> DataFrame:
    """Like ``union_all``, but prepend a column with the name of each row's source table."""
    return union_all(
        df.select(lit(name).alias(column), "*") for name, df in dfs_by_name.items()
    )
