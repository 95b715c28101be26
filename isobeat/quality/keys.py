"""Audits of the warehouse's primary and foreign keys.

Persisted tables are audited as stored; any others are computed on the fly.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from isobeat.concurrency import map_concurrently
from isobeat.functions.numbers import sum_where
from isobeat.functions.text import look_up
from isobeat.operators.frames import literal_table, union_with_source
from isobeat.operators.keys import (
    find_orphans,
    match_foreign_keys,
    find_orphan_keys,
    profile_key,
    summarise_foreign_keys,
    count_keys_by_state,
)
from isobeat.storage.scratch import materialize
from isobeat.warehouse.fact import FOREIGN_KEYS
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES

# The expected unique key of each raw table.
RAW_KEYS = {
    "street_crimes": ("crime_ref",),
    "station_readings": ("feed", "yyyy", "mm"),
    "area_population": ("area_name",),
    "lsoa_bridge": ("lsoacode",),
    "calendar_months": ("cal_year", "cal_month"),
}

_KEY_COUNTS_SCHEMA = "state string, key_value array<string>, row_count bigint"


def audit_primary_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing and duplicate values in the nine primary keys and five raw candidate keys.

    The duplicate values and their counts are written to ``audit/repeated_keys``.
    """
    return report_primary_keys(Warehouse(spark, data_dir, output_dir), RAW_KEYS)


def audit_foreign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count orphaned fact and flood rows, and unreferenced dimension members.

    The orphaned key values and their counts are written to ``audit/orphan_keys``.
    """
    return report_foreign_keys(Warehouse(spark, data_dir, output_dir))


def report_primary_keys(
    warehouse: Warehouse, raw_keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return one summary row per table with a primary key and per raw table in ``raw_keys``."""
    spark = warehouse.spark
    keyed_tables = [name for name, definition in TABLES.items() if definition.key]
    counts_by_table = dict(
        zip(
            keyed_tables,
            map_concurrently(
                spark,
                lambda name: _count_built_table_keys(warehouse, name),
                keyed_tables,
            ),
        )
    )
    zero_count_row = literal_table(spark, [("unique", None, 0)], _KEY_COUNTS_SCHEMA)
    for name, columns in (raw_keys or {}).items():
        counts_by_table[name] = count_keys_by_state(
            warehouse.raw(name), *columns
        ).unionByName(zero_count_row)
    key_counts = materialize(union_with_source(counts_by_table))

    is_duplicate = col("state") == "repeated"
    warehouse.table("audit", "repeated_keys").replace(
        key_counts.filter(is_duplicate).drop("state")
    )
    return key_counts.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"),
        sum_where(col("state") == "missing", "row_count").alias("missing_key_rows"),
        count_if(is_duplicate).alias("repeated_keys"),
        (sum_where(is_duplicate, "row_count") - count_if(is_duplicate)).alias(
            "surplus_rows"
        ),
    )


def report_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Return one summary row per foreign key of the fact and flood tables."""
    matches = materialize(_audit_child_tables(warehouse, match_foreign_keys))
    warehouse.table("audit", "orphan_keys").replace(find_orphan_keys(matches))
    return summarise_foreign_keys(matches, "child_table", "parent_table")


def report_orphans(warehouse: Warehouse) -> DataFrame:
    """Return ``orphan_rows`` for each violated foreign key. Cheaper than the full report."""
    return (
        warehouse.table("audit", "orphan_keys")
        .replace(_audit_child_tables(warehouse, find_orphans))
        .groupBy("child_table", "parent_table")
        .agg(F.sum("child_rows").alias("orphan_rows"))
    )


def _audit_child_tables(
    warehouse: Warehouse, audit_fn: Callable[..., DataFrame]
) -> DataFrame:
    dimensions = warehouse.dimensions
    parents_by_child = {
        "fact_incident": dimensions,
        "flood_events": {"date_id": dimensions["date_id"]},
    }
    results = {
        name: audit_fn(warehouse.read(name), parents)
        for name, parents in parents_by_child.items()
    }
    parent_table = look_up("key_column", FOREIGN_KEYS)
    return union_with_source(results, "child_table").withColumn(
        "parent_table", parent_table
    )


def _count_built_table_keys(warehouse: Warehouse, name: str) -> DataFrame:
    """Count keys by state, shuffling by key only if the much cheaper profile finds duplicates."""
    df = warehouse.read_keyed(name)
    key = TABLES[name].key
    profile = profile_key(df, key).first()
    if profile.distinct_keys < profile.filled_keys:
        return count_keys_by_state(df, key)
    missing_count = profile.row_count - profile.filled_keys
    state_counts = [
        ("unique", None, profile.filled_keys),
        ("missing", None, missing_count),
    ]
    return literal_table(warehouse.spark, state_counts, _KEY_COUNTS_SCHEMA)
