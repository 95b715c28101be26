"""Partitioning and sort order of the incident and fact tables, so updates avoid a full scan.

Jobs can prune or overwrite individual partitions. Sorting within a file gives each Parquet page a
narrow range of months and coordinates, so filters on those columns skip most pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod

from isobeat.functions.months import filing_year
from isobeat.operators.joins import is_input_small, repartition_for_parallelism
from isobeat.storage.splits import MIN_SPLIT_BYTES, small_splits
from isobeat.warehouse.cleanse import with_date_id

INCIDENT_PARTITIONS = ("filing_year",)
FACT_PARTITIONS = ("year", "area_bucket")

# Session config key for the number of area buckets per year of facts. Updating an area rewrites one
# bucket, so more buckets mean cheaper updates and smaller files. It may differ between writes.
BUCKETS_SETTING = "spark.isobeat.facts.areaBuckets"
DEFAULT_AREA_BUCKETS = 8
STRIPS_PER_DEGREE = 4

# Dictionary encoding is slow for these high-cardinality columns. Once sorted, their repeated values
# compress without it.
_PLAIN_COLUMNS = ("crime_id", "longitude", "latitude", "point.lon", "point.lat")
_PARQUET_OPTIONS = {
    **{f"parquet.enable.dictionary#{column}": "false" for column in _PLAIN_COLUMNS},
    # A file can be split across tasks only at row group boundaries.
    "parquet.block.size": str(MIN_SPLIT_BYTES),
}


def lay_out_incidents(incidents: DataFrame) -> DataFrame:
    """Partition cleansed incidents by year and sort them by ``date_id`` and position."""
    with_filing_year = with_date_id(incidents).withColumn(
        "filing_year", filing_year(col("year"))
    )
    spatial_keys = spatial_sort_keys(col("longitude"), col("latitude"))
    return _partition_and_sort(
        with_filing_year, INCIDENT_PARTITIONS, "date_id", *spatial_keys
    )


def lay_out_facts(facts: DataFrame) -> DataFrame:
    """Partition facts by year and area bucket, and sort them by month and area."""
    num_buckets = int(
        facts.sparkSession.conf.get(BUCKETS_SETTING, str(DEFAULT_AREA_BUCKETS))
    )
    bucketed = facts.withColumn(
        "area_bucket", pmod("boundary_id", lit(num_buckets)).cast("int")
    )
    return _partition_and_sort(bucketed, FACT_PARTITIONS, "date_id", "boundary_id")


def save_sorted(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write sorted incidents or facts, using small input splits to bound each task's sort size."""
    with small_splits(rows):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)


def spatial_sort_keys(longitude: Column, latitude: Column) -> list[Column]:
    """Return sort keys that cluster nearby points: latitude strip, then longitude."""
    return [floor(latitude * STRIPS_PER_DEGREE), longitude]


def _partition_and_sort(
    rows: DataFrame, partition_columns: tuple[str, ...], *sort_keys: Column | str
) -> DataFrame:
    """Sort within partitions. Only small inputs are repartitioned, to write one file per folder."""
    partitioned = (
        repartition_for_parallelism(rows, *partition_columns)
        if is_input_small(rows)
        else rows
    )
    return partitioned.sortWithinPartitions(*partition_columns, *sort_keys)
