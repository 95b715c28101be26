"""Second stage: build the seven dimensions from the clean tables and the lookup tables.

Rebuilding a dimension whose members have changed reassigns its keys, making the fact table stale.
"""

from pyspark.sql import DataFrame, SparkSession

from isobeat.operators.frames import union_with_source
from isobeat.operators.keys import profile_key
from isobeat.plans.star import build_star
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES, sources_of, get_tables_for_stages

DIMENSION_INPUTS = ("area_population", "area_deprivation", "calendar_months")


def dimension_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the seven dimensions and profile their keys. Missing clean tables are built first."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.check_inputs(DIMENSION_INPUTS)
    names = get_tables_for_stages("dimension")
    build_star(warehouse, set(names).union(*map(sources_of, names)), replace=names)
    profiles = {
        name: profile_key(warehouse.read(name), TABLES[name].key) for name in names
    }
    return union_with_source(profiles).drop("filled_keys")


def dim_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the case outcome dimension."""
    return Warehouse(spark, data_dir, output_dir).rebuild("dim_outcome")


def dim_reported_by(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension of police forces that report incidents."""
    return Warehouse(spark, data_dir, output_dir).rebuild("dim_reported_by")


def dim_falls_within(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension of police forces with jurisdiction over incidents."""
    return Warehouse(spark, data_dir, output_dir).rebuild("dim_falls_within")


def dim_crime_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the crime type dimension, with severity, theft and correlation flags."""
    return Warehouse(spark, data_dir, output_dir).rebuild("dim_crime_type")


def dim_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each area's monthly weather from its own stations, falling back to the nearest.

    A month with no readings from an area's stations has no row, so the corresponding incidents are
    excluded from the fact table.
    """
    return Warehouse(spark, data_dir, output_dir).rebuild("dim_weather")


def dim_boundary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension of in-scope areas, with population and income deprivation."""
    return Warehouse(spark, data_dir, output_dir).rebuild("dim_boundary").drop("shape")


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension of in-scope months, with their seasons."""
    return Warehouse(spark, data_dir, output_dir).rebuild("dim_date")
