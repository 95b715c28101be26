"""First stage: cleanse raw incidents, readings, boundaries and floods, and write the clean tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from isobeat.operators.frames import union_with_source
from isobeat.warehouse.model import Warehouse

# Maps each clean table to its raw source table.
SOURCES = {
    "clean_incidents": "street_crimes",
    "clean_weather": "station_readings",
    "clean_boundaries": "la_boundaries",
    "flood_events": "floods",
}
CLEANSE_INPUTS = (*SOURCES.values(), "station_feeds")


def cleanse_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the four clean tables and return their input, output and missing-location counts."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.check_inputs(CLEANSE_INPUTS)
    warehouse.build(SOURCES, replace=SOURCES)
    row_counts = {}
    for name, source in SOURCES.items():
        missing_location = (
            "vertex_count = 0" if name == "clean_boundaries" else "NOT has_point"
        )
        output_counts = warehouse.read(name).agg(
            count("*").alias("rows_out"),
            count_if(expr(missing_location)).alias("rows_unlocated"),
        )
        rows_in = warehouse.raw(source).agg(count("*")).scalar()
        row_counts[name] = output_counts.select(rows_in.alias("rows_in"), "*")
    return union_with_source(row_counts)


def clean_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean incident table by parsing, recoding and assigning a key to every raw row.

    Most incidents have no source ID, so ``crime_id`` is a newly generated surrogate key.
    """
    incidents = Warehouse(spark, data_dir, output_dir).rebuild("clean_incidents")
    return incidents.drop("point", "date_id", "filing_year")


def clean_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean weather table from the valid monthly readings of all active feeds."""
    return Warehouse(spark, data_dir, output_dir).rebuild("clean_weather").drop("point")


def clean_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean boundary table, with codes and names conformed to the lookup tables."""
    return (
        Warehouse(spark, data_dir, output_dir).rebuild("clean_boundaries").drop("shape")
    )


def flood_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the flood event table, with typed columns and a key."""
    return Warehouse(spark, data_dir, output_dir).rebuild("flood_events").drop("point")
