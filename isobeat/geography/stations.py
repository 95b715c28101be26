"""Jobs that match weather stations to areas and incidents and compute their distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from isobeat.concurrency import run_concurrently
from isobeat.functions.months import year_of
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.joins import semi_join
from isobeat.operators.nearest import join_nearest_site
from isobeat.operators.ranking import weighted_percentiles
from isobeat.operators.shape_distance import compute_all_distances
from isobeat.storage.scratch import materialize
from isobeat.warehouse.cleanse import located, with_date_id
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.weather import (
    average_by_active_sites,
    get_distinct_sites,
    compute_site_temperatures,
)

PERCENTILES = (25, 50, 90, 99)


def area_station_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the distance from every authority's shape to every station site; 0 if inside.

    The result is a full distance matrix for inspection and has no downstream dependencies.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    sites = get_distinct_sites(warehouse.read("clean_weather"))
    return compute_all_distances(
        sites, warehouse.read("clean_boundaries"), "boundary_id"
    )


def area_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each authority's weather sites: all those inside it, falling back to the nearest."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    sites = warehouse.read("clean_weather").groupBy(*POSITION_COLUMNS)
    reading_counts = sites.agg(count("*").alias("reading_count"))
    return warehouse.area_sites.join(reading_counts, list(POSITION_COLUMNS)).select(
        "boundary_id", *POSITION_COLUMNS, "is_inside", "distance_m", "reading_count"
    )


def nearest_active_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each authority's monthly weather from the nearest sites active in that month.

    Unlike the weather dimension, this has no gaps where a station paused or closed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    boundaries = warehouse.read("clean_boundaries")
    dates = warehouse.read("dim_date")
    return average_by_active_sites(boundaries, warehouse.site_months, dates)


def incident_nearest_station(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the nearest active site and its temperature for each incident location and month."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    dates = warehouse.read("dim_date")
    counts = (
        located(with_date_id(warehouse.read("clean_incidents")), "date_id")
        .groupBy(*POSITION_COLUMNS, "date_id")
        .agg(count("*").alias("incident_count"))
    )
    locations, sites = run_concurrently(
        spark,
        lambda: materialize(semi_join(counts, dates, "date_id")),
        lambda: compute_site_temperatures(warehouse.site_months),
    )
    return join_nearest_site(locations, sites, by=["date_id"]).select(
        *POSITION_COLUMNS,
        "date_id",
        "incident_count",
        col("site_longitude").alias("station_longitude"),
        col("site_latitude").alias("station_latitude"),
        "distance_m",
        "average_temp",
    )


def approx_station_distance_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly percentiles of each fact's distance to its area's nearest assigned site."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    locations = materialize(
        warehouse.fact_counts(*POSITION_COLUMNS)
        .groupBy(
            "boundary_id", *POSITION_COLUMNS, year_of(col("date_id")).alias("year")
        )
        .agg(F.sum("crime_count").alias("crime_count"))
    )
    sites = materialize(warehouse.area_sites.select("boundary_id", *POSITION_COLUMNS))
    distances = join_nearest_site(locations, sites, by=["boundary_id"])
    return weighted_percentiles(
        distances, "year", "distance_m", "crime_count", PERCENTILES
    )
