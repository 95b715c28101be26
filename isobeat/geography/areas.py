"""Jobs that assign incidents to areas and compute area sizes and shared borders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lower,
    try_divide,
    zeroifnull,
)

from isobeat.functions.shapes import bounds, rings, vertex_pairs, vertices
from isobeat.functions.sphere import POSITION_COLUMNS, distance_m, point
from isobeat.functions.text import blank_to_null
from isobeat.operators.edges import compute_surface_areas
from isobeat.operators.joins import broadcast_if_small
from isobeat.storage.scratch import materialize
from isobeat.warehouse.fact import join_incidents_to_boundaries
from isobeat.warehouse.model import Warehouse


def incident_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Spatially join each geolocated incident to every shape that covers it.

    Incidents dropped from the fact table are included. A point on a shared border matches both
    areas.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    incidents = warehouse.read("clean_incidents")
    joined = join_incidents_to_boundaries(
        incidents, warehouse.grid, "year", "month", "crime_type"
    )
    return joined.select(
        "boundary_id", "year", "month", *POSITION_COLUMNS, "crime_type"
    )


def boundary_by_area_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign incidents to areas by census code instead of coordinates.

    This avoids a spatial join, but drops incidents without a known code and duplicates those
    whose code appears more than once in the bridge table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    codes = map_codes_to_areas(
        warehouse.raw("lsoa_bridge"), warehouse.read("dim_boundary")
    )
    return (
        warehouse.read("clean_incidents")
        .join(
            broadcast_if_small(materialize(codes)),
            lower("lsoa_code") == col("code_key"),
        )
        .select("boundary_id", "lsoa_code", "year", "month", "crime_type", "has_point")
    )


def area_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each authority's surface area, bounding box and, if in scope, population density."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    boundaries = warehouse.read("clean_boundaries")
    bbox = bounds(vertices(col("shape")))
    populations = warehouse.read("dim_boundary").select("boundary_id", "population")
    return (
        boundaries.withColumns(bbox)
        .join(compute_surface_areas(boundaries, "boundary_id"), "boundary_id", "left")
        .select("boundary_id", zeroifnull("area_km2").alias("area_km2"), *bbox)
        .join(populations, "boundary_id", "left")
        .withColumn("pop_density", try_divide("population", "area_km2"))
        .drop("population")
    )


def area_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List adjacent authorities in both directions, with shared edge count and length in metres."""
    return find_shared_borders(
        Warehouse(spark, data_dir, output_dir).read("clean_boundaries")
    )


def map_codes_to_areas(bridge: DataFrame, areas: DataFrame) -> DataFrame:
    """Join the bridge table to areas by name, returning ``code_key`` and ``boundary_id``."""
    bridge_keys = bridge.select(
        lower(blank_to_null("lsoacode")).alias("code_key"),
        lower(blank_to_null("la_name")).alias("name_key"),
    )
    area_keys = areas.select("boundary_id", lower("la_name").alias("name_key"))
    return bridge_keys.dropna().join(area_keys, "name_key").drop("name_key")


def find_shared_borders(boundaries: DataFrame) -> DataFrame:
    """Return ordered pairs of areas that share a complete edge, not just a vertex.

    The self-join is keyed on edge endpoints, so cost scales with edges rather than area pairs.
    """
    start, end = col("start"), col("end")
    edges = (
        boundaries.select("boundary_id", explode(rings(col("shape"))).alias("ring"))
        .select("boundary_id", inline(vertex_pairs(col("ring"))))
        .filter(start != end)
        .select(
            "boundary_id", least(start, end).alias("a"), greatest(start, end).alias("b")
        )
        .select("boundary_id", "a.*", "b.*")
        .toDF("boundary_id", "x1", "y1", "x2", "y2")
    )
    join_keys = ["x1", "y1", "x2", "y2"]
    unique_edges = edges.distinct()
    return (
        unique_edges.join(
            unique_edges.withColumnRenamed("boundary_id", "neighbour_id"), join_keys
        )
        .filter("boundary_id != neighbour_id")
        .groupBy("boundary_id", "neighbour_id")
        .agg(
            count("*").alias("shared_edges"),
            F.sum(distance_m(point("x1", "y1"), point("x2", "y2"))).alias("border_m"),
        )
    )
