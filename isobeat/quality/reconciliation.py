"""Reconciliation of clean incidents with the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    array_min,
    array_size,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count,
    get,
    isnull,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from isobeat.concurrency import run_concurrently
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.geography.areas import map_codes_to_areas
from isobeat.operators.joins import broadcast_if_small, semi_join, distinct_values_array
from isobeat.operators.labels import merge_case_variants
from isobeat.storage.scratch import materialize
from isobeat.warehouse.cleanse import with_date_id
from isobeat.warehouse.dimensions import is_excluded
from isobeat.warehouse.model import Warehouse


def fact_loss_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each force's incidents by retention status (``fate``): kept, or the drop reason.

    Dropped incidents are written to ``audit/lost_incidents`` with their drop reason.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    is_dropped = col("fate") != "kept"
    details = struct(
        "crime_id", "year", "month", *POSITION_COLUMNS, "crime_type", "covering_ids"
    )
    # Details are null for retained rows, so a single pass feeds both outputs cheaply.
    classified = materialize(
        classify_incident_retention(warehouse).select(
            "reported_by",
            "fate",
            "fact_rows",
            when(is_dropped, details).alias("details"),
        )
    )
    dropped_incidents = classified.filter(is_dropped).select(
        "details.*", "reported_by", "fate"
    )
    warehouse.table("audit", "lost_incidents").replace(dropped_incidents)
    counts = classified.groupBy("reported_by", "fate").agg(
        count("*").alias("incident_count"), F.sum("fact_rows").alias("fact_rows")
    )
    return merge_case_variants(counts, ["reported_by"], "fate")


def area_assignment_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the areas assigned by LSOA code with those assigned by spatial join, per force."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    boundaries = semi_join(
        warehouse.read("clean_boundaries"), warehouse.areas, "boundary_id"
    )
    code_groups = map_codes_to_areas(
        warehouse.raw("lsoa_bridge"), warehouse.areas
    ).groupBy("code_key")
    grid, areas_by_code = run_concurrently(
        spark,
        lambda: warehouse.grid_of(boundaries, "boundary_id"),
        lambda: materialize(
            code_groups.agg(collect_set("boundary_id").alias("by_code"))
        ),
    )
    incidents = warehouse.read("clean_incidents").select(
        "reported_by", "lsoa_code", *POSITION_COLUMNS
    )
    assignments = grid.with_keys(incidents, "by_shape").join(
        broadcast_if_small(areas_by_code), lower("lsoa_code") == col("code_key"), "left"
    )
    match_status = _compare_area_sets(col("by_shape"), col("by_code"))
    counts = assignments.groupBy("reported_by", match_status.alias("verdict")).agg(
        count("*").alias("incident_count")
    )
    force_total = F.sum("incident_count").over(Window.partitionBy("reported_by"))
    share = col("incident_count") / force_total
    return merge_case_variants(counts, ["reported_by"], "verdict").withColumn(
        "share", share
    )


def classify_incident_retention(warehouse: Warehouse) -> DataFrame:
    """Add retention status (``fate``), ``covering_ids`` and ``fact_rows`` to each clean incident.

    Each row holds its covering areas as an array and is joined to the areas with weather data for
    its month. This avoids exploding incidents by area and re-aggregating them.
    """
    spark, rules = warehouse.spark, warehouse.rules
    grid, weather = run_concurrently(
        spark, lambda: warehouse.grid, lambda: warehouse.study_weather
    )
    weather_coverage = materialize(
        warehouse.read("dim_date")
        .join(weather, "date_id", "left")
        .groupBy("date_id")
        .agg(collect_list("boundary_id").alias("with_weather"))
    )
    study_area_ids = distinct_values_array(warehouse.areas, "boundary_id")
    incidents = with_date_id(warehouse.read_keyed("clean_incidents"))

    covering_ids = col("covering_ids")
    weather_area_count = col("supplied")
    min_id = array_min(covering_ids)
    max_id = array_max(covering_ids)
    retention_status = (
        when(isnull("with_weather"), "no_month")
        .when(isnull("reported_by"), "no_force")
        .when(isnull("crime_type"), "no_type")
        .when(~col("has_point"), "no_point")
        .when(array_size(covering_ids) == 0, "no_shape")
        .when(is_excluded(min_id, rules) & is_excluded(max_id, rules), "excluded_area")
        .when(weather_area_count > 0, "kept")
        .when(_intersection_size(covering_ids, study_area_ids) > 0, "no_weather")
        .otherwise("no_population")
    )
    return (
        grid.with_keys(incidents, "covering_ids")
        .join(broadcast_if_small(weather_coverage), "date_id", "left")
        .withColumn("supplied", _intersection_size(covering_ids, col("with_weather")))
        .withColumn("fate", retention_status)
        .withColumn(
            "fact_rows", when(col("fate") == "kept", weather_area_count).otherwise(0)
        )
        .drop("with_weather", "supplied")
    )


def _intersection_size(small_array: Column, large_array: Column) -> Column:
    """Return the intersection size, without building a set in the common single-element case."""
    single_match = array_contains(large_array, get(small_array, 0)).cast("int")
    return when(array_size(small_array) <= 1, single_match).otherwise(
        size(array_intersect(large_array, small_array))
    )


def _compare_area_sets(by_shape: Column, by_code: Column) -> Column:
    """Return the match status of two sets of areas. ``by_code`` is null rather than empty."""
    no_shape_match = array_size(by_shape) == 0
    no_code_match = isnull(by_code)
    return (
        when(no_shape_match & no_code_match, "neither")
        .when(no_code_match, "shape_only")
        .when(no_shape_match, "code_only")
        .when(sort_array(by_shape) == sort_array(by_code), "same")
        .when(arrays_overlap(by_shape, by_code), "overlap")
        .otherwise("different")
    )
