"""Audits of three sources of bias introduced by the warehouse's business rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    struct,
    when,
)

from isobeat.concurrency import run_concurrently
from isobeat.functions.numbers import sum_or_zero, snap_to_zero
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.functions.statistics import gradient
from isobeat.operators.joins import cross_join_axis
from isobeat.operators.sequences import consecutive_run_id
from isobeat.warehouse.cleanse import located
from isobeat.warehouse.fact import AREA_MONTH_KEYS
from isobeat.warehouse.marts import AREA_CRIME_TYPE_KEYS
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.weather import FACTORS


def weather_coverage_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find consecutive months without weather data per study area, and count their incidents.

    These incidents are excluded from the fact table, so the area appears crime-free during the gap.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts, weather = run_concurrently(
        spark, warehouse.placed_counts, lambda: warehouse.study_weather
    )
    areas = warehouse.areas.select("boundary_id")
    return (
        cross_join_axis(areas, warehouse.read("dim_date"), "date_id")
        .join(weather, AREA_MONTH_KEYS, "left_anti")
        .join(counts, AREA_MONTH_KEYS, "left")
        .withColumn("run", consecutive_run_id(["boundary_id"], "date_id"))
        .groupBy("boundary_id", "run")
        .agg(
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            count("*").alias("month_count"),
            sum_or_zero("crime_count").alias("incident_count"),
        )
        .drop("run")
    )


def double_counted_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each authority's incidents that also match another, on a border or in an overlap.

    ``surplus_count`` is the authority's share of the overcount. Summed across authorities, it
    equals the amount by which their combined counts exceed the national count.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    incidents_with_areas = warehouse.grid.with_keys(
        located(warehouse.read("clean_incidents")), "areas"
    )
    area_count = array_size("areas")
    return (
        incidents_with_areas.groupBy(
            when(area_count > 1, struct(*POSITION_COLUMNS, "areas")).alias("shared")
        )
        .count()
        .select("shared.areas", "count")
        .withColumn("boundary_id", explode_outer("areas"))
        .filter(isnotnull("boundary_id"))
        .groupBy("boundary_id")
        .agg(
            count("*").alias("shared_locations"),
            F.sum("count").alias("shared_count"),
            F.sum(col("count") * (1 - 1 / area_count)).alias("surplus_count"),
        )
    )


def gradient_bias_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the gradient bias caused by missing readings, per crime type and weather factor.

    Each published gradient is compared with the least-squares slope over months with a reading.
    """
    crime = col("normalized_crime_per_month")
    x = col("x")
    published_slope = col("published")
    unbiased_slope = col("fair")
    slopes = (
        Warehouse(spark, data_dir, output_dir)
        .read("monthly_series")
        .unpivot([*AREA_CRIME_TYPE_KEYS, crime], list(FACTORS.values()), "measure", "x")
        .groupBy(*AREA_CRIME_TYPE_KEYS, "measure")
        .agg(
            gradient(crime, x).alias("published"),
            gradient(when(x.isNotNull(), crime), x).alias("fair"),
        )
    )
    bias = snap_to_zero(F.abs(published_slope - unbiased_slope))
    return slopes.groupBy("crime_type", "measure").agg(
        count(published_slope).alias("area_count"),
        count_if(bias > 0).alias("biased_count"),
        count_if(published_slope * unbiased_slope < 0).alias("reversed_count"),
        avg(bias).alias("mean_absolute_bias"),
        avg(F.abs(unbiased_slope)).alias("mean_absolute_slope"),
    )
