"""Aggregate station readings into monthly weather per area.

Readings are pre-aggregated by site and month. Unlike means, sums and counts can be re-aggregated,
so sites with many readings do not cause skew downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.joins import semi_join
from isobeat.operators.shape_distance import (
    find_candidate_sites,
    keep_closest,
    compute_pair_distances,
)
from isobeat.storage.scratch import materialize
from isobeat.warehouse.cleanse import MEASURES, with_date_id

# Weather columns compared with crime, keyed by the short name used in result columns.
FACTORS = {
    "temp": "average_temp",
    "frost": "air_frost_days",
    "sun": "hours_of_sun",
    "rain": "rainfall",
}


def aggregate_by_site_month(weather: DataFrame) -> DataFrame:
    """Compute ``reading_count`` and each measure's sum and count per site and ``date_id``.

    Readings with an invalid month are kept under a null ``date_id`` so their site is not dropped.
    """
    return (
        with_date_id(weather.filter("has_point"))
        .groupBy(*POSITION_COLUMNS, "date_id")
        .agg(
            count("*").alias("reading_count"),
            *(F.sum(measure).alias(f"{measure}_sum") for measure in MEASURES),
            *(count(measure).alias(f"{measure}_count") for measure in MEASURES),
        )
    )


def merge_totals(one: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two sets of partial aggregates by summing them per site and month."""
    keys = [*POSITION_COLUMNS, "date_id"]
    sums = (F.sum(name).alias(name) for name in one.columns if name not in keys)
    return one.unionByName(other).groupBy(keys).agg(*sums)


def mean_weather_exprs() -> list[Column]:
    """Return aggregates over site-month totals for each measure's mean and ``average_temp``."""
    means = {
        measure: try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))
        for measure in MEASURES
    }
    mean_max = means.pop("max_temp")
    mean_min = means.pop("min_temp")
    temperatures = {
        "max_temp": mean_max,
        "min_temp": mean_min,
        "average_temp": (mean_max + mean_min) / 2,
    }
    return [mean.alias(name) for name, mean in (temperatures | means).items()]


def compute_site_temperatures(site_months: DataFrame) -> DataFrame:
    """Compute ``average_temp`` per site and month."""
    temp_sum = col("max_temp_sum") + col("min_temp_sum")
    average_temp = temp_sum / (2 * col("reading_count"))
    return site_months.select(
        *POSITION_COLUMNS, "date_id", average_temp.alias("average_temp")
    )


def get_distinct_sites(weather: DataFrame) -> DataFrame:
    """Return the distinct coordinates of clean readings. Co-located feeds count as one site."""
    return weather.filter("has_point").select(*POSITION_COLUMNS).distinct()


def choose_sites(boundaries: DataFrame, sites: DataFrame) -> DataFrame:
    """Assign each area the sites it covers, falling back to the nearest (including ties).

    The assignment applies to all months, even those in which a site has no readings.
    """
    candidates = find_candidate_sites(boundaries, sites, "boundary_id")
    distances = materialize(
        compute_pair_distances(candidates, boundaries, "boundary_id")
    )
    return keep_closest(distances, "boundary_id").drop("closest_m")


def average_by_area_month(
    area_sites: DataFrame, site_months: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute each area's mean weather for calendar months in which any of its sites reported."""
    return (
        semi_join(site_months, dates, "date_id")
        .join(area_sites, list(POSITION_COLUMNS))
        .groupBy("boundary_id", "date_id")
        .agg(*mean_weather_exprs())
    )


def average_by_active_sites(
    boundaries: DataFrame, site_months: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute each area's monthly mean weather from the nearest sites that reported that month."""
    active_sites = semi_join(site_months, dates, "date_id")
    candidates = find_candidate_sites(
        boundaries, active_sites, "boundary_id", by=["date_id"]
    )
    distances = materialize(
        compute_pair_distances(candidates, boundaries, "boundary_id")
    )
    nearest_sites = keep_closest(
        distances.join(active_sites, list(POSITION_COLUMNS)), "boundary_id", "date_id"
    )
    return nearest_sites.groupBy("boundary_id", "date_id").agg(
        count("*").alias("site_count"),
        F.min("distance_m").alias("distance_m"),
        *mean_weather_exprs(),
    )
