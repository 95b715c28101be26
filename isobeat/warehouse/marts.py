"""Data marts for the dashboard.

All marts are built from facts pre-aggregated by area, month and crime type. Window partitions
therefore hold one row per calendar month, regardless of an area's incident volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when

from isobeat.functions.months import season_of
from isobeat.functions.statistics import gradient
from isobeat.functions.text import is_one_of
from isobeat.operators.edges import compute_surface_areas
from isobeat.operators.joins import repartition_for_parallelism
from isobeat.rules import Rules
from isobeat.warehouse.cleanse import with_year_month
from isobeat.warehouse.fact import AREA_MONTH_KEYS
from isobeat.warehouse.weather import FACTORS

AREA_CRIME_TYPE_KEYS = ["boundary_id", "crime_type"]
AREA_ATTRIBUTES = ["la_name", "population", "deprivation_rating"]

# The exploration view is written in SQL because only SQL views can be persisted in a catalog.
COUNTS_QUERY = """
    SELECT boundary_id, date_id, crime_type, crime_count
    FROM (
        SELECT boundary_id, date_id, crime_type_id, count(*) AS crime_count
        FROM {facts}
        GROUP BY boundary_id, date_id, crime_type_id
    )
    JOIN {crime_types} USING (crime_type_id)
"""

_WEIGHTED_MEANS_SQL = ", ".join(
    f"sum({name} * crime_count) / sum(crime_count) FILTER (WHERE {name} IS NOT NULL) AS {name}"
    for name in FACTORS.values()
)

EXPLORATION_QUERY = f"""
    SELECT year, month, crime_type, sum(crime_count) AS crime_count, {_WEIGHTED_MEANS_SQL}
    FROM {{counts}}
    JOIN {{weather}} USING (boundary_id, date_id)
    JOIN {{dates}} USING (date_id)
    GROUP BY year, month, crime_type
"""


def build_monthly_exploration(
    counts: DataFrame, weather: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate crime counts and count-weighted mean weather by month and crime type."""
    return counts.sparkSession.sql(
        EXPLORATION_QUERY, counts=counts, weather=weather, dates=dates
    )


def trend_counts(counts: DataFrame, rules: Rules) -> DataFrame:
    """Filter counts for trend analysis and add ``year``, ``month`` and ``year_count``."""
    has_trend = ~is_one_of("crime_type", rules.types_without_trend)
    filtered_counts = filter_trend_years(counts, rules).filter(has_trend)
    year_count = F.sum("crime_count").over(
        Window.partitionBy(*AREA_CRIME_TYPE_KEYS, "year")
    )
    # Repartition by area and crime type so this window and all later ones share one shuffle.
    return repartition_for_parallelism(
        filtered_counts, *AREA_CRIME_TYPE_KEYS
    ).withColumn("year_count", year_count)


def filter_trend_years(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``year`` and ``month``, and keep rows from the first trend year onwards."""
    return with_year_month(df).filter(col("year") >= rules.first_trend_year)


def build_series(counts: DataFrame, weather: DataFrame, areas: DataFrame) -> DataFrame:
    """Build the monthly time series from ``trend_counts``. Months without facts are omitted.

    Each count is multiplied by the ratio of its year's total to that total's mean over the series.
    """
    year_count = col("year_count")
    year_weight = year_count / avg(year_count).over(
        Window.partitionBy(*AREA_CRIME_TYPE_KEYS)
    )
    normalised = counts.withColumn(
        "normalized_crime_per_month", col("crime_count") * year_weight
    )
    return (
        normalised.join(weather, AREA_MONTH_KEYS)
        .join(areas, "boundary_id")
        .select(
            *AREA_CRIME_TYPE_KEYS,
            "year",
            "month",
            season_of(col("month")).alias("season"),
            "crime_count",
            "normalized_crime_per_month",
            *FACTORS.values(),
            *AREA_ATTRIBUTES,
        )
    )


def fit_gradients(series: DataFrame) -> DataFrame:
    """Fit the regression slope of normalised crime on each weather factor, per area and type."""
    normalised_crime = col("normalized_crime_per_month")
    slopes = []
    for factor, column in FACTORS.items():
        slope = gradient(normalised_crime, col(column))
        # A zero mean indicates no frost, sun or rain, but is a valid value for temperature.
        if factor != "temp":
            slope = when(avg(column) != 0, slope)
        slopes.append(slope.alias(f"slope_{factor}"))
    gradients = series.groupBy(*AREA_CRIME_TYPE_KEYS, *AREA_ATTRIBUTES).agg(
        *slopes, avg("crime_count").alias("average_crime_per_month")
    )
    result_columns = [
        column for column in gradients.columns if column not in AREA_ATTRIBUTES
    ]
    return gradients.select(*result_columns, *AREA_ATTRIBUTES)


def add_density(gradients: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``pop_density`` in residents per square kilometre, computing each surface area once."""
    surface_areas = compute_surface_areas(boundaries, "boundary_id")
    density = try_divide("population", "area_km2")
    return (
        gradients.join(surface_areas, "boundary_id")
        .withColumn("pop_density", density)
        .drop("area_km2")
    )
