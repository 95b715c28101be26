"""Dimensions with attributes beyond a label: dates, areas and crime types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from isobeat.functions.months import date_id, season_of
from isobeat.functions.numbers import parse_decimal
from isobeat.functions.text import is_one_of, look_up, normalize_label, membership_flag
from isobeat.rules import Rules

# Incident columns that each have a label dimension, named dim_<column>.
LABELS = ("outcome", "reported_by", "falls_within", "crime_type")
LABEL_DIMENSIONS = [f"dim_{label}" for label in LABELS]


def build_date_rows(calendar: DataFrame) -> DataFrame:
    """Return the distinct valid months of the calendar sheet, with their date key and season."""
    year = col("cal_year")
    month = col("cal_month")
    dates = calendar.select(
        date_id(year, month).alias("date_id"),
        year.alias("year"),
        month.alias("month"),
        season_of(month).alias("season"),
    )
    return dates.dropna(subset="date_id").distinct()


def with_crime_type_attributes(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``severity``, ``is_stealing`` and ``shows_correlation`` based on ``crime_type``."""
    return df.select(
        "*",
        look_up("crime_type", rules.severities).cast("int").alias("severity"),
        membership_flag("crime_type", rules.stealing_types).alias("is_stealing"),
        membership_flag("crime_type", rules.correlated_types).alias(
            "shows_correlation"
        ),
    )


def is_excluded(boundary_id: Column, rules: Rules) -> Column:
    """Return whether an area is in a region excluded from the study."""
    return boundary_id.between(*rules.excluded_boundary_ids)


def filter_rating_rows(deprivation: DataFrame, rules: Rules) -> DataFrame:
    """Filter the deprivation sheet to the measurement and domain used to rate areas."""
    return deprivation.filter(
        is_one_of("measurement", [rules.deprivation_measurement])
        & is_one_of("indices_of_deprivation", [rules.deprivation_domain])
    )


def build_area_rows(
    boundaries: DataFrame, population: DataFrame, deprivation: DataFrame, rules: Rules
) -> DataFrame:
    """Return the study areas with their population and deprivation rating.

    Areas missing from the population sheet are dropped; areas without a rating are kept. Both
    sheets are first aggregated to the maximum value per join key, so the joins cannot fan out.
    """
    population_by_name = population.groupBy(
        normalize_label("area_name").alias("name_key")
    ).agg(F.max("persons").alias("population"))
    study_areas = boundaries.filter(~is_excluded(col("boundary_id"), rules))
    with_population = study_areas.join(
        population_by_name, lower("la_name") == col("name_key")
    )
    return with_deprivation_rating(with_population, deprivation, rules)


def with_deprivation_rating(
    areas: DataFrame, deprivation: DataFrame, rules: Rules
) -> DataFrame:
    """Add or replace each area's deprivation rating. ``areas`` must include ``population``."""
    ratings = (
        filter_rating_rows(deprivation, rules)
        .groupBy(normalize_label("feature_code").alias("code_key"))
        .agg(F.max(parse_decimal(col("measure_value"))).alias("deprivation_rating"))
    )
    return (
        areas.drop("deprivation_rating")
        .join(ratings, lower("la_code") == col("code_key"), "left")
        .select(
            "boundary_id",
            "la_code",
            "la_name",
            "population",
            "deprivation_rating",
            "shape",
        )
    )
