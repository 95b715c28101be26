"""Cleansing transformations for raw data. They avoid shuffles, so they also work on streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, trim, when, zeroifnull

from isobeat.functions.months import date_id, month_of, split_year_month, year_of
from isobeat.functions.numbers import parse_decimal
from isobeat.functions.shapes import part_counts
from isobeat.functions.sphere import (
    POSITION_COLUMNS,
    is_valid_position,
    make_point,
    point,
)
from isobeat.functions.text import blank_to_null, coalesce_trimmed, recode, strip_marker
from isobeat.operators.joins import broadcast_if_small, select_with_pushdown_barrier
from isobeat.rules import Rules

MEASURES = ("max_temp", "min_temp", "air_frost_days", "rainfall", "hours_of_sun")

# The raw source columns for each label of a cleansed incident.
LABEL_SOURCES = {
    "outcome": ["last_outcome_category"],
    "reported_by": ["reported_by", "falls_within"],
    "falls_within": ["reported_by", "falls_within"],
    "crime_type": ["crime_type"],
}


def cleanse_incidents(
    crimes: DataFrame, rules: Rules, *carried: Column | str
) -> DataFrame:
    """Return one cleansed row per raw incident, with the ``carried`` passthrough columns first.

    Splits out year and month, coalesces each force column with the other, parses coordinates, and
    maps renamed crime types to a canonical name so their time series continue across the rename.
    """
    year, month = split_year_month("crime_month")
    labels = _clean_labels(rules)
    parsed = crimes.select(
        *carried,
        year.alias("year"),
        month.alias("month"),
        labels["reported_by"],
        labels["falls_within"],
        *(parse_decimal(col(name)).alias(name) for name in POSITION_COLUMNS),
        trim("lsoa_code").alias("lsoa_code"),
        labels["crime_type"],
        labels["outcome"],
    )
    return _with_point(parsed)


def cleanse_labels(crimes: DataFrame, rules: Rules, labels: Sequence[str]) -> DataFrame:
    """Return the cleansed values of ``labels``, deduplicating first to avoid repeated work."""
    source_columns = dict.fromkeys(
        source for label in labels for source in LABEL_SOURCES[label]
    )
    return (
        crimes.select(*source_columns)
        .distinct()
        .select(*map(_clean_labels(rules).get, labels))
    )


def clean_crime_ref() -> Column:
    """Trim ``crime_ref`` and convert blanks to null. References are case-sensitive."""
    return blank_to_null("crime_ref").alias("crime_ref")


def sunshine_text() -> Column:
    """Return a reading's unparsed sunshine value, based on its feed's ``sun_column``.

    Some sheets import with sunshine in an unnamed tenth column that contains stray dollar signs.
    """
    return when(col("sun_column") == "f10", strip_marker("f10", "$")).otherwise(
        col("sun")
    )


def cleanse_weather(
    readings: DataFrame, feeds: DataFrame, rules: Rules, *carried: str
) -> DataFrame:
    """Parse recent readings from active feeds, dropping those missing either temperature.

    A measure that is missing (``---``), marked as estimated (``12.3*``) or malformed becomes null.
    """
    recent = readings.filter(col("yyyy") >= rules.first_weather_year)
    raw_measures = [*map(col, ("tmax", "tmin", "af", "rain")), sunshine_text()]
    parsed = recent.join(broadcast_if_small(feeds.filter("in_use")), "feed").select(
        *carried,
        "feed",
        coalesce("fixed_label", "area").alias("area"),
        *POSITION_COLUMNS,
        col("yyyy").alias("year"),
        col("mm").alias("month"),
        *(
            parse_decimal(column).alias(name)
            for name, column in zip(MEASURES, raw_measures)
        ),
    )
    return _with_point(parsed.dropna(subset=["max_temp", "min_temp"]))


def cleanse_boundaries(boundaries: DataFrame, rules: Rules) -> DataFrame:
    """Normalize authority codes and names to match the lookup sheets, leaving shapes unchanged."""
    shape = col("spatial_obj")
    return boundaries.select(
        col("objectid").alias("boundary_id"),
        trim("lad17cd").alias("la_code"),
        recode("lad17nm", rules.area_name_aliases).alias("la_name"),
        *(zeroifnull(count).alias(name) for name, count in part_counts(shape).items()),
        shape.alias("shape"),
    )


def cleanse_floods(floods: DataFrame) -> DataFrame:
    """Rename the flood columns and add a point. Manual entry errors are left for the key audit."""
    renamed = floods.select(
        "flood_id",
        col("place").alias("location"),
        col("flood_month").alias("month"),
        col("flood_year").alias("year"),
        col("date_key").alias("date_id"),
        *POSITION_COLUMNS,
    )
    return _with_point(renamed)


def with_date_id(df: DataFrame) -> DataFrame:
    """Derive ``date_id`` from ``year`` and ``month``; null for an invalid month."""
    return df.withColumn("date_id", date_id(col("year"), col("month")))


def with_year_month(df: DataFrame) -> DataFrame:
    """Derive ``year`` and ``month`` from ``date_id``."""
    date_key = col("date_id")
    return df.withColumns({"year": year_of(date_key), "month": month_of(date_key)})


def located(df: DataFrame, *columns: str, filled: Sequence[str] = ()) -> DataFrame:
    """Select coordinates and ``columns`` from rows with a point and no nulls in ``filled``."""
    condition = col("has_point")
    for column in filled:
        condition &= isnotnull(column)
    return select_with_pushdown_barrier(
        df, condition, *dict.fromkeys([*POSITION_COLUMNS, *columns])
    )


def _clean_labels(rules: Rules) -> dict[str, Column]:
    labels = {
        "outcome": blank_to_null("last_outcome_category"),
        "reported_by": coalesce_trimmed("reported_by", "falls_within"),
        "falls_within": coalesce_trimmed("falls_within", "reported_by"),
        "crime_type": recode("crime_type", rules.crime_type_aliases),
    }
    return {name: label.alias(name) for name, label in labels.items()}


def _with_point(df: DataFrame) -> DataFrame:
    """Add ``has_point`` right after the coordinates, and ``point`` at the end."""
    position, columns = point(), df.columns
    insert_index = columns.index("latitude") + 1
    return df.select(
        *columns[:insert_index],
        is_valid_position(position).alias("has_point"),
        *columns[insert_index:],
        make_point(position).alias("point"),
    )
