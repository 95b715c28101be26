"""Crime seasonality and national crime-weather reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    floor,
    inline,
    lit,
    struct,
)

from isobeat.functions.statistics import correlation, weighted_mean
from isobeat.operators.joins import broadcast_if_small, cross_join_axis
from isobeat.operators.sequences import value_at_month_offset
from isobeat.storage.scratch import materialize
from isobeat.warehouse.cleanse import with_date_id
from isobeat.warehouse.dimensions import with_crime_type_attributes
from isobeat.warehouse.fact import AREA_MONTH_KEYS
from isobeat.warehouse.marts import AREA_CRIME_TYPE_KEYS
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.weather import FACTORS

LAG_MONTHS = (0, 1)


def seasonal_crime_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a cube of the facts by year, season and crime type. Null keys mark subtotals."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return (
        with_crime_type_attributes(warehouse.monthly_counts, warehouse.rules)
        .join(warehouse.study_weather, AREA_MONTH_KEYS)
        .join(warehouse.read("dim_date"), "date_id")
        .cube("year", "season", "crime_type")
        .agg(
            F.sum("crime_count").alias("crime_count"),
            count_distinct("boundary_id").alias("area_count"),
            weighted_mean("severity", "crime_count").alias("mean_severity"),
            weighted_mean("average_temp", "crime_count").alias("average_temp"),
        )
    )


def monthly_share_of_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each month's share of annual crime and its count scaled to the mean annual total.

    This makes years comparable, whereas the published normalised count inflates high-crime years.
    """
    counts = Warehouse(spark, data_dir, output_dir).trend_counts
    window = Window.partitionBy(*AREA_CRIME_TYPE_KEYS)
    mean_annual_count = F.sum("crime_count").over(window) / array_size(
        collect_set("year").over(window)
    )
    share = col("crime_count") / col("year_count")
    return counts.select(
        *AREA_CRIME_TYPE_KEYS,
        "year",
        "month",
        "crime_count",
        "year_count",
        share.alias("share_of_year"),
        (share * mean_annual_count).alias("levelled_count"),
    )


def crime_weather_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate national counts per crime type with same-month and previous-month weather.

    Includes the manually set ``shows_correlation`` flag so it can be validated against the data.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    lagged_measures = (
        struct(
            lit(measure).alias("measure"),
            lit(lag).alias("lag_months"),
            value_at_month_offset(measure, ["crime_type"], -lag).alias("x"),
        )
        for measure in FACTORS.values()
        for lag in LAG_MONTHS
    )
    correlations = (
        with_date_id(warehouse.read("monthly_exploration"))
        .withColumn("lagged", array(*lagged_measures))
        .select("crime_type", "crime_count", inline("lagged"))
        .groupBy("crime_type", "measure", "lag_months")
        .agg(
            count("x").alias("month_count"),
            correlation(col("crime_count"), col("x")).alias("correlation"),
        )
    )
    return with_crime_type_attributes(correlations, warehouse.rules).drop(
        "severity", "is_stealing"
    )


def temperature_band_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    band_width: int = 2,
) -> DataFrame:
    """Compute crimes per 100,000 person-months by temperature band, to expose non-linearity."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = warehouse.monthly_counts
    # Round first so floating-point error cannot push a boundary value into the band below.
    band_start = floor(F.round("average_temp", 6) / band_width) * band_width
    populated_areas = warehouse.areas.filter("population > 0")
    area_months = warehouse.study_weather.join(populated_areas, "boundary_id").select(
        *AREA_MONTH_KEYS, "population", band_start.cast("int").alias("band_start")
    )
    exposure_aggs = count("*").alias("area_months"), F.sum("population").alias(
        "person_months"
    )
    exposure = materialize(area_months.groupBy("band_start").agg(*exposure_aggs))
    group_keys = ["band_start", "crime_type"]
    total = F.sum("crime_count").alias("crime_count")
    band_counts = (
        counts.join(area_months, AREA_MONTH_KEYS).groupBy(*group_keys).agg(total)
    )
    return (
        cross_join_axis(counts.select("crime_type").distinct(), exposure, "band_start")
        .join(broadcast_if_small(exposure), "band_start")
        .join(band_counts, group_keys, "left")
        .fillna(0, "crime_count")
        .withColumn("rate_per_100k", 1e5 * col("crime_count") / col("person_months"))
    )
