"""Audits of the weather stations and their readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    regexp_extract,
    trim,
    when,
)

from isobeat.functions.months import MAX_DAYS
from isobeat.functions.numbers import DECIMAL, parse_decimal
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.joins import broadcast_if_small, semi_join
from isobeat.operators.nearest import join_nearest_site
from isobeat.operators.sequences import consecutive_run_id
from isobeat.storage.scratch import materialize
from isobeat.warehouse.cleanse import sunshine_text, with_date_id
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.weather import compute_site_temperatures

# The feeds' missing-value sentinel, and a pattern for numbers with trailing quality flags.
MISSING_VALUE = "---"
_FLAGGED_NUMBER_PATTERN = rf"\A({DECIMAL})[*#$]++\z"


def station_activity_spans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return spans of consecutive usable months per feed and site, and the gap after each."""
    station_keys = ["feed", *POSITION_COLUMNS]
    readings = with_date_id(
        Warehouse(spark, data_dir, output_dir).read("clean_weather")
    )
    spans = (
        readings.filter("has_point AND date_id IS NOT NULL")
        .groupBy(*station_keys, "date_id")
        .count()
        .withColumn("run", consecutive_run_id(station_keys, "date_id"))
        .groupBy(*station_keys, "run")
        .agg(
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            count("*").cast("int").alias("month_count"),
            F.sum("count").alias("reading_count"),
        )
    )
    next_start = lead("first_date_id").over(
        Window.partitionBy(*station_keys).orderBy("run")
    )
    return spans.withColumn("gap_after", next_start - col("last_date_id") - 1).drop(
        "run"
    )


def weather_value_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile which raw values parse as numbers or silently become null, per feed and measure."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    feed_layouts = broadcast_if_small(
        warehouse.raw("station_feeds").select("feed", "sun_column")
    )
    values = (
        warehouse.raw("station_readings")
        .join(feed_layouts, "feed", "left")
        .withColumn("sun", sunshine_text())
        .unpivot("feed", ["tmax", "tmin", "af", "rain", "sun"], "measure", "text")
        .withColumns({"number": parse_decimal(col("text")), "text": trim("text")})
    )
    text = col("text")
    flagged_number = parse_decimal(regexp_extract(text, _FLAGGED_NUMBER_PATTERN, 1))
    category = (
        when(isnotnull("number"), "number")
        .when(text == MISSING_VALUE, "missing")
        .when(isnull(text) | (text == ""), "blank")
        .when(isnotnull(flagged_number), "marked")
        .otherwise("junk")
    )
    categories = ("number", "missing", "blank", "marked", "junk")
    return (
        values.withColumn("kind", category)
        .groupBy("feed", "measure")
        .agg(
            *(
                count_if(col("kind") == name).alias(f"{name}_count")
                for name in categories
            ),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def nearest_station_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each site's temperature with that of its nearest neighbour.

    This estimates the error of nearest-station imputation for areas without a station.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    site_keys = list(POSITION_COLUMNS)
    neighbour_keys = ["site_longitude", "site_latitude"]
    temperatures = compute_site_temperatures(warehouse.site_months)
    site_months = semi_join(temperatures, warehouse.read("dim_date"), "date_id")
    sites = materialize(site_months.select(*site_keys).distinct())
    neighbour_aliases = {
        **dict(zip(site_keys, neighbour_keys)),
        "average_temp": "other_temp",
    }
    temp_diff = col("other_temp") - col("average_temp")
    return (
        join_nearest_site(sites, sites, skip_own=True)
        .join(site_months, site_keys)
        .join(
            site_months.withColumnsRenamed(neighbour_aliases),
            [*neighbour_keys, "date_id"],
            "left",
        )
        .groupBy(*site_keys, *neighbour_keys, "distance_m")
        .agg(
            count(temp_diff).alias("shared_months"),
            avg(temp_diff).alias("temp_bias"),
            avg(F.abs(temp_diff)).alias("temp_error"),
        )
        .withColumnsRenamed(
            {f"site_{name}": f"neighbour_{name}" for name in POSITION_COLUMNS}
        )
    )


def implausible_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each feed's clean readings that are physically impossible or lack a month or location.

    Cleansing only validates format, so impossible values are still included in the area averages.
    """
    readings = with_date_id(
        Warehouse(spark, data_dir, output_dir).read("clean_weather")
    )
    failure_conditions = {
        "swapped_temperatures": col("max_temp") < col("min_temp"),
        "impossible_frost": ~col("air_frost_days").between(0, MAX_DAYS),
        "impossible_sun": ~col("hours_of_sun").between(0, 24 * MAX_DAYS),
        "negative_rain": col("rainfall") < 0,
        "no_month": isnull("date_id"),
        "no_point": ~col("has_point"),
    }
    return readings.groupBy("feed").agg(
        count("*").alias("reading_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
