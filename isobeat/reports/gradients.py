"""Detailed reports on the sensitivity of crime to weather in each authority."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, isnotnull, median, rank, when

from isobeat.functions.numbers import snap_to_zero
from isobeat.functions.statistics import gradient, least_squares_line
from isobeat.operators.ranking import top_per_group
from isobeat.storage.scratch import materialize
from isobeat.warehouse.fact import AREA_MONTH_KEYS
from isobeat.warehouse.marts import AREA_CRIME_TYPE_KEYS
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.weather import FACTORS

# Below this sum of squared anomalies, an area's temperatures are treated as constant across years.
MIN_ANOMALY_SQUARES = 1e-9


def weather_gradients_pairwise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a least-squares line of crime on each weather factor, skipping months where it is null.

    Unlike the published gradients, these are not biased by missing readings.
    """
    crime_column = "normalized_crime_per_month"
    return (
        Warehouse(spark, data_dir, output_dir)
        .read("monthly_series")
        .unpivot(
            [*AREA_CRIME_TYPE_KEYS, crime_column],
            list(FACTORS.values()),
            "measure",
            "x",
        )
        .groupBy(*AREA_CRIME_TYPE_KEYS, "measure")
        .agg(
            count("x").alias("month_count"),
            *least_squares_line(col(crime_column), col("x")),
        )
    )


def weather_anomaly_slopes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the additional incidents per degree above the calendar month's mean temperature.

    Comparing the same calendar month across years controls for seasonality.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = warehouse.trend_counts
    seasonal_mean = avg("average_temp").over(Window.partitionBy("boundary_id", "month"))
    anomaly = col("anomaly")
    area_window = Window.partitionBy("boundary_id")
    monthly_anomalies = (
        warehouse.trend_weather.repartition("boundary_id")
        .withColumn("anomaly", col("average_temp") - seasonal_mean)
        .select(
            *AREA_MONTH_KEYS,
            anomaly,
            count("*").over(area_window).alias("month_count"),
            F.sum(anomaly * anomaly).over(area_window).alias("squares"),
        )
    )
    # Anomalies sum to zero within each calendar month, so the seasonal mean count cancels out
    # and months without incidents do not need to be zero-filled.
    sum_of_squares = when(col("squares") >= MIN_ANOMALY_SQUARES, col("squares"))
    slope = F.sum(anomaly * col("crime_count")) / sum_of_squares
    return (
        counts.join(monthly_anomalies, AREA_MONTH_KEYS)
        .groupBy(*AREA_CRIME_TYPE_KEYS, "month_count", "squares")
        .agg(snap_to_zero(slope).alias("anomaly_slope"))
        .drop("squares")
    )


def gradients_by_area_band(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, bands: int = 5
) -> DataFrame:
    """Aggregate temperature gradients by area deprivation quantile and, separately, by density."""
    slope = col("slope_temp")
    mean_crime = col("average_crime_per_month")
    gradients = materialize(
        Warehouse(spark, data_dir, output_dir)
        .read("gradients_with_density")
        .withColumnsRenamed(
            {"deprivation_rating": "deprivation", "pop_density": "density"}
        )
        .unpivot(
            [*AREA_CRIME_TYPE_KEYS, slope, mean_crime],
            ["deprivation", "density"],
            "factor",
            "value",
        )
    )
    join_keys = ["factor", "boundary_id"]
    factor_window = Window.partitionBy("factor")
    zero_based_rank = rank().over(factor_window.orderBy("value")) - 1
    band = (1 + floor(bands * zero_based_rank / count("*").over(factor_window))).cast(
        "int"
    )
    area_bands = (
        gradients.select(*join_keys, "value")
        .dropna()
        .distinct()
        .select(*join_keys, band.alias("band"))
    )
    return (
        gradients.filter(slope.isNotNull())
        .join(area_bands, join_keys, "left")
        .groupBy("factor", "band", "crime_type")
        .agg(
            count("*").alias("area_count"),
            avg(slope).alias("mean_slope"),
            median(slope).alias("median_slope"),
            (100 * F.sum(slope) / F.sum(mean_crime)).alias("percent_per_degree"),
        )
    )


def most_weather_sensitive_areas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 10,
    min_months: int = 12,
) -> DataFrame:
    """Return the top authorities per crime type by percentage increase in crime per degree."""
    slope = gradient(col("normalized_crime_per_month"), col("average_temp"))
    candidates = (
        Warehouse(spark, data_dir, output_dir)
        .read("monthly_series")
        .groupBy(*AREA_CRIME_TYPE_KEYS, "la_name")
        .agg(
            count("*").alias("month_count"),
            (100 * slope / avg("crime_count")).alias("percent_per_degree"),
        )
        .filter((col("month_count") >= min_months) & isnotnull("percent_per_degree"))
    )
    sort_order = F.round("percent_per_degree", 6).desc()
    return top_per_group(
        candidates, ["crime_type"], top, sort_order, "boundary_id"
    ).select(
        "crime_type",
        "position",
        "boundary_id",
        "la_name",
        "month_count",
        "percent_per_degree",
    )
