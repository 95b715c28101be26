"""Models of the weather's effect on crime beyond a simple linear regression per factor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    least,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from isobeat.functions.numbers import snap_to_zero
from isobeat.kernels.regression import least_squares, median_slope, poisson_effects
from isobeat.operators.fitting import fit_per_group
from isobeat.operators.joins import repartition_for_parallelism
from isobeat.warehouse.marts import AREA_CRIME_TYPE_KEYS
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.weather import FACTORS

RESAMPLES_PER_BLOCK = 100


def robust_temperature_slopes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate outlier-robust temperature slopes as the median slope over all pairs of months.

    This is the Theil-Sen estimator. Each series has at most one point per calendar month, and the
    pairs are generated only inside the fit function.
    """
    slopes_df = fit_per_group(
        Warehouse(spark, data_dir, output_dir).read("monthly_series"),
        AREA_CRIME_TYPE_KEYS,
        ["average_temp", "normalized_crime_per_month"],
        median_slope,
        "pair_count bigint, median_slope double",
    )
    return slopes_df.withColumn("median_slope", snap_to_zero(col("median_slope")))


def weather_multiple_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_months: int = 24,
) -> DataFrame:
    """Fit all four weather factors jointly per area and crime type to separate their effects."""
    series_df = Warehouse(spark, data_dir, output_dir).read("monthly_series")
    result_cols = ["intercept", *(f"coef_{name}" for name in FACTORS), "rmse"]
    fits_df = fit_per_group(
        series_df.dropna(subset=list(FACTORS.values())),
        AREA_CRIME_TYPE_KEYS,
        ["normalized_crime_per_month", *FACTORS.values()],
        least_squares,
        ", ".join(f"{name} double" for name in result_cols),
        count("*").alias("month_count"),
        keep=col("month_count") >= min_months,
    )
    return fits_df.withColumns({name: snap_to_zero(col(name)) for name in result_cols})


def weather_count_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_incidents: int = 100,
) -> DataFrame:
    """Estimate the national multiplicative effects of temperature and rainfall per crime type.

    Fits a Poisson regression on monthly counts with a fixed effect per area and year. Each effect
    is the log rate ratio for an increase of one degree, or of 100 mm of rain.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts_df = warehouse.trend_counts
    stratum_keys = ["boundary_id", "year"]
    counts_by_month = map_from_entries(collect_list(struct("month", "crime_count")))
    # An area-year with no incidents has a baseline rate of 0 and does not affect the estimates.
    observations_df = (
        counts_df.groupBy(*stratum_keys, "crime_type")
        .agg(counts_by_month.alias("by_month"))
        .join(warehouse.trend_weather.filter(isnotnull("rainfall")), stratum_keys)
        .select(
            "crime_type",
            xxhash64(*stratum_keys).alias("stratum"),
            zeroifnull(try_element_at("by_month", "month")).alias("count"),
            "average_temp",
            (col("rainfall") / 100).alias("rain"),
        )
    )
    return fit_per_group(
        observations_df,
        ["crime_type"],
        ["stratum", "count", "average_temp", "rain"],
        poisson_effects,
        "temp_effect double, rain_effect double",
        F.sum("count").alias("incident_count"),
        keep=col("incident_count") >= min_incidents,
    )


def slope_bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return the mean temperature slope per crime type, with a 95% CI bootstrapped over areas."""
    gradients_df = Warehouse(spark, data_dir, output_dir).read("weather_gradients")
    return bootstrap_mean_slopes(gradients_df, resamples, seed)


def bootstrap_mean_slopes(
    gradients_df: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Run a percentile bootstrap of the mean ``slope_temp`` per crime type, in parallel blocks.

    Sampling hashes the seed, resample number and draw number, so task retries are deterministic.
    """
    summary_cols = ["crime_type", "area_count", "mean_slope"]
    slopes_df = (
        gradients_df.filter(isnotnull("slope_temp"))
        .groupBy("crime_type")
        .agg(
            count("*").alias("area_count"),
            avg("slope_temp").alias("mean_slope"),
            sort_array(collect_list("slope_temp")).alias("slopes"),
        )
    )
    block_starts = sequence(lit(1), lit(resamples), lit(RESAMPLES_PER_BLOCK))
    block_end = least(col("start") + (RESAMPLES_PER_BLOCK - 1), lit(resamples))
    sample_index = pmod(xxhash64(lit(seed), "resample", "draw"), "area_count").cast(
        "int"
    )
    resample_means_df = (
        repartition_for_parallelism(
            slopes_df.withColumn("start", explode(block_starts)), "crime_type", "start"
        )
        .withColumn("resample", explode(sequence("start", block_end)))
        .withColumn("draw", explode(sequence(lit(1), "area_count")))
        .groupBy(*summary_cols, "start", "resample")
        .agg(avg(get("slopes", sample_index)).alias("mean"))
    )
    return resample_means_df.groupBy(*summary_cols).agg(
        percentile("mean", 0.025).alias("lower_bound"),
        percentile("mean", 0.975).alias("upper_bound"),
    )
