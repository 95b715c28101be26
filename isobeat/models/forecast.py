"""Forecast monthly crime counts for each authority one year ahead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, zeroifnull

from isobeat.models.scores import report_scores, rmse
from isobeat.operators.sequences import value_at_month_offset
from isobeat.reports.area_rates import compute_monthly_totals
from isobeat.storage.scratch import materialize
from isobeat.warehouse.fact import AREA_MONTH_KEYS
from isobeat.warehouse.model import Warehouse

HALF_LIFE_YEARS = 2.0


def area_crime_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2017
) -> DataFrame:
    """Forecast each month of ``year`` from earlier years and return forecasts with actuals.

    Overwrites ``model/crime_forecast``. The forecast error is reported alongside that of a seasonal
    naive baseline, which repeats the previous year.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = materialize(
        compute_monthly_totals(warehouse).join(warehouse.read("dim_date"), "date_id")
    )
    forecasts = warehouse.table("model", "crime_forecast").replace(
        forecast_year(counts, year)
    )
    report_scores(
        warehouse,
        "crime_forecast",
        forecasts,
        rmse=rmse("forecast_count", "actual_count"),
        baseline_rmse=rmse("baseline_count", "actual_count"),
        forecast_total=F.sum("forecast_count"),
        actual_total=F.sum("actual_count"),
    )
    return forecasts.drop("baseline_count")


def forecast_year(counts: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` as the area's recent level times a national seasonal factor.

    ``counts`` has a gap-free ``crime_count`` per area, ``date_id``, ``year`` and ``month``.
    Seasonality is pooled because most areas have too few incidents to estimate their own. The level
    is a seasonally adjusted mean with exponential decay by year. With no history the forecast is 0.
    """
    history = counts.filter(col("year") < year)
    overall_mean = history.agg(avg("crime_count")).scalar()
    seasonal_factors = (
        history.groupBy("month")
        .agg(avg("crime_count").alias("mean"))
        .select("month", try_divide("mean", overall_mean).alias("factor"))
    )
    weight = F.pow(0.5, (year - col("year")) / HALF_LIFE_YEARS)
    level = try_divide(
        F.sum(weight * col("crime_count")), F.sum(weight * col("factor"))
    )
    levels = (
        history.join(seasonal_factors, "month")
        .groupBy("boundary_id")
        .agg(level.alias("level"))
    )

    prior_year_count = value_at_month_offset("crime_count", ["boundary_id"], -12)
    forecast = zeroifnull("level") * coalesce("factor", lit(1.0))
    return (
        counts.withColumn("baseline_count", zeroifnull(prior_year_count))
        .filter(col("year") == year)
        .join(levels, "boundary_id", "left")
        .join(seasonal_factors, "month", "left")
        .select(
            *AREA_MONTH_KEYS,
            col("crime_count").alias("actual_count"),
            F.round(forecast, 6).alias("forecast_count"),
            "baseline_count",
        )
    )
