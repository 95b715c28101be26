"""Impute sunshine hours, which many stations do not record."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from isobeat.functions.months import MAX_DAYS
from isobeat.functions.numbers import clamp
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.models.scores import report_scores, rmse
from isobeat.operators.joins import broadcast_if_small, with_group_aggregates
from isobeat.storage.scratch import materialize
from isobeat.warehouse.model import Warehouse

# Grid cell sizes in degrees, from coarse to fine, used to pool readings from nearby stations.
CELL_SIZES = (2.0, 0.5)

# Weight, in stations, of the coarser estimate when it is used as the prior for a cell.
PRIOR_STATIONS = 3

_SECONDS_PER_HOUR = 3600


def sunshine_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each feed's observed, predicted (from other feeds) and imputed monthly sunshine.

    Overwrites ``model/filled_sunshine`` with the result, flagging imputed rows. Reports the RMSE
    alongside that of a baseline that predicts the calendar-month mean.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    monthly_df = materialize(
        warehouse.read("clean_weather")
        .filter("has_point AND month BETWEEN 1 AND 12")
        .groupBy("feed", "year", "month")
        .agg(
            avg("hours_of_sun").alias("observed_sun"),
            *(F.min(axis).alias(axis) for axis in POSITION_COLUMNS),
        )
    )
    imputed_df = predict_sunshine(monthly_df).select(
        "feed",
        "year",
        "month",
        "observed_sun",
        "predicted_sun",
        coalesce("observed_sun", "predicted_sun").alias("filled_sun"),
        isnull("observed_sun").alias("is_estimate"),
    )
    stored_df = warehouse.table("model", "filled_sunshine").replace(imputed_df)
    evaluation_df = with_group_aggregates(
        stored_df, ["month"], usual_sun=avg("observed_sun")
    )
    report_scores(
        warehouse,
        "filled_sunshine",
        evaluation_df.filter(isnotnull("predicted_sun")),
        rmse=rmse("predicted_sun", "observed_sun"),
        baseline_rmse=rmse("usual_sun", "observed_sun"),
    )
    return stored_df.drop("is_estimate")


def predict_sunshine(monthly_df: DataFrame) -> DataFrame:
    """Add a leave-one-feed-out ``predicted_sun`` to a DataFrame with one row per feed and month.

    The estimate starts at the global mean and is refined by calendar month, by year and month,
    then by grid cell, wherever readings exist. Each mean is computed by subtracting the feed's
    own contribution from the group total, which avoids a self-join of stations.
    """
    hours = col("observed_sun")
    # Integer seconds sum exactly, so subtracting a feed's contribution leaves no rounding error.
    seconds = F.round(clamp(hours, 0.0, 24.0 * MAX_DAYS) * _SECONDS_PER_HOUR).cast(
        "long"
    )
    cell_cols = {
        f"_cell_{level}": struct(
            *(floor(col(axis) / size) for axis in POSITION_COLUMNS)
        )
        for level, size in enumerate(CELL_SIZES)
    }
    readings_df = monthly_df.withColumns(
        {"_seconds": when(hours.isNotNull(), seconds), **cell_cols}
    )

    # A feed has one row per month, so only the two coarsest groupings need a window.
    df = readings_df.withColumns(
        {
            "_in_all": _own_total(Window.partitionBy("feed")),
            "_in_season": _own_total(Window.partitionBy("feed", "month")),
            "_in_month": _sum_count_struct(
                col("_seconds"), isnotnull("_seconds").cast("long")
            ),
            "_estimate": lit(None).cast("double"),
        }
    )
    df = _refine_estimate(df, readings_df, [], "_in_all")
    df = _refine_estimate(df, readings_df, ["month"], "_in_season")
    df = _refine_estimate(df, readings_df, ["year", "month"], "_in_month")
    for cell_col in cell_cols:
        df = _refine_estimate(
            df, readings_df, ["year", "month", cell_col], "_in_month", PRIOR_STATIONS
        )
    predicted_hours = col("_estimate") / _SECONDS_PER_HOUR
    return df.select(*monthly_df.columns, predicted_hours.alias("predicted_sun"))


def _refine_estimate(
    df: DataFrame,
    readings_df: DataFrame,
    keys: list[str],
    feed_total_col: str,
    prior_weight: int = 0,
) -> DataFrame:
    """Update the estimate with the mean of the other feeds in the group, if there are any.

    ``feed_total_col`` holds the feed's contribution to the group total. The current estimate
    counts as ``prior_weight`` observations.
    """
    group_total = _sum_count_struct(F.sum("_seconds"), F.count("_seconds")).alias(
        "_group"
    )
    totals_df = readings_df.groupBy(*keys).agg(group_total)
    if keys:
        df = df.join(broadcast_if_small(materialize(totals_df)), keys)
    else:
        df = df.withColumn("_group", totals_df.scalar())
    seconds, count = (
        col("_group")[field] - col(feed_total_col)[field] for field in ("sum", "count")
    )
    refined = when(
        count > 0,
        (seconds + prior_weight * zeroifnull("_estimate")) / (count + prior_weight),
    )
    return df.withColumn("_estimate", coalesce(refined, "_estimate")).drop("_group")


def _own_total(feed_window: WindowSpec) -> Column:
    return _sum_count_struct(
        F.sum("_seconds").over(feed_window), F.count("_seconds").over(feed_window)
    )


def _sum_count_struct(seconds: Column, count: Column) -> Column:
    return struct(coalesce(seconds, lit(0)).alias("sum"), count.alias("count"))
