"""Streaming aggregations with state bounded by the number of areas, months, forces or floods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, month, year

from isobeat.concurrency import run_concurrently
from isobeat.functions.months import date_id, utc_date, week_start, year_of
from isobeat.functions.numbers import sum_or_zero
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.joins import broadcast_if_small
from isobeat.operators.labels import folded
from isobeat.operators.proximity import join_within
from isobeat.reports.floods import FLOOD_RADIUS_M
from isobeat.storage.scratch import materialize
from isobeat.streaming.runner import (
    incident_stream,
    upsert_streaming_aggregate,
    weather_stream,
)
from isobeat.warehouse.cleanse import located, with_date_id
from isobeat.warehouse.fact import AREA_MONTH_KEYS, join_incidents_to_boundaries
from isobeat.warehouse.model import Warehouse

# An incident is late if it arrives more than this many calendar months after it occurred.
DUE_MONTHS = 2


def stream_area_month_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain incident counts per area, month and lower-cased crime type."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    grid, _ = run_concurrently(
        spark, lambda: warehouse.grid.materialized(), lambda: warehouse.areas
    )
    columns = ("date_id", "crime_type", "received_at")
    area_incidents = join_incidents_to_boundaries(
        incident_stream(warehouse), grid, *columns, filled=["crime_type"]
    )
    counts = (
        warehouse.in_study(area_incidents)
        .groupBy(*AREA_MONTH_KEYS, folded("crime_type"))
        .agg(
            count("*").alias("crime_count"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("year", year_of(col("date_id")))
    )
    table = warehouse.table("stream", "area_month_counts", partition_by="year")
    return upsert_streaming_aggregate(
        counts, table, [*AREA_MONTH_KEYS, "crime_type"]
    ).drop("year")


def stream_delivery_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of delivered, late and unusable rows per force and UTC week."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    received_date = utc_date("received_at")
    lag = col("lag")
    weekly_stats = (
        with_date_id(incident_stream(warehouse))
        .withColumn(
            "lag", date_id(year(received_date), month(received_date)) - col("date_id")
        )
        .groupBy(week_start(received_date).alias("week_start"), folded("reported_by"))
        .agg(
            count("*").alias("row_count"),
            count_if(lag > DUE_MONTHS).alias("late_count"),
            count_if(lag.isNull()).alias("undated_count"),
            count_if(~col("has_point")).alias("unlocated_count"),
            F.max(lag).alias("max_lag_months"),
        )
    )
    table = warehouse.table("stream", "delivery_lateness")
    return upsert_streaming_aggregate(
        weekly_stats, table, ["week_start", "reported_by"]
    )


def stream_flood_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_m: float = FLOOD_RADIUS_M,
) -> DataFrame:
    """Maintain counts of incidents near each flood in the same month, by lower-cased crime type."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    join_keys = ["year", "month"]
    incidents = located(
        incident_stream(warehouse), *join_keys, "crime_type", "received_at"
    )
    floods = located(warehouse.read("flood_events"), *join_keys, "flood_id")
    counts = (
        join_within(incidents, floods, radius_m, on=join_keys)
        .groupBy("flood_id", folded("crime_type"))
        .agg(
            count("*").alias("crime_count"),
            F.min("distance_m").alias("nearest_m"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    table = warehouse.table("stream", "flood_watch")
    return upsert_streaming_aggregate(counts, table, ["flood_id", "crime_type"])


def stream_crime_with_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly crime and weather aggregates per area, regardless of arrival order.

    The streams are unioned and then aggregated. A stream-stream join would have to keep every row
    of both sides in state for as long as a match could still arrive.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    grid, sites, _ = run_concurrently(
        spark,
        lambda: warehouse.grid.materialized(),
        lambda: materialize(
            warehouse.area_sites.select("boundary_id", *POSITION_COLUMNS)
        ),
        lambda: warehouse.areas,
    )
    incidents = join_incidents_to_boundaries(
        incident_stream(warehouse), grid, "date_id"
    ).select(*AREA_MONTH_KEYS, lit(1).alias("incidents"))
    readings = (
        with_date_id(weather_stream(warehouse))
        .join(broadcast_if_small(sites), list(POSITION_COLUMNS))
        .select(*AREA_MONTH_KEYS, "max_temp", "min_temp", "rainfall")
    )
    monthly_stats = (
        warehouse.in_study(incidents.unionByName(readings, allowMissingColumns=True))
        .groupBy(*AREA_MONTH_KEYS)
        .agg(
            sum_or_zero("incidents").alias("crime_count"),
            count("max_temp").alias("reading_count"),
            ((avg("max_temp") + avg("min_temp")) / 2).alias("average_temp"),
            avg("rainfall").alias("rainfall"),
        )
    )
    return upsert_streaming_aggregate(
        monthly_stats, warehouse.table("stream", "crime_with_weather"), AREA_MONTH_KEYS
    )
