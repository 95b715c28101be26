"""Reports on crime near flood events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    lit,
    try_add,
    when,
)

from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.joins import semi_join
from isobeat.operators.proximity import join_within
from isobeat.warehouse.cleanse import located, with_date_id
from isobeat.warehouse.model import Warehouse

FLOOD_RADIUS_M = 5000.0

# The outer radius of each distance ring, in ascending order.
RING_RADII_M = (1000, 5000, 10000)

# Comparison periods, as offsets from the month of the flood.
PERIOD_MONTH_OFFSETS = {
    "count_before": -1,
    "count_during": 0,
    "count_after": 1,
    "count_year_before": -12,
}


def incidents_near_floods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_m: float = FLOOD_RADIUS_M,
) -> DataFrame:
    """Return facts within ``radius_m`` of each flood, joined on its hand-entered ``date_id``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    floods = located(warehouse.read("flood_events"), "flood_id", "date_id")
    flood_months = semi_join(warehouse.read("dim_date"), floods, "date_id")
    years, date_ids = flood_months.agg(
        collect_set("year"), collect_set("date_id")
    ).first()
    period_filter = col("year").isin(years) & col("date_id").isin(date_ids)
    facts = warehouse.facts("crime_type", period=period_filter)
    nearby_facts = join_within(facts, floods, radius_m, on=["date_id"])
    return nearby_facts.select(
        "flood_id", "boundary_id", *POSITION_COLUMNS, "crime_type", "distance_m"
    )


def flood_impact_rings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incidents per distance ring before, during and after each flood, and a year earlier."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    floods = read_valid_floods(warehouse)
    flood_months = floods.withColumn(
        "period", explode(lit(list(PERIOD_MONTH_OFFSETS.values())))
    ).withColumn("date_id", try_add("date_id", "period"))
    incidents = located(with_date_id(warehouse.read("clean_incidents")), "date_id")
    ring = coalesce(
        *(when(col("distance_m") <= radius, radius) for radius in RING_RADII_M)
    )
    counts = (
        join_within(incidents, flood_months, RING_RADII_M[-1], on=["date_id"])
        .groupBy("flood_id", ring.alias("ring_m"))
        .agg(
            *(
                count_if(col("period") == offset).alias(name)
                for name, offset in PERIOD_MONTH_OFFSETS.items()
            )
        )
    )
    spine = floods.select("flood_id", explode(lit(list(RING_RADII_M))).alias("ring_m"))
    return spine.join(counts, ["flood_id", "ring_m"], "left").fillna(
        0, list(PERIOD_MONTH_OFFSETS)
    )


def read_valid_floods(warehouse: Warehouse) -> DataFrame:
    """Read floods with coordinates and a valid month, recomputing the hand-entered ``date_id``."""
    floods = located(
        with_date_id(warehouse.read("flood_events")), "flood_id", "date_id"
    )
    return floods.filter(isnotnull("date_id"))
