"""Third stage: build the fact table and its aggregate counts."""

from pyspark.sql import DataFrame, SparkSession

from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.joins import broadcast_if_small
from isobeat.plans.star import build_star
from isobeat.warehouse.fact import AREA_MONTH_KEYS, resolve_label_keys
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import sources_of


def fact_incident(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table: each incident assigned to its area, with seven dimension keys.

    Facts and dimensions are derived from the same stored clean tables; missing or stale upstream
    tables are built first. The new table is committed only after its keys pass integrity checks,
    with only the outcome key allowed to be null. Returns the fact rows with labels and temperature
    in place of their keys.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    build_star(warehouse, sources_of("fact_incident"))
    labels = ("reported_by", "falls_within", "crime_type", "outcome")
    dimensions = {label: warehouse.read(f"dim_{label}") for label in labels}
    temperatures = warehouse.read("dim_weather").select("weather_id", "average_temp")
    return (
        resolve_label_keys(warehouse.rebuild("fact_incident"), dimensions)
        .join(broadcast_if_small(temperatures), "weather_id")
        .select(
            "crime_id",
            "date_id",
            "boundary_id",
            *POSITION_COLUMNS,
            *labels,
            "average_temp",
        )
    )


def fact_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the counts and return them by area, month, crime type and forces.

    The counts are fully additive, so dashboards can roll them up without scanning the fact table.
    Only fact directories written or replaced since the last refresh are read. A missing or stale
    fact table is built first.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    build_star(warehouse, {"fact_incident", *sources_of("fact_incident")})
    counts = warehouse.update_counts()
    warehouse.create_namespace("core")
    warehouse.publish(warehouse.stored_counts(), as_view=False)
    labels = ("crime_type", "reported_by", "falls_within")
    labelled = resolve_label_keys(
        counts, {label: warehouse.read(f"dim_{label}") for label in labels}
    )
    return labelled.select(*AREA_MONTH_KEYS, *labels, "crime_count")
