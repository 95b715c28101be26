"""Final stage: publish the view and the reporting tables that the dashboard reads.

Shapes are published once, in ``area_shapes``, instead of being repeated on each of an area's
thousand rows. Each per-area table has a ``<table>_map`` view that joins to them.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from isobeat.concurrency import run_concurrently
from isobeat.operators.frames import union_with_source
from isobeat.plans.star import build_star
from isobeat.storage.catalog import replace_view
from isobeat.storage.history import diff_snapshots
from isobeat.storage.table import parse_partition_values
from isobeat.warehouse.marts import COUNTS_QUERY, EXPLORATION_QUERY
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES, sources_of, get_tables_for_stages

VIEW = "monthly_exploration"
FLOOD_MAP_TABLE = "flood_month_incidents"
STAR_TABLES = {"fact_incident", *sources_of("fact_incident")}

# Listed in dependency order.
AREA_TABLES = ("monthly_series", "weather_gradients", "gradients_with_density")


def publish_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the view and the four reporting tables, and return their row and crime type counts.

    Missing or stale star schema tables are built first.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    build_star(warehouse, STAR_TABLES)
    publish_all(warehouse)
    summaries = {
        name: spark.table(warehouse.catalog_name(name)).agg(
            lit("view" if name == VIEW else "table").alias("kind"),
            count("*").alias("row_count"),
            count_distinct("crime_type").alias("crime_types"),
        )
        for name in get_tables_for_stages("mart")
    }
    return union_with_source(summaries)


def monthly_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or replace the view of incident counts and mean weather per month and crime type.

    With ``output_dir``, missing or stale star schema tables are built and the view is registered in
    the catalog. Without it, nothing is persisted and a temp view of the current counts is created.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if output_dir:
        build_star(warehouse, STAR_TABLES)
        create_namespaces(warehouse)
        _publish_view(warehouse)
        return spark.table(warehouse.catalog_name(VIEW))
    warehouse.read(VIEW).createOrReplaceTempView(VIEW)
    return spark.table(VIEW)


def monthly_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the trend line data: monthly crime and weather per area and crime type."""
    return _publish_standalone(Warehouse(spark, data_dir, output_dir), "monthly_series")


def weather_gradients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the main result: regression slopes of crime on weather, per area and crime type.

    Covers temperature, frost, sunshine and rainfall. ``slope_temp`` is the change in monthly
    incident count per one-degree increase in temperature.
    """
    return _publish_standalone(
        Warehouse(spark, data_dir, output_dir), "weather_gradients"
    )


def gradients_with_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the weather gradients together with each area's population density."""
    return _publish_standalone(
        Warehouse(spark, data_dir, output_dir), "gradients_with_density"
    )


def flood_month_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the location and crime type of all facts in the flood month, near a flood or not."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    create_namespaces(warehouse)
    return _publish_table(warehouse, FLOOD_MAP_TABLE)


def create_namespaces(warehouse: Warehouse) -> None:
    """Create the core and mart databases if they do not exist."""
    for layer in ("core", "mart"):
        warehouse.create_namespace(layer)


def register(warehouse: Warehouse, name: str) -> str:
    """Register a stored table in the catalog and return its catalog name."""
    return warehouse.publish(warehouse.stored(name), as_view=TABLES[name].grows)


def publish_all(warehouse: Warehouse) -> None:
    """Rebuild everything in the mart namespace from the stored star schema."""
    _publish(warehouse, get_tables_for_stages("mart"))


def publish_outdated(warehouse: Warehouse) -> None:
    """Rebuild only the reporting tables made stale by changes to the star schema or the rules."""

    def is_stale(name: str) -> bool:
        mart_lineage = {name, *sources_of(name)}.intersection(
            get_tables_for_stages("mart")
        )
        return not warehouse.is_current(name) or any(
            map(warehouse.rules_changed, mart_lineage)
        )

    if not warehouse.is_current(FLOOD_MAP_TABLE) and _is_flood_map_current(warehouse):
        warehouse.stored(FLOOD_MAP_TABLE).confirm(
            warehouse.source_editions(FLOOD_MAP_TABLE)
        )
    _publish(warehouse, list(filter(is_stale, get_tables_for_stages("mart"))))


def _publish(warehouse: Warehouse, due: Collection[str]) -> None:
    """Rebuild the ``due`` tables and register all marts. Only the flood map reads row-level facts."""

    def publish_aggregates() -> None:
        warehouse.update_counts()
        warehouse.publish(warehouse.stored_counts(), as_view=False)
        _publish_area_tables(warehouse, AREA_TABLES, due)

    create_namespaces(warehouse)
    run_concurrently(
        warehouse.spark,
        publish_aggregates,
        lambda: _publish_view(warehouse),
        lambda: _publish_table(warehouse, FLOOD_MAP_TABLE, FLOOD_MAP_TABLE in due),
    )


def _is_flood_map_current(warehouse: Warehouse) -> bool:
    """Return whether crime types and the flood year's facts are unchanged since the map was built."""
    input_versions = warehouse.stored(FLOOD_MAP_TABLE).edition().inputs
    year = str(warehouse.rules.flood_month[0])
    if (
        input_versions.get("dim_crime_type")
        != warehouse.stored("dim_crime_type").edition().number
    ):
        return False
    removed, _, added = diff_snapshots(
        warehouse.stored("fact_incident"), input_versions["fact_incident"]
    )
    changed_years = {
        parse_partition_values(folder)["year"] for folder in removed + added
    }
    return input_versions["fact_incident"] > 0 and year not in changed_years


def _publish_standalone(warehouse: Warehouse, name: str) -> DataFrame:
    create_namespaces(warehouse)
    _publish_area_tables(warehouse, [name], due=[name])
    return warehouse.read(name)


def _publish_table(warehouse: Warehouse, name: str, rebuild: bool = True) -> DataFrame:
    df = warehouse.rebuild(name) if rebuild else warehouse.stored(name).read()
    register(warehouse, name)
    return df


def _publish_shapes(warehouse: Warehouse) -> str:
    shapes = warehouse.table("mart", "area_shapes")
    source = "dim_boundary"
    # Shapes computed on the fly are recorded as version 0 and never reused.
    version = (
        warehouse.stored(source).edition().number if warehouse.is_current(source) else 0
    )
    if not version or shapes.edition().inputs.get(source) != version:
        df = warehouse.read(source).select("boundary_id", "shape")
        shapes.replace(df, inputs={source: version})
    return warehouse.publish(shapes, as_view=False)


def _publish_area_tables(
    warehouse: Warehouse, names: Sequence[str], due: Collection[str]
) -> None:
    _, shapes_name = run_concurrently(
        warehouse.spark,
        lambda: [_publish_table(warehouse, name, name in due) for name in names],
        lambda: _publish_shapes(warehouse),
    )
    for name in names:
        table = warehouse.catalog_name(name)
        query = f"SELECT * FROM {table} JOIN {shapes_name} USING (boundary_id)"
        replace_view(warehouse.spark, f"{table}_map", query)


def _publish_view(warehouse: Warehouse) -> None:
    counts_query = COUNTS_QUERY.format(
        facts=register(warehouse, "fact_incident"),
        crime_types=register(warehouse, "dim_crime_type"),
    )
    query = EXPLORATION_QUERY.format(
        counts=f"({counts_query})",
        weather=register(warehouse, "dim_weather"),
        dates=register(warehouse, "dim_date"),
    )
    replace_view(warehouse.spark, warehouse.catalog_name(VIEW), query)
