"""Incrementally load incident deliveries into the star schema."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower

from isobeat.concurrency import map_concurrently, run_concurrently
from isobeat.incremental.amendment import (
    AMENDMENT_LOAD_PREFIX,
    amend_facts,
    can_amend,
    is_coverage_current,
)
from isobeat.incremental.deliveries import (
    DELIVERIES,
    DELIVERY_LOAD_PREFIX,
    Delivery,
    get_pending_deliveries,
)
from isobeat.incremental.weather import refresh_weather
from isobeat.operators.covering import ShapeGrid
from isobeat.operators.joins import semi_join
from isobeat.operators.labels import (
    add_members,
    distinct_members,
    key_members,
    update_member_spellings,
)
from isobeat.operators.numbering import number_stored_rows
from isobeat.operators.upsert import upsert
from isobeat.plans.star import build_star
from isobeat.storage.history import diff_snapshots
from isobeat.storage.scratch import materialize
from isobeat.storage.table import Table, parse_partition_values
from isobeat.warehouse.cleanse import cleanse_incidents
from isobeat.warehouse.dimensions import (
    LABEL_DIMENSIONS,
    LABELS,
    with_crime_type_attributes,
)
from isobeat.warehouse.fact import key_facts, resolve_label_keys
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import sources_of

# Each delivery has its own range of incident IDs, which avoids looking up existing keys.
IDS_PER_DELIVERY = 10**14

_COUNT_KEY = ["date_id", "boundary_id", "crime_type"]
_REKEY_LOAD_PREFIX = "rekeying-"


def incremental_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: Sequence[Delivery] = DELIVERIES,
) -> DataFrame:
    """Append deliveries to the fact table and return the counts per month, area and crime type.

    Late-arriving incidents are counted in the month they occurred. Every table records its loaded
    deliveries, so an interrupted load is resumed and a completed one is skipped.

    Changes to the calendar, population, deprivation, feed or boundary tables, or to their rules,
    are detected and propagated before any incident is added. The spatial join is rerun only for
    stored incidents in and around newly covered area-months, and counts are recomputed only for
    years whose facts change. All incidents are rejoined if another job has reassigned label keys or
    rebuilt the facts. Incident IDs never change. Changes to crime type aliases are rejected. New
    weather readings are not picked up here; ``warehouse_refresh`` ingests them.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    clean_table = warehouse.stored("clean_incidents")
    fact_table = warehouse.stored("fact_incident")
    if clean_table.edition().folders and not _get_loaded_delivery_numbers(clean_table):
        raise ValueError(
            "clean_incidents was built in full, and may hold these deliveries already"
        )
    if warehouse.rules_changed("clean_incidents"):
        raise ValueError(
            "the aliases of crime types have changed; load into a new warehouse"
        )
    counts = warehouse.table("mart", "monthly_counts", partition_by="year")
    crimes = warehouse.raw("street_crimes")
    sizes = dict(get_pending_deliveries(clean_table, crimes, deliveries))
    grid = _refresh_dimensions_and_grid(warehouse)
    _sync_facts_with_dimensions(warehouse, grid, counts)
    _sync_counts_with_facts(warehouse, counts)
    for delivery in deliveries:
        load_id = delivery.load
        id_offset = delivery.number * IDS_PER_DELIVERY
        if counts.has_load(load_id):
            continue
        new_incidents = assign_incident_ids(warehouse, delivery.of(crimes), id_offset)
        inputs = warehouse.provenance("clean_incidents") | sizes.get(delivery, {})
        clean_table.append(new_incidents, load_id, inputs=inputs)
        extend_dimensions(warehouse, clean_table.read(load_id), load_id)
        new_counts = _count_facts(
            warehouse, _load_facts(warehouse, grid, delivery), [delivery.number]
        )
        upsert(counts, new_counts, _COUNT_KEY, load_id, _merge_counts)
    return counts.read().select(
        *_COUNT_KEY, "crime_count", "first_delivery", "last_delivery"
    )


def assign_incident_ids(
    warehouse: Warehouse, crimes: DataFrame, id_offset: int
) -> DataFrame:
    """Cleanse stored raw incidents and assign IDs greater than ``id_offset``."""
    numbered = number_stored_rows(
        cleanse_incidents(crimes, warehouse.rules), "crime_id"
    )
    return numbered.withColumn("crime_id", col("crime_id") + id_offset)


def extend_dimensions(warehouse: Warehouse, incidents: DataFrame, load_id: str) -> None:
    """Add new members found in ``incidents`` to the stored label dimensions."""
    label_values = materialize(incidents.select(*LABELS).distinct())

    def extend_dimension(label: str) -> None:
        table_name = f"dim_{label}"
        members = distinct_members(label_values, label)
        table = warehouse.stored(table_name)
        if table.exists():
            dimension = update_member_spellings(
                add_members(table.read(), members, label), members, label
            )
        else:
            dimension = key_members(members, label)
        if label == "crime_type":
            dimension = with_crime_type_attributes(dimension, warehouse.rules)
        table.replace(dimension, load_id, inputs=warehouse.provenance(table_name))

    map_concurrently(warehouse.spark, extend_dimension, LABELS)


def _refresh_dimensions_and_grid(warehouse: Warehouse) -> ShapeGrid:
    """Sync the date, boundary and weather dimensions with the reference data and build the grid."""
    table_names = {"dim_boundary", "dim_weather", *sources_of("dim_weather")}
    stale_tables = warehouse.edited_tables(table_names)
    boundary_tables = {"clean_boundaries"}
    warehouse.build(stale_tables & boundary_tables, replace=stale_tables)

    def build_dimensions() -> None:
        # Refresh existing weather incrementally: a rebuild would change every fact's weather key.
        excluded = (
            {"dim_weather"} if warehouse.stored("dim_weather").exists() else set()
        )
        build_star(
            warehouse, table_names - excluded, replace=stale_tables - boundary_tables
        )
        refresh_weather(warehouse)

    grid, _ = run_concurrently(
        warehouse.spark, lambda: warehouse.grid.materialized(), build_dimensions
    )
    return grid


def _load_facts(warehouse: Warehouse, grid: ShapeGrid, delivery: Delivery) -> DataFrame:
    """Append the facts for a delivery's clean incidents, unless already loaded, and return them."""
    fact_table = warehouse.stored("fact_incident")
    load_id = delivery.load
    if fact_table.has_load(load_id):
        # Filter by ID: an amendment since the interrupted run may have moved rows to other folders.
        id_offset = delivery.number * IDS_PER_DELIVERY
        return fact_table.read().filter(
            col("crime_id").between(id_offset, id_offset + IDS_PER_DELIVERY)
        )
    facts = _join_dimension_keys(
        warehouse, grid, warehouse.stored("clean_incidents").read(load_id)
    )
    fact_table.append(facts, load_id, inputs=warehouse.source_editions("fact_incident"))
    return fact_table.read(load_id)


def _join_dimension_keys(
    warehouse: Warehouse, grid: ShapeGrid, incidents: DataFrame
) -> DataFrame:
    label_dims = {label: warehouse.stored(f"dim_{label}").read() for label in LABELS}
    weather = semi_join(warehouse.read("dim_weather"), warehouse.areas, "boundary_id")
    return key_facts(incidents, grid, weather, label_dims)


def _sync_facts_with_dimensions(
    warehouse: Warehouse, grid: ShapeGrid, counts: Table
) -> None:
    """Amend the loaded facts for area or weather changes, or rebuild them if other keys changed."""
    fact_table = warehouse.stored("fact_incident")
    is_incremental = bool(fact_table.edition().loads)
    keys_valid = warehouse.keys_hold("fact_incident", sources_of("fact_incident"))
    if not fact_table.exists() or (
        is_incremental and keys_valid and is_coverage_current(warehouse)
    ):
        return
    is_loaded = _delivery_number_column().isin(
        _get_loaded_delivery_numbers(fact_table) + _get_loaded_delivery_numbers(counts)
    )
    if (
        is_incremental
        and can_amend(warehouse)
        and all(map(warehouse.is_current, LABEL_DIMENSIONS))
    ):
        amend_facts(warehouse.reopened(), only=is_loaded)
    else:
        facts = _join_dimension_keys(
            warehouse,
            grid,
            warehouse.stored("clean_incidents").read().filter(is_loaded),
        )
        load_id = f"{_REKEY_LOAD_PREFIX}{fact_table.edition().number}"
        fact_table.replace(
            facts, load_id, inputs=warehouse.source_editions("fact_incident")
        )


def _sync_counts_with_facts(warehouse: Warehouse, counts: Table) -> None:
    """Recompute counts for years with amended facts, or for all years if the facts were rebuilt."""
    fact_table = warehouse.stored("fact_incident")
    delivery_numbers = _get_loaded_delivery_numbers(counts)
    for load_id in sorted(fact_table.edition().loads.keys() - counts.edition().loads):
        if load_id.startswith(_REKEY_LOAD_PREFIX):
            counts.replace(
                _count_facts(warehouse, fact_table.read(), delivery_numbers), load_id
            )
        elif load_id.startswith(AMENDMENT_LOAD_PREFIX):
            removed, _, added = diff_snapshots(
                fact_table, since=int(load_id.removeprefix(AMENDMENT_LOAD_PREFIX))
            )
            years = {
                parse_partition_values(folder)["year"] for folder in removed + added
            }
            new_counts = _count_facts(
                warehouse,
                fact_table.scan(_get_year_folders(fact_table, years)),
                delivery_numbers,
            )
            counts.append(
                new_counts, load_id, instead_of=_get_year_folders(counts, years)
            )


def _get_year_folders(table: Table, years: Collection[str]) -> list[str]:
    return [
        folder
        for folder in table.edition().folders
        if parse_partition_values(folder)["year"] in years
    ]


def _delivery_number_column() -> Column:
    return expr(f"int(crime_id div {IDS_PER_DELIVERY})")


def _get_loaded_delivery_numbers(table: Table) -> list[int]:
    return [
        int(load_id.removeprefix(DELIVERY_LOAD_PREFIX))
        for load_id in table.edition().loads
        if load_id.startswith(DELIVERY_LOAD_PREFIX)
    ]


def _count_facts(
    warehouse: Warehouse, facts: DataFrame, deliveries: Sequence[int]
) -> DataFrame:
    counts = (
        facts.filter(_delivery_number_column().isin(deliveries))
        .groupBy("year", "date_id", "boundary_id", "crime_type_id")
        .agg(
            count("*").alias("crime_count"),
            F.min(_delivery_number_column()).alias("first_delivery"),
            F.max(_delivery_number_column()).alias("last_delivery"),
        )
    )
    labelled = resolve_label_keys(
        counts, {"crime_type": warehouse.stored("dim_crime_type").read()}
    )
    return labelled.withColumn("crime_type", lower("crime_type"))


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("year", *_COUNT_KEY).agg(
        F.sum("crime_count").alias("crime_count"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
