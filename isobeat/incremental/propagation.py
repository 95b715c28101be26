"""Propagate changes in clean tables, reference tables and rules to downstream warehouse tables.

Each step checks the source versions and fingerprints recorded for a table, and is a no-op if they
are still current. The steps are therefore safe to run at any time and to retry after an interruption.
"""

from collections.abc import Collection
from functools import partial

from isobeat.concurrency import map_concurrently, run_concurrently
from isobeat.incremental.amendment import INCIDENTS, refresh_facts
from isobeat.incremental.facts import extend_dimensions
from isobeat.incremental.weather import refresh_weather
from isobeat.operators.keys import require_foreign_keys
from isobeat.plans.mart_stage import publish_outdated, register
from isobeat.storage.history import diff_snapshots
from isobeat.warehouse.dimensions import LABEL_DIMENSIONS, with_deprivation_rating
from isobeat.warehouse.fact import MANDATORY_KEYS
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES, get_tables_for_stages


def propagate(warehouse: Warehouse, sheets: Collection[str] = ()) -> None:
    """Sync all tables and catalog entries with the clean tables and the given reference tables."""
    run_concurrently(
        warehouse.spark,
        partial(refresh_labels, warehouse.reopened()),
        partial(refresh_places, warehouse.reopened(), sheets),
    )
    refresh_outputs(warehouse)


def refresh_labels(warehouse: Warehouse) -> None:
    """Add labels from unprocessed incidents to the label dimensions and rescore crime types."""
    crime_type_dim = "dim_crime_type"
    if all(map(warehouse.is_current, LABEL_DIMENSIONS)) and not warehouse.rules_changed(
        crime_type_dim
    ):
        return
    if all(warehouse.keys_hold(name, [INCIDENTS]) for name in LABEL_DIMENSIONS):
        clean_table = warehouse.stored(INCIDENTS)
        processed_version = min(
            warehouse.stored(name).edition().inputs.get(INCIDENTS, 0)
            for name in LABEL_DIMENSIONS
        )
        new_incidents = clean_table.scan(
            diff_snapshots(clean_table, processed_version).added
        )
        load_id = f"incidents-{clean_table.edition().number}-{warehouse.stored(crime_type_dim).edition().number}"
        extend_dimensions(warehouse, new_incidents, load_id)
    else:
        warehouse.build(LABEL_DIMENSIONS)


def refresh_places(warehouse: Warehouse, sheets: Collection[str]) -> None:
    """Refresh the flood, date, boundary and weather tables, ingesting the given reference tables."""
    table_names = ["flood_events", "dim_date"]
    stale_tables = [
        name for name in table_names if set(TABLES[name].sheets) & set(sheets)
    ]
    warehouse.build(
        ["clean_boundaries", *table_names], replace=stale_tables, enforce_keys=False
    )
    warehouse = warehouse.reopened()
    run_concurrently(
        warehouse.spark,
        partial(refresh_weather, warehouse),
        partial(_refresh_areas, warehouse, sheets),
    )


def refresh_outputs(warehouse: Warehouse) -> None:
    """Update the facts and counts downstream of the dimensions, then republish stale outputs.

    Foreign keys of newly written facts are validated before they become visible. Unchanged facts
    are validated through the counts, which contain every key except the outcome key. That is safe
    because outcome dimension members are never deleted.
    """
    refresh_facts(warehouse.reopened())
    warehouse = warehouse.reopened()
    counts = warehouse.update_counts()
    if not warehouse.is_current("monthly_series"):
        dimensions = {key: warehouse.dimensions[key] for key in MANDATORY_KEYS}
        require_foreign_keys(counts, dimensions, MANDATORY_KEYS)
    star_tables = get_tables_for_stages("cleanse", "dimension", "fact")
    map_concurrently(warehouse.spark, partial(register, warehouse), star_tables)
    publish_outdated(warehouse)


def _refresh_areas(warehouse: Warehouse, sheets: Collection[str]) -> None:
    """Refresh the boundary dimension.

    If only the deprivation ratings need updating, they are applied to the stored rows, because a
    rebuild would also pick up changes from other reference tables.
    """
    table_name = "dim_boundary"
    source_name = "area_deprivation"
    is_stale = warehouse.rules_changed(table_name) or not warehouse.is_current(
        table_name
    )
    if is_stale or "area_population" in sheets:
        warehouse.rebuild(table_name)
    elif source_name in sheets:
        table = warehouse.stored(table_name)
        rated_areas = with_deprivation_rating(
            table.read(), warehouse.raw(source_name), warehouse.rules
        )
        load_id = f"ratings-{table.edition().number}"
        validate_keys = partial(warehouse.enforce_keys, table_name)
        table.replace(
            rated_areas, load_id, validate_keys, warehouse.fingerprints([source_name])
        )
