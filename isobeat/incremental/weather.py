"""Refreshes the weather dimension without rescanning old readings or repeating the site search.

Two intermediate tables support this. ``core/site_months`` holds reading totals per site and month,
and new deliveries are merged into it. ``core/area_sites`` maps each area to its weather sites, and
stays valid until the boundaries or the set of sites change.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, zeroifnull

from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.sources.fingerprints import fingerprint_tables
from isobeat.storage.history import diff_snapshots
from isobeat.storage.scratch import materialize
from isobeat.warehouse import weather
from isobeat.warehouse.fact import AREA_MONTH_KEYS
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES

_DIMENSION = "dim_weather"
_READINGS = "clean_weather"
_BOUNDARIES = "clean_boundaries"


def refresh_weather(warehouse: Warehouse) -> None:
    """Rebuild the dimension if it is stale, preserving surrogate keys of existing area-months."""
    if warehouse.is_current(_DIMENSION):
        return
    table = warehouse.stored(_DIMENSION)
    add_key = TABLES[_DIMENSION].add_key
    site_months = _refresh_site_months(warehouse)
    area_sites = _refresh_area_sites(
        warehouse, site_months.select(*POSITION_COLUMNS).distinct()
    )
    area_months = weather.average_by_area_month(
        area_sites, site_months, warehouse.read("dim_date")
    )
    if table.exists():
        existing_keys = table.read().select(*AREA_MONTH_KEYS, "weather_id")
        area_months = materialize(
            area_months.join(existing_keys, AREA_MONTH_KEYS, "left")
        )
        max_key = existing_keys.agg(zeroifnull(F.max("weather_id"))).scalar()
        new_rows = add_key(area_months.filter(isnull("weather_id")).drop("weather_id"))
        new_rows = new_rows.withColumn("weather_id", col("weather_id") + max_key)
        rows = new_rows.unionByName(area_months.filter(isnotnull("weather_id")))
    else:
        rows = add_key(area_months)
    load_id = f"refresh-{table.edition().number}"
    validate_keys = partial(warehouse.enforce_keys, _DIMENSION)
    table.replace(rows, load_id, validate_keys, warehouse.source_editions(_DIMENSION))


def _refresh_site_months(warehouse: Warehouse) -> DataFrame:
    """Merge new readings into the site-month totals.

    Replaced readings force a full recompute, since subtracting doubles would leave rounding errors.
    """
    table = warehouse.table("core", "site_months")
    readings = warehouse.stored(_READINGS)
    previous_inputs = table.edition().inputs
    inputs = {_READINGS: readings.edition().number}
    if previous_inputs == inputs:
        return table.read()
    folder_diff = diff_snapshots(readings, previous_inputs.get(_READINGS, 0))
    if folder_diff.removed or not table.exists():
        return table.replace(
            weather.aggregate_by_site_month(readings.read()), inputs=inputs
        )
    new_totals = weather.aggregate_by_site_month(readings.scan(folder_diff.added))
    return table.replace(weather.merge_totals(table.read(), new_totals), inputs=inputs)


def _refresh_area_sites(warehouse: Warehouse, sites: DataFrame) -> DataFrame:
    table = warehouse.table("core", "area_sites")
    boundaries = warehouse.stored(_BOUNDARIES)
    inputs = fingerprint_tables({"sites": sites}) | {
        _BOUNDARIES: boundaries.edition().number
    }
    if table.edition().inputs == inputs:
        return table.read()
    return table.replace(weather.choose_sites(boundaries.read(), sites), inputs=inputs)
