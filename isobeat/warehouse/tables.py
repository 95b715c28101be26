"""Warehouse table definitions: each table's build stage, primary key and dependencies."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from isobeat.concurrency import run_concurrently
from isobeat.functions.months import date_id
from isobeat.operators.joins import semi_join
from isobeat.operators.labels import distinct_members, key_members
from isobeat.operators.numbering import number_rows, number_stored_rows
from isobeat.storage.table import SaveFn, save_plainly
from isobeat.warehouse import cleanse, dimensions, fact, layout, marts, weather
from isobeat.warehouse.dimensions import LABELS

if TYPE_CHECKING:
    from isobeat.warehouse.model import Warehouse


@dataclass(frozen=True)
class TableDefinition:
    """A table's build logic, sources (``needs``), reference tables (``sheets``) and ``rules``.

    ``add_key`` and ``lay_out`` are separate from ``derive`` because reports need neither surrogate
    keys nor sorting. Tables with ``grows`` set are appended to; the rest are fully overwritten.
    """

    stage: str
    derive: Callable[[Warehouse], DataFrame]
    needs: tuple[str, ...] = ()
    key: str | None = None
    add_key: Callable[[DataFrame], DataFrame] = lambda rows: rows
    sheets: tuple[str, ...] = ()
    rules: tuple[str, ...] = ()
    grows: bool = False
    partition_by: tuple[str, ...] = ()
    lay_out: Callable[[DataFrame], DataFrame] = lambda rows: rows
    save: SaveFn = save_plainly

    @property
    def layer(self) -> str:
        """The warehouse layer, which determines the table's directory and namespace."""
        return "mart" if self.stage == "mart" else "core"


def _build_clean_incidents(warehouse: Warehouse) -> DataFrame:
    return cleanse.cleanse_incidents(warehouse.raw("street_crimes"), warehouse.rules)


def _build_clean_weather(warehouse: Warehouse) -> DataFrame:
    readings = warehouse.raw("station_readings")
    feeds = warehouse.raw("station_feeds")
    return cleanse.cleanse_weather(readings, feeds, warehouse.rules)


def _build_clean_boundaries(warehouse: Warehouse) -> DataFrame:
    return cleanse.cleanse_boundaries(warehouse.raw("la_boundaries"), warehouse.rules)


def _build_flood_events(warehouse: Warehouse) -> DataFrame:
    return cleanse.cleanse_floods(warehouse.raw("floods"))


def _define_label_dimension(label: str) -> TableDefinition:
    def build_dimension(warehouse: Warehouse) -> DataFrame:
        members = distinct_members(warehouse.label_values(label), label)
        if label == "crime_type":
            return dimensions.with_crime_type_attributes(members, warehouse.rules)
        return members

    add_key = partial(key_members, column=label)
    dependencies = ("clean_incidents",)
    key = f"{label}_id"
    rules = (
        ("severities", "stealing_types", "correlated_types")
        if label == "crime_type"
        else ()
    )
    return TableDefinition(
        "dimension", build_dimension, dependencies, key, add_key, rules=rules
    )


def _build_dim_weather(warehouse: Warehouse) -> DataFrame:
    area_sites, site_months = run_concurrently(
        warehouse.spark, lambda: warehouse.area_sites, lambda: warehouse.site_months
    )
    return weather.average_by_area_month(
        area_sites, site_months, warehouse.read("dim_date")
    )


def _add_weather_key(rows: DataFrame) -> DataFrame:
    return number_rows(rows, "weather_id", col("boundary_id"), "date_id")


def _build_dim_boundary(warehouse: Warehouse) -> DataFrame:
    population = warehouse.raw("area_population")
    deprivation = warehouse.raw("area_deprivation")
    boundaries = warehouse.read("clean_boundaries")
    return dimensions.build_area_rows(
        boundaries, population, deprivation, warehouse.rules
    )


def _build_dim_date(warehouse: Warehouse) -> DataFrame:
    return dimensions.build_date_rows(warehouse.raw("calendar_months"))


def _build_fact_incident(warehouse: Warehouse) -> DataFrame:
    incidents, grid, dims_by_key = run_concurrently(
        warehouse.spark,
        lambda: warehouse.read_keyed("clean_incidents"),
        lambda: warehouse.grid,
        lambda: warehouse.dimensions,
    )
    study_weather = semi_join(
        dims_by_key["weather_id"], dims_by_key["boundary_id"], "boundary_id"
    )
    label_dimensions = {label: dims_by_key[f"{label}_id"] for label in LABELS}
    return fact.key_facts(incidents, grid, study_weather, label_dimensions)


def _build_monthly_exploration(warehouse: Warehouse) -> DataFrame:
    dates = warehouse.read("dim_date")
    return marts.build_monthly_exploration(
        warehouse.monthly_counts, warehouse.study_weather, dates
    )


def _build_monthly_series(warehouse: Warehouse) -> DataFrame:
    return marts.build_series(
        warehouse.trend_counts, warehouse.study_weather, warehouse.areas
    )


def _build_weather_gradients(warehouse: Warehouse) -> DataFrame:
    return marts.fit_gradients(warehouse.read("monthly_series"))


def _build_gradients_with_density(warehouse: Warehouse) -> DataFrame:
    gradients = warehouse.read("weather_gradients")
    return marts.add_density(gradients, warehouse.read("clean_boundaries"))


def _build_flood_month_incidents(warehouse: Warehouse) -> DataFrame:
    year, month = warehouse.rules.flood_month
    is_flood_month = (col("year") == year) & (
        col("date_id") == date_id(lit(year), lit(month))
    )
    facts = warehouse.facts("crime_type", period=is_flood_month)
    return facts.select("latitude", "longitude", "crime_type")


TABLES = {
    "clean_incidents": TableDefinition(
        "cleanse",
        _build_clean_incidents,
        key="crime_id",
        add_key=partial(number_stored_rows, name="crime_id"),
        rules=("crime_type_aliases",),
        grows=True,
        partition_by=layout.INCIDENT_PARTITIONS,
        lay_out=layout.lay_out_incidents,
        save=layout.save_sorted,
    ),
    "clean_weather": TableDefinition(
        "cleanse",
        _build_clean_weather,
        sheets=("station_feeds",),
        rules=("first_weather_year",),
        grows=True,
    ),
    "clean_boundaries": TableDefinition(
        "cleanse",
        _build_clean_boundaries,
        sheets=("la_boundaries",),
        rules=("area_name_aliases",),
    ),
    "flood_events": TableDefinition(
        "cleanse", _build_flood_events, key="flood_id", sheets=("floods",)
    ),
    **{f"dim_{label}": _define_label_dimension(label) for label in LABELS},
    "dim_weather": TableDefinition(
        "dimension",
        _build_dim_weather,
        needs=("clean_weather", "clean_boundaries", "dim_date"),
        key="weather_id",
        add_key=_add_weather_key,
    ),
    "dim_boundary": TableDefinition(
        "dimension",
        _build_dim_boundary,
        needs=("clean_boundaries",),
        key="boundary_id",
        sheets=("area_population", "area_deprivation"),
        rules=(
            "excluded_boundary_ids",
            "deprivation_measurement",
            "deprivation_domain",
        ),
    ),
    "dim_date": TableDefinition(
        "dimension", _build_dim_date, key="date_id", sheets=("calendar_months",)
    ),
    "fact_incident": TableDefinition(
        "fact",
        _build_fact_incident,
        needs=tuple(fact.FOREIGN_KEYS.values()),
        grows=True,
        partition_by=layout.FACT_PARTITIONS,
        lay_out=layout.lay_out_facts,
        save=layout.save_sorted,
    ),
    "monthly_exploration": TableDefinition(
        "mart", _build_monthly_exploration, needs=("fact_incident",)
    ),
    "monthly_series": TableDefinition(
        "mart",
        _build_monthly_series,
        needs=("fact_incident",),
        rules=("first_trend_year", "types_without_trend"),
    ),
    "weather_gradients": TableDefinition(
        "mart", _build_weather_gradients, needs=("monthly_series",)
    ),
    "gradients_with_density": TableDefinition(
        "mart", _build_gradients_with_density, needs=("weather_gradients",)
    ),
    "flood_month_incidents": TableDefinition(
        "mart",
        _build_flood_month_incidents,
        needs=("fact_incident",),
        rules=("flood_month",),
    ),
}

# Maps each raw reference table to the warehouse table built from it.
TABLE_BY_SHEET = {
    ref_table: name
    for name, definition in TABLES.items()
    for ref_table in definition.sheets
}


def sources_of(name: str) -> set[str]:
    """Return a table's direct and transitive dependencies."""
    dependencies = TABLES[name].needs
    return set(dependencies).union(*map(sources_of, dependencies))


def get_tables_for_stages(*stages: str) -> list[str]:
    """Return the names of the tables built by the given stages."""
    return [name for name, definition in TABLES.items() if definition.stage in stages]
