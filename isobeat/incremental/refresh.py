"""Incrementally refresh every table of a published warehouse from new and changed inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, lower, unix_micros

from isobeat.concurrency import run_concurrently
from isobeat.incremental.boundaries import (
    accept_revisions,
    boundary_versions,
    get_current_boundaries,
)
from isobeat.incremental.deliveries import (
    DELIVERIES,
    Delivery,
    get_pending_deliveries,
    split_deliveries,
)
from isobeat.incremental.facts import IDS_PER_DELIVERY, assign_incident_ids
from isobeat.incremental.propagation import (
    refresh_labels,
    refresh_outputs,
    refresh_places,
)
from isobeat.operators.frames import union_all
from isobeat.operators.joins import broadcast_if_small
from isobeat.plans.cleanse_stage import CLEANSE_INPUTS
from isobeat.plans.dimension_stage import DIMENSION_INPUTS
from isobeat.plans.imports import store_incident_lines
from isobeat.plans.mart_stage import create_namespaces
from isobeat.warehouse.cleanse import cleanse_weather
from isobeat.warehouse.counts import COUNTS_TABLE
from isobeat.warehouse.fact import resolve_label_keys
from isobeat.warehouse.marts import AREA_CRIME_TYPE_KEYS
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES

# Metadata keys for the arrival time range of the clean readings, in epoch microseconds.
_FROM, _UNTIL = "received_from", "received_until"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_FOREVER = 2**63 - 1


@dataclass(frozen=True)
class Change:
    """The inputs to ingest for one numbered edition of the warehouse.

    These can be any combination of a ``delivery`` of incidents and readings, the new rows of
    ``crime_file_lines`` and the ``boundary_revisions``. The first change must include a delivery.
    """

    edition: int
    delivery: Delivery | None = None
    incident_files: bool = False
    boundary_revisions: bool = False

    @property
    def load(self) -> str:
        """The load ID that tables record for this change."""
        return self.delivery.load if self.delivery else f"edition-{self.edition}"


def build_default_changes(deliveries: Sequence[Delivery]) -> tuple[Change, ...]:
    """Build one change per delivery, followed by one for the boundary revisions.

    The last delivery's change also includes the incident files.
    """
    last = deliveries[-1]
    delivery_changes = (
        Change(delivery.number, delivery, incident_files=delivery == last)
        for delivery in deliveries
    )
    return (*delivery_changes, Change(last.number + 1, boundary_revisions=True))


CHANGES = build_default_changes(split_deliveries(DELIVERIES[0].end))


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changes: Sequence[Change] = CHANGES,
) -> DataFrame:
    """Apply changes to the warehouse, and report its facts per area and crime type after each one.

    After a change, every table and its catalog entry match a full rebuild, except that incidents
    and remaining dimension members keep their IDs. Edits to the reference tables (calendar,
    population, deprivation, floods, feeds and boundaries) and to the rules are detected and applied
    with the first pending change, or on their own if none is pending. Only changes to crime type
    aliases are rejected: they affect every clean incident and require a full rebuild.

    Only new incidents are cleansed. Existing ones are reread only in and around newly covered
    area-months, only fact folders containing removed area-months are rewritten, and the reporting
    tables are built from stored counts.

    A change is considered applied once its report is in ``audit/editions``. The next run resumes an
    interrupted change and skips those already applied.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.check_inputs([*CLEANSE_INPUTS, *DIMENSION_INPUTS])
    create_namespaces(warehouse)
    deliveries = [change.delivery for change in changes if change.delivery]
    crimes = warehouse.raw("street_crimes")
    readings = warehouse.raw("station_readings")
    _validate_no_overlap(warehouse, crimes, deliveries)
    if warehouse.rules_changed("clean_incidents"):
        raise ValueError(
            "the aliases of crime types have changed; rebuild the warehouse"
        )
    crime_sizes = dict(
        get_pending_deliveries(warehouse.stored("clean_incidents"), crimes, deliveries)
    )
    reading_sizes = dict(
        get_pending_deliveries(warehouse.stored("clean_weather"), readings, deliveries)
    )

    reports = warehouse.table("audit", "editions")
    pending_changes = [
        change for change in changes if not reports.has_load(change.load)
    ]
    for change in pending_changes:
        run_concurrently(
            spark,
            partial(_ingest_incidents, warehouse.reopened(), change, crime_sizes),
            partial(
                _ingest_dimension_sources, warehouse.reopened(), change, reading_sizes
            ),
        )
        refresh_outputs(warehouse)
        published_versions = {
            "edition": change.edition,
            COUNTS_TABLE: warehouse.stored_counts().edition().number,
            "dim_crime_type": warehouse.stored("dim_crime_type").edition().number,
        }
        reports.append(
            _build_edition_report(warehouse, change.edition),
            change.load,
            inputs=published_versions,
        )
    if not pending_changes:
        refresh_labels(warehouse.reopened())
        _ingest_dimension_sources(warehouse.reopened(), Change(0), {})
        refresh_outputs(warehouse)
    return (
        reports.read()
        if reports.exists()
        else _build_edition_report(warehouse, 0).limit(0)
    )


def _validate_no_overlap(
    warehouse: Warehouse, crimes: DataFrame, deliveries: list[Delivery]
) -> None:
    """Check by row count that a full build has exactly the incidents preceding the deliveries."""
    clean_table = warehouse.stored("clean_incidents")
    if deliveries and clean_table.exists() and not clean_table.edition().loads:
        start = deliveries[0].start
        if clean_table.read().count() != (
            Delivery(0, end=start).of(crimes).count() if start else 0
        ):
            raise ValueError(
                "the deliveries must start where the full build's incidents end"
            )


def _ingest_incidents(warehouse: Warehouse, change: Change, sizes: dict) -> None:
    """Cleanse and append the change's incidents, then refresh the label dimensions."""
    id_offset = change.edition * IDS_PER_DELIVERY
    batches = []
    if change.delivery:
        crimes = change.delivery.of(warehouse.raw("street_crimes"))
        batches.append(assign_incident_ids(warehouse, crimes, id_offset))
    if change.incident_files:
        records = _get_new_records(warehouse, change.load)
        batches.append(
            assign_incident_ids(warehouse, records, id_offset + IDS_PER_DELIVERY // 2)
        )
    clean_table = warehouse.stored("clean_incidents")
    if batches:
        inputs = warehouse.provenance("clean_incidents") | sizes.get(
            change.delivery, {}
        )
        clean_table.append(union_all(batches), change.load, inputs=inputs)
    elif not clean_table.exists():
        raise ValueError("the first change of a warehouse must bring incidents")
    refresh_labels(warehouse)


def _get_new_records(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Store and return the valid incident file lines that no earlier change has ingested."""
    ingested_lines = warehouse.table("raw", "refreshed_crime_lines")
    store_incident_lines(
        warehouse, warehouse.raw("crime_file_lines"), ingested_lines, load_id
    )
    return ingested_lines.read(load_id)


def _ingest_dimension_sources(
    warehouse: Warehouse, change: Change, sizes: dict
) -> None:
    """Ingest readings, boundaries and changed reference tables, then refresh their dimensions."""
    changed_sources = warehouse.changed_sheets()

    def is_stale(name: str) -> bool:
        return warehouse.rules_changed(name) or not set(TABLES[name].sheets).isdisjoint(
            changed_sources
        )

    run_concurrently(
        warehouse.spark,
        partial(
            _ingest_readings,
            warehouse,
            change.delivery,
            sizes,
            is_stale("clean_weather"),
        ),
        partial(_ingest_boundaries, warehouse, change, is_stale("clean_boundaries")),
    )
    refresh_places(warehouse.reopened(), changed_sources)


def _ingest_readings(
    warehouse: Warehouse, delivery: Delivery | None, sizes: dict, is_stale: bool
) -> None:
    """Append a delivery's readings, reprocessing the existing ones if the feeds or rules changed."""
    table = warehouse.stored("clean_weather")
    inputs = warehouse.provenance("clean_weather")
    readings = warehouse.raw("station_readings")
    snapshot = table.edition()
    cleanse = partial(
        cleanse_weather, feeds=warehouse.raw("station_feeds"), rules=warehouse.rules
    )
    # A full build records no time range; it contains everything before the pending deliveries.
    pending_starts = [
        _to_epoch_micros(pending.start, -_FOREVER)
        for pending in sizes
        if pending.load not in snapshot.loads
    ]
    loaded_from = snapshot.inputs.get(_FROM, -_FOREVER if snapshot.number else _FOREVER)
    loaded_until = min([snapshot.inputs.get(_UNTIL, _FOREVER), *pending_starts])
    if is_stale:
        loaded_readings = readings.filter(
            unix_micros("received_at").between(loaded_from, loaded_until - 1)
        )
        table.replace(
            cleanse(loaded_readings), f"feeds-{snapshot.number}", inputs=inputs
        )
    if delivery:
        start = _to_epoch_micros(delivery.start, -_FOREVER)
        end = _to_epoch_micros(delivery.end, _FOREVER)
        inputs |= sizes.get(delivery, {}) | {
            _FROM: min(loaded_from, start),
            _UNTIL: max(loaded_until, end),
        }
        table.append(cleanse(delivery.of(readings)), delivery.load, inputs=inputs)


def _to_epoch_micros(timestamp: datetime | None, default: int) -> int:
    return (
        (timestamp.astimezone(UTC) - _EPOCH) // timedelta(microseconds=1)
        if timestamp
        else default
    )


def _ingest_boundaries(warehouse: Warehouse, change: Change, is_stale: bool) -> None:
    """Rebuild stale or missing boundaries, reapplying earlier revisions, then apply new ones."""
    table_name = "clean_boundaries"
    table = warehouse.stored(table_name)
    if is_stale and table.edition().loads:
        revised = get_current_boundaries(
            boundary_versions(warehouse, TABLES[table_name].derive(warehouse))
        )
        table.replace(
            revised,
            f"base-{table.edition().number}",
            inputs=warehouse.provenance(table_name),
        )
    elif is_stale or not table.exists():
        warehouse.rebuild(table_name)
    if change.boundary_revisions and not table.has_load(change.load):
        accept_revisions(warehouse)
        table.replace(
            get_current_boundaries(boundary_versions(warehouse, table.read())),
            change.load,
        )


def _build_edition_report(warehouse: Warehouse, edition: int) -> DataFrame:
    """Aggregate the published catalog tables by area and crime type."""

    def read_published(name: str) -> DataFrame:
        return warehouse.spark.table(warehouse.catalog_name(name))

    counts_name = f"{warehouse.namespace('core')}.{COUNTS_TABLE}"
    crime_count = col("crime_count")
    label_dims = {
        label: read_published(f"dim_{label}") for label in ("crime_type", "reported_by")
    }
    temperatures = broadcast_if_small(
        read_published("dim_weather").select("weather_id", "average_temp")
    )
    slopes = read_published("weather_gradients").select(
        *AREA_CRIME_TYPE_KEYS, "slope_temp"
    )
    return (
        resolve_label_keys(warehouse.spark.table(counts_name), label_dims)
        .join(temperatures, "weather_id")
        .groupBy(*AREA_CRIME_TYPE_KEYS)
        .agg(
            F.sum(crime_count).alias("crime_count"),
            count_distinct("reported_by").alias("force_count"),
            (F.sum(col("average_temp") * crime_count) / F.sum(crime_count)).alias(
                "average_temp"
            ),
        )
        .join(slopes, AREA_CRIME_TYPE_KEYS, "left")
        .withColumn("crime_type", lower("crime_type"))
        .select(lit(edition).alias("edition"), "*")
    )
