"""Incremental refresh of the fact table, with cost proportional to the source changes.

An existing incident's facts depend only on the *coverage*: the in-scope area-months that have
weather data, each with its weather key and area shape. The refresh diffs the coverage used to
build the facts against the current coverage, and then

* rewrites only the partitions containing removed (lost) area-months, dropping those facts;
* rereads and spatially joins only the existing incidents in and around added area-months;
* spatially joins newly arrived incidents against the full coverage.

All three are committed in a single edition, once the seven keys of the written rows pass their
integrity checks.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, some, to_json

from isobeat.concurrency import run_concurrently
from isobeat.incremental.reach import covering_boxes, filter_within_boxes
from isobeat.operators.covering import ShapeGrid
from isobeat.operators.frames import union_all
from isobeat.operators.joins import broadcast_if_small, estimate_size_bytes, semi_join
from isobeat.storage.history import is_retained, rows_as_of, diff_snapshots
from isobeat.storage.scratch import materialize
from isobeat.warehouse.counts import find_area_month_folders
from isobeat.warehouse.dimensions import LABEL_DIMENSIONS, LABELS
from isobeat.warehouse.fact import AREA_MONTH_KEYS, key_facts
from isobeat.warehouse.model import Warehouse

logger = logging.getLogger(__name__)

FACTS = "fact_incident"
INCIDENTS = "clean_incidents"
# An amendment's load name is this prefix followed by the number of the edition it amends.
AMENDMENT_LOAD_PREFIX = "refresh-"
_COVERAGE_SOURCES = ("dim_weather", "dim_boundary")


def refresh_facts(warehouse: Warehouse) -> None:
    """Incrementally refresh the fact table if it is stale. The dimensions must be up to date.

    Falls back to a full rebuild only if the table is missing, incident or label surrogate keys
    were reassigned, or a retention job has removed the dimension editions it was built from.
    """
    if warehouse.is_current(FACTS):
        return
    if can_amend(warehouse):
        amend_facts(warehouse, only=lit(True))
    else:
        warehouse.rebuild(FACTS)


def can_amend(warehouse: Warehouse) -> bool:
    """Return whether the facts' coverage is retained and incident and label keys remain valid."""
    inputs = warehouse.stored(FACTS).edition().inputs
    has_history = all(
        is_retained(warehouse.stored(n), inputs.get(n, 0)) for n in _COVERAGE_SOURCES
    )
    return has_history and warehouse.keys_hold(FACTS, [INCIDENTS, *LABEL_DIMENSIONS])


def is_coverage_current(warehouse: Warehouse) -> bool:
    """Return whether the facts were built from the current boundary and weather editions."""
    inputs = warehouse.stored(FACTS).edition().inputs
    return all(
        inputs.get(n) == warehouse.stored(n).edition().number for n in _COVERAGE_SOURCES
    )


def read_coverage(warehouse: Warehouse, editions: Mapping[str, int]) -> DataFrame:
    """Read the weather for in-scope areas as of ``editions``, with a hash of each area's shape."""
    weather, areas = (
        rows_as_of(warehouse.stored(n), editions[n]) for n in _COVERAGE_SOURCES
    )
    shapes = areas.select(
        "boundary_id", sha2(to_json("shape"), 256).alias("shape_digest")
    )
    return weather.join(broadcast_if_small(shapes), "boundary_id")


def amend_facts(warehouse: Warehouse, only: Column) -> None:
    """Delete facts in removed area-months and insert new facts for incidents matching ``only``."""
    spark = warehouse.spark
    facts = warehouse.stored(FACTS)
    source = warehouse.stored(INCIDENTS)
    previous_inputs = facts.edition().inputs
    current_inputs = warehouse.source_editions(FACTS)
    areas = warehouse.read("dim_boundary")
    area_months = _compare_coverage(warehouse, previous_inputs, current_inputs)
    removed = area_months.filter("NOT after")
    added = area_months.filter("NOT before")
    stale, boxes = run_concurrently(
        spark,
        partial(_find_stale_folders, warehouse, removed),
        partial(covering_boxes, added, areas),
    )

    diff = diff_snapshots(source, previous_inputs[INCIDENTS])
    batches = []
    if boxes and diff.kept:
        batches.append(
            (filter_within_boxes(source.scan(diff.kept).filter(only), boxes), added)
        )
    if diff.added:
        batches.append(
            (source.scan(diff.added).filter(only), area_months.filter("after"))
        )
    fact_dfs = run_concurrently(
        spark,
        *(partial(_build_area_month_facts, warehouse, *batch) for batch in batches),
    )
    if stale:
        delete_keys = broadcast_if_small(removed.select(AREA_MONTH_KEYS))
        fact_dfs.append(
            facts.scan(stale)
            .drop("area_bucket")
            .join(delete_keys, AREA_MONTH_KEYS, "left_anti")
        )

    logger.info(
        "amending facts: %d folders to rewrite, %d boxes to place",
        len(stale),
        len(boxes),
    )
    if fact_dfs:
        output_df = union_all(fact_dfs).select(
            facts.scan([]).drop("area_bucket").columns
        )
        load_name = f"{AMENDMENT_LOAD_PREFIX}{facts.edition().number}"
        validate = partial(warehouse.enforce_keys, FACTS)
        facts.append(output_df, load_name, validate, current_inputs, instead_of=stale)
    else:
        facts.confirm(current_inputs)


def _compare_coverage(
    warehouse: Warehouse, before: Mapping[str, int], after: Mapping[str, int]
) -> DataFrame:
    """Flag whether each (area-month, weather key, shape hash) is in ``before`` and ``after``."""
    snapshots = (
        read_coverage(warehouse, editions).withColumn("is_new", lit(is_new))
        for editions, is_new in ((before, False), (after, True))
    )
    grouped = union_all(snapshots).groupBy(
        *AREA_MONTH_KEYS, "weather_id", "shape_digest"
    )
    is_new = col("is_new")
    return materialize(
        grouped.agg(some(~is_new).alias("before"), some(is_new).alias("after"))
    )


def _find_stale_folders(warehouse: Warehouse, lost: DataFrame) -> list[str]:
    """Return the fact partition folders that contain removed area-months.

    The counts are refreshed first, but only if ``lost`` is non-empty.
    """
    if lost.isEmpty():
        return []
    folders = warehouse.stored(FACTS).edition().folders
    return find_area_month_folders(folders, warehouse.update_counts(), lost)


def _build_area_month_facts(
    warehouse: Warehouse, incidents: DataFrame, area_months: DataFrame
) -> DataFrame:
    """Build facts for incidents in ``area_months``, using a spatial grid of only those areas."""
    shapes = semi_join(warehouse.read("dim_boundary"), area_months, "boundary_id")
    grid = ShapeGrid.of(shapes, "boundary_id", estimate_size_bytes(incidents))
    label_dims = {label: warehouse.read(f"dim_{label}") for label in LABELS}
    return key_facts(incidents, grid, area_months, label_dims)
