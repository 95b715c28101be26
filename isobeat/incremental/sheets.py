"""Applies corrected reference sheets to a published warehouse and audits the changes per sheet."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from isobeat.concurrency import map_concurrently
from isobeat.incremental.amendment import FACTS, read_coverage
from isobeat.incremental.propagation import propagate
from isobeat.operators.differences import CHANGE_TYPES, diff_rows
from isobeat.operators.frames import literal_table, union_with_source
from isobeat.operators.joins import broadcast_if_small, semi_join
from isobeat.plans.mart_stage import VIEW, create_namespaces
from isobeat.storage.history import rows_as_of
from isobeat.storage.scratch import materialize
from isobeat.warehouse.counts import COUNTS_TABLE, find_area_month_folders
from isobeat.warehouse.fact import AREA_MONTH_KEYS, resolve_label_keys
from isobeat.warehouse.marts import build_monthly_exploration
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES

# Manually maintained reference sheets, in the order their corrections are applied.
SHEETS = ("floods", "area_deprivation", "area_population", "calendar_months")

# Key columns of each published table whose changes are audited.
ROW_KEYS = {
    "flood_events": ["flood_id"],
    "dim_date": ["date_id"],
    "dim_boundary": ["boundary_id"],
    "dim_weather": ["boundary_id", "date_id"],
    FACTS: ["crime_id", "boundary_id"],
    VIEW: ["year", "month", "crime_type"],
    "monthly_series": ["boundary_id", "crime_type", "year", "month"],
    "weather_gradients": ["boundary_id", "crime_type"],
}

# Floating-point sums vary slightly between runs. Differences within this tolerance are ignored.
TOLERANCE = 1e-4

_CHANGED_ROWS_SCHEMA = (
    "table_name string, change string, flood_id bigint, date_id int, boundary_id bigint, "
    "crime_id bigint, year int, month int, crime_type string"
)
_REPORT_SCHEMA = (
    "revision int, sheet string, table_name string, row_count bigint, added_count bigint, "
    "removed_count bigint, changed_count bigint"
)

Editions = Mapping[str, int]


def apply_sheet_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrected flood, deprivation, population and calendar sheets, and count the changes.

    Detects which sheets differ from those the warehouse was built from and applies them in order,
    as one numbered revision. After each sheet, all tables match a full rebuild, except that
    existing ids are preserved. The key of every published row that a sheet adds, removes or changes
    is written to ``audit/changed_rows``, and the counts to ``audit/sheet_revisions``.

    Returns the latest revision's counts per sheet and table, with zeros for unchanged sheets. An
    interrupted revision is resumed first. If no sheet has changed since the last revision, nothing
    is written. If the warehouse does not exist yet, it is built from the current sheets.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.check_inputs(SHEETS)
    create_namespaces(warehouse)
    audit_log = warehouse.table("audit", "sheet_revisions")
    revision = audit_log.edition().inputs.get("revision", 0)
    if revision:
        _apply_pending_sheets(warehouse, revision)

    warehouse.build(["clean_incidents", "clean_weather"])
    propagate(warehouse)
    if not revision or warehouse.changed_sheets(SHEETS):
        revision += 1
        baseline = _editions(warehouse) | {"revision": revision}
        audit_log.append(
            literal_table(spark, [], _REPORT_SCHEMA),
            f"{revision}-start",
            inputs=baseline,
        )
        _apply_pending_sheets(warehouse, revision)
    return audit_log.read().filter(col("revision") == revision).drop("revision")


def _apply_pending_sheets(warehouse: Warehouse, revision: int) -> None:
    """Apply each sheet missing from the audit log, diffing against the last logged editions."""
    audit_log = warehouse.table("audit", "sheet_revisions")
    changed_rows = warehouse.table("audit", "changed_rows")
    for sheet in SHEETS:
        load_id = f"{revision}-{sheet}"
        if audit_log.has_load(load_id):
            continue
        before = audit_log.edition().inputs
        changed_sheets = warehouse.changed_sheets([sheet])
        in_progress = not _editions(warehouse).items() <= before.items()
        # Once a sheet's changed keys are written, further edits are deferred to the next revision.
        if (changed_sheets or in_progress) and not changed_rows.has_load(load_id):
            propagate(warehouse, changed_sheets)
        after = _editions(warehouse)
        audit_cols = lit(revision).alias("revision"), lit(sheet).alias("sheet"), "*"
        changed_rows.append(
            _find_changed_rows(warehouse, before, after).select(*audit_cols), load_id
        )
        counts = _count_changes(warehouse, changed_rows.read(load_id), after)
        audit_log.append(counts.select(*audit_cols), load_id, inputs=after)


def _editions(warehouse: Warehouse) -> dict[str, int]:
    editions = {name: warehouse.stored(name).edition().number for name in TABLES}
    return editions | {COUNTS_TABLE: warehouse.stored_counts().edition().number}


def _rows(warehouse: Warehouse, name: str, editions: Editions) -> DataFrame:
    """Read a small table or the view as of the given editions, without geometry columns."""
    if name != VIEW:
        return rows_as_of(warehouse.stored(name), editions[name]).drop("point", "shape")
    sources = ("dim_crime_type", "dim_weather", "dim_date")
    crime_types, weather, dates = (
        _rows(warehouse, source, editions) for source in sources
    )
    counts = rows_as_of(warehouse.stored_counts(), editions[COUNTS_TABLE]).drop("year")
    return build_monthly_exploration(
        resolve_label_keys(counts, {"crime_type": crime_types}), weather, dates
    )


def _find_changed_rows(
    warehouse: Warehouse, before: Editions, after: Editions
) -> DataFrame:
    """Return the changed row keys of all audited tables, skipping tables with no new edition."""

    def diff_table(name: str) -> DataFrame:
        if name == FACTS:
            snapshots = _get_affected_facts(warehouse, before, after)
        else:
            snapshots = [
                _rows(warehouse, name, editions) for editions in (before, after)
            ]
        return diff_rows(*snapshots, ROW_KEYS[name], TOLERANCE).withColumn(
            "table_name", lit(name)
        )

    # Any change that affects the view also creates a new edition of the fact table.
    updated_tables = [name for name in ROW_KEYS if before[name] != after[name]]
    diffs = map_concurrently(
        warehouse.spark, diff_table, updated_tables + [VIEW] * (FACTS in updated_tables)
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union, diffs, literal_table(warehouse.spark, [], _CHANGED_ROWS_SCHEMA)
    )


def _get_affected_facts(
    warehouse: Warehouse, before: Editions, after: Editions
) -> list[DataFrame]:
    """Return before and after fact snapshots, limited to added, removed or changed area-months."""
    facts = warehouse.stored(FACTS)
    coverages = (read_coverage(warehouse, editions) for editions in (before, after))
    affected_keys = materialize(diff_rows(*coverages, AREA_MONTH_KEYS, TOLERANCE))

    def read_snapshot(editions: Editions) -> DataFrame:
        counts = rows_as_of(warehouse.stored_counts(), editions[COUNTS_TABLE])
        folders = find_area_month_folders(
            facts.edition(editions[FACTS]).folders, counts, affected_keys
        )
        weather = _rows(warehouse, "dim_weather", editions).select(
            *AREA_MONTH_KEYS, "average_temp"
        )
        affected_weather = broadcast_if_small(
            semi_join(weather, affected_keys, *AREA_MONTH_KEYS)
        )
        return (
            facts.scan(folders)
            .drop("area_bucket")
            .join(affected_weather, AREA_MONTH_KEYS)
        )

    return map_concurrently(warehouse.spark, read_snapshot, (before, after))


def _count_changes(
    warehouse: Warehouse, changed_rows: DataFrame, editions: Editions
) -> DataFrame:
    """Count rows and changes per audited table. The fact row count comes from stored counts."""
    sizes = {
        name: _rows(warehouse, name, editions).select(lit(1).cast("long").alias("size"))
        for name in ROW_KEYS.keys() - {FACTS}
    }
    sizes[FACTS] = (
        warehouse.stored_counts().read().select(col("crime_count").alias("size"))
    )
    table_names = literal_table(
        warehouse.spark, [(name,) for name in ROW_KEYS], "table_name string"
    )
    dfs = (
        table_names,
        union_with_source(sizes),
        changed_rows.select("table_name", "change"),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("table_name")
        .agg(
            zeroifnull(F.sum("size")).alias("row_count"),
            *(
                count_if(col("change") == change).alias(f"{change}_count")
                for change in CHANGE_TYPES
            ),
        )
    )
