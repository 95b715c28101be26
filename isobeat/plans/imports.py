"""Jobs that ingest source files into ``raw`` tables and route malformed lines to ``quarantine``.

The warehouse falls back to an imported table when its data directory has no raw table of that name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    current_timestamp,
    inline,
    lit,
    struct,
    trim,
)

from isobeat.concurrency import map_concurrently, run_concurrently
from isobeat.functions.shapes import part_counts
from isobeat.operators.frames import union_with_source
from isobeat.operators.joins import semi_join, repartition_if_small
from isobeat.sources.boundary_features import parse_features
from isobeat.sources.delimited import read_delimited
from isobeat.sources.incident_files import (
    LINE_KEY,
    find_malformed_incident_lines,
    parse_incident_lines,
)
from isobeat.sources.lines import read_numbered_lines
from isobeat.sources.schemas import INCIDENT_FIELDS, RAW_SCHEMAS
from isobeat.sources.station_files import read_station_files
from isobeat.storage.scratch import materialize
from isobeat.storage.table import Table
from isobeat.warehouse.model import Warehouse

LOOKUP_SHEETS = (
    "area_population",
    "area_deprivation",
    "calendar_months",
    "lsoa_bridge",
)


def import_incident_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Import incident files, quarantine malformed lines, and return all lines imported so far.

    Reads the text ``files`` if given, otherwise the raw table ``crime_file_lines``. Lines are keyed
    by file name and line number, so the import is idempotent.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    lines = (
        read_numbered_lines(spark, files)
        if files
        else warehouse.raw("crime_file_lines")
    )
    valid, rejected = store_incident_lines(
        warehouse, lines, warehouse.table("raw", "street_crimes")
    )
    return (
        valid.withColumn("status", lit("ok"))
        .unionByName(
            rejected.withColumn("status", lit("rejected")), allowMissingColumns=True
        )
        .select(*LINE_KEY, "status", *INCIDENT_FIELDS)
    )


def import_boundary_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file: str | None = None,
) -> DataFrame:
    """Import boundaries from line-delimited GeoJSON and return a status row for each line.

    Reads the text ``file`` if given, otherwise the raw table ``boundary_revisions``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if file:
        lines = read_numbered_lines(spark, file).withColumnRenamed(
            "line_text", "feature_text"
        )
    else:
        lines = warehouse.raw("boundary_revisions")
    features = materialize(parse_features(lines))
    valid = features.filter("status = 'ok'").select(*RAW_SCHEMAS["la_boundaries"].names)
    rejected = features.filter("status = 'rejected'").select("line_no", "feature_text")
    run_concurrently(
        spark,
        lambda: warehouse.table("raw", "la_boundaries").replace(valid),
        lambda: warehouse.table("quarantine", "boundary_revisions").replace(rejected),
    )
    return features.select(
        "line_no",
        "status",
        col("objectid").alias("boundary_id"),
        trim("lad17cd").alias("la_code"),
        trim("lad17nm").alias("la_name"),
        *(count.alias(name) for name, count in part_counts(col("spatial_obj")).items()),
    )


def import_station_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, folder: str
) -> DataFrame:
    """Overwrite the raw readings with the union of the active feeds' files in ``folder``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    readings = read_station_files(folder, warehouse.raw("station_feeds"))
    # The cleanse stage reads sunshine from either sun or f10, depending on the feed's config.
    extra_cols = {"f10": col("sun"), "received_at": current_timestamp()}
    stored = warehouse.table("raw", "station_readings").replace(
        readings.withColumns(extra_cols)
    )
    return stored.drop(*extra_cols)


def import_lookup_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str,
    sheets: Sequence[str] = LOOKUP_SHEETS,
) -> DataFrame:
    """Overwrite the manually maintained lookups from ``folder/<table>.csv`` and profile them.

    A header mismatch fails the job and leaves that lookup's existing table unchanged.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def import_lookup(name: str) -> DataFrame:
        lookup = read_delimited(spark, f"{folder}/{name}.csv", RAW_SCHEMAS[name])
        return profile_columns(warehouse.table("raw", name).replace(lookup))

    return union_with_source(
        dict(zip(sheets, map_concurrently(spark, import_lookup, sheets)))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and distinct count for each column."""
    profiles = (
        struct(
            lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_count"),
            count_distinct(column).alias("distinct_count"),
        )
        for column in df.columns
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def store_incident_lines(
    warehouse: Warehouse, lines: DataFrame, target: Table, load_id: str | None = None
) -> list[DataFrame]:
    """Append new valid lines to ``target``, quarantine new malformed ones, and return both tables."""
    quarantine = warehouse.table("quarantine", "crime_file_lines")
    valid = parse_incident_lines(repartition_if_small(lines))

    def append_new_rows(table: Table, df: DataFrame) -> DataFrame:
        new_rows = filter_new_lines(df, lines, table.read()) if table.exists() else df
        return table.append(new_rows, load_id)

    return run_concurrently(
        warehouse.spark,
        lambda: append_new_rows(
            target, valid.withColumn("received_at", current_timestamp())
        ),
        lambda: append_new_rows(quarantine, find_malformed_incident_lines(lines)),
    )


def filter_new_lines(
    df: DataFrame, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return rows not in ``existing``. Only existing lines from ``incoming`` files are shuffled."""
    files = materialize(incoming.select("file_name").distinct())
    return df.join(semi_join(existing, files, "file_name"), LINE_KEY, "left_anti")
