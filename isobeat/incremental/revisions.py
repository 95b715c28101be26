"""Deduplicate re-sent source records, keeping the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from isobeat.functions.months import filing_year
from isobeat.incremental.deliveries import DELIVERIES, Delivery, get_pending_deliveries
from isobeat.operators.upsert import upsert
from isobeat.warehouse.cleanse import (
    MEASURES,
    clean_crime_ref,
    cleanse_incidents,
    cleanse_weather,
)
from isobeat.warehouse.model import Warehouse

_READING_KEY = ["feed", "year", "month"]

# Merges all or any subset of a crime_ref's versions. Written in SQL so a catalog can store it.
_LATEST_OUTCOME_SQL = """
    SELECT crime_ref, max(struct(last_received_at, outcome)).outcome AS outcome,
        min(first_received_at) AS first_received_at, max(last_received_at) AS last_received_at,
        sum(row_count) AS row_count
    FROM {versions}
    GROUP BY crime_ref
"""


def merge_latest_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: Sequence[Delivery] = DELIVERIES,
) -> DataFrame:
    """Merge deliveries into ``core/latest_outcomes``, and return one row per ``crime_ref``.

    The most recently received record is kept, with ties broken by the greatest outcome, so delivery
    order does not matter. Updated keys are spread across the whole table, so it uses merge-on-read:
    each delivery only appends a new version of its keys. Both catalog queries and ``Table.read``
    merge the versions, and periodic compaction persists the merged rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    crimes = warehouse.raw("street_crimes")
    incidents = cleanse_incidents(
        crimes, warehouse.rules, clean_crime_ref(), "received_at"
    )
    table = warehouse.table("core", "latest_outcomes", resolve=_LATEST_OUTCOME_SQL)
    for delivery, inputs in get_pending_deliveries(table, crimes, deliveries):
        records = delivery.of(incidents.filter(isnotnull("crime_ref"))).select(
            "crime_ref",
            "outcome",
            col("received_at").alias("first_received_at"),
            col("received_at").alias("last_received_at"),
            lit(1).alias("row_count"),
        )
        table.append(_get_latest_outcomes(records), delivery.load, inputs=inputs)
        table.compact(_get_latest_outcomes)
    warehouse.create_namespace("core")
    warehouse.publish(table)
    return table.read()


def merge_weather_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: Sequence[Delivery] = DELIVERIES,
) -> DataFrame:
    """Upsert deliveries into ``core/latest_readings``, which has one row per feed and month.

    All values come from the latest valid reading received, with ties broken by the greatest measures.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    raw_readings = warehouse.raw("station_readings")
    feeds = warehouse.raw("station_feeds")
    readings = cleanse_weather(raw_readings, feeds, warehouse.rules, "received_at")
    table = warehouse.table("core", "latest_readings", partition_by="filing_year")
    for delivery, inputs in get_pending_deliveries(table, raw_readings, deliveries):
        updates = _get_latest_readings(
            delivery.of(readings).filter("month BETWEEN 1 AND 12")
        )
        upsert(
            table, updates, _READING_KEY, delivery.load, _get_latest_readings, inputs
        )
    return table.read().drop("filing_year")


def _get_latest_outcomes(records: DataFrame) -> DataFrame:
    return records.sparkSession.sql(_LATEST_OUTCOME_SQL, versions=records)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest = F.max(struct("received_at", *MEASURES))
    return readings.groupBy(
        *_READING_KEY, filing_year(col("year")).alias("filing_year")
    ).agg(*(latest[name].alias(name) for name in (*MEASURES, "received_at")))
