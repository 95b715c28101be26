"""Incident-level streams. Their state is too large for executors, so it is persisted in tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from isobeat.functions.months import filing_year
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.filing import BUCKET_COLUMN, file_by_key, look_up_bucketed_rows
from isobeat.operators.joins import broadcast_if_small, join_null_safe, semi_join
from isobeat.operators.labels import folded
from isobeat.operators.sequences import detect_value_changes
from isobeat.operators.upsert import read_affected_partitions
from isobeat.storage.scratch import materialize
from isobeat.streaming.runner import (
    process_available_batches,
    incident_stream,
    read_or_empty,
)
from isobeat.warehouse.model import Warehouse

_HISTORY_SCHEMA = "crime_ref string, change_no int, changed_at timestamp, old_outcome string, new_outcome string"

# Select the latest version of each crime_ref. A row with a null change_no is a tombstone that
# supersedes older versions even if the new version has no changes.
_CURRENT_HISTORY_SQL = """
    SELECT crime_ref, change_no, changed_at, old_outcome, new_outcome
    FROM {versions}
    SEMI JOIN (SELECT crime_ref, max(version) AS version FROM {versions} GROUP BY crime_ref)
    USING (crime_ref, version)
    WHERE change_no IS NOT NULL
"""


def stream_new_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append cleansed incidents as they arrive, deduplicating re-sent records.

    Only rows with a ``crime_ref`` can be deduplicated; all others are always appended.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.table("stream", "new_incidents", partition_by="filing_year")
    incidents = incident_stream(warehouse).select(
        "crime_ref",
        "year",
        "month",
        *POSITION_COLUMNS,
        folded("reported_by"),
        folded("crime_type")
    )

    def append_new_records(batch_df: DataFrame, load_id: str) -> None:
        new_records = batch_df.filter(isnotnull("crime_ref")).distinct()
        if table.exists():
            new_records = materialize(new_records)
            new_records = filter_new_records(
                new_records, read_affected_partitions(table, new_records)
            )
        table.append(
            new_records.unionByName(batch_df.filter(isnull("crime_ref"))), load_id
        )
        table.compact()

    with_filing_year = incidents.withColumn("filing_year", filing_year(col("year")))
    process_available_batches(with_filing_year, table, append_new_records)
    return read_or_empty(table, with_filing_year.schema.toDDL()).drop("filing_year")


def filter_new_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the records that are not in ``existing``.

    Only existing rows with a matching month and ``crime_ref`` are shuffled for the anti-join.
    """
    months = broadcast_if_small(materialize(records.select("year", "month").distinct()))
    existing_in_months = join_null_safe(
        existing, months, "year", "month", how="left_semi"
    )
    candidates = semi_join(existing_in_months, records, "crime_ref")
    return join_null_safe(records, candidates, *records.columns, how="left_anti")


def stream_outcome_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the history of each ``crime_ref``'s lower-cased outcome, ordered by ``received_at``.

    All arrivals are retained. An out-of-order record can add, renumber or cancel changes, so each
    batch recomputes the history of only the affected incidents and appends it as a new version.
    It reads only the arrival buckets that can contain them, and none of the history. The catalog
    entry and ``Table.read`` for ``stream/outcome_changes`` both return the current versions.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    bucket_by_ref = partial(file_by_key, key="crime_ref")
    arrivals = warehouse.table(
        "stream", "outcome_arrivals", partition_by=BUCKET_COLUMN, lay_out=bucket_by_ref
    )
    history = warehouse.table("stream", "outcome_changes", resolve=_CURRENT_HISTORY_SQL)
    records = incident_stream(warehouse).select(
        "crime_ref", "received_at", folded("outcome")
    )

    def update_history(batch_df: DataFrame, load_id: str) -> None:
        if history.has_load(load_id):
            return
        affected_arrivals = arrivals.append(batch_df, load_id)
        if history.exists():
            affected_refs = materialize(
                arrivals.read(load_id).select("crime_ref").distinct()
            )
            affected_arrivals = materialize(
                look_up_bucketed_rows(arrivals, affected_refs, "crime_ref")
            )
        resent_refs = _find_resent_references(affected_arrivals)
        changes = _detect_outcome_changes(affected_arrivals, resent_refs)
        if history.exists():
            changes = changes.unionByName(resent_refs, allowMissingColumns=True)
        history.append(
            changes.withColumn("version", lit(history.edition().number)), load_id
        )
        history.compact(_get_latest_versions)
        arrivals.compact()

    process_available_batches(records.dropna(), history, update_history)
    if history.exists():
        warehouse.create_namespace("stream")
        warehouse.publish(history)
    return read_or_empty(history, _HISTORY_SCHEMA)


def _get_latest_versions(history: DataFrame) -> DataFrame:
    """Return the latest version of each ``crime_ref``'s history.

    Unlike a read, this retains tombstones, which may still supersede versions in older parts.
    """
    latest = history.groupBy("crime_ref").agg(F.max("version").alias("version"))
    return history.join(latest, ["crime_ref", "version"], "left_semi").select(
        *history.columns
    )


def _find_resent_references(arrivals: DataFrame) -> DataFrame:
    """Find the references received at more than one timestamp.

    Only these few can have an outcome change. Finding them needs a hash aggregate but no sort.
    """
    is_resent = (F.min("received_at") < F.max("received_at")).alias("is_resent")
    resent_refs = arrivals.groupBy("crime_ref").agg(is_resent).filter("is_resent")
    return materialize(resent_refs.select("crime_ref"))


def _detect_outcome_changes(arrivals: DataFrame, resent_refs: DataFrame) -> DataFrame:
    """Return the arrivals that change an outcome, taking the maximum outcome on timestamp ties."""
    # Materializing directly after the join lets Spark split the skewed partition of a hot key.
    resent_arrivals = materialize(semi_join(arrivals, resent_refs, "crime_ref"))
    deduplicated = resent_arrivals.groupBy("crime_ref", "received_at").agg(
        F.max("outcome").alias("outcome")
    )
    return detect_value_changes(
        deduplicated, "crime_ref", "received_at", "outcome"
    ).select(
        "crime_ref",
        "change_no",
        col("received_at").alias("changed_at"),
        col("previous").alias("old_outcome"),
        col("outcome").alias("new_outcome"),
    )
