"""Sources and sinks shared by the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from isobeat.operators.upsert import upsert
from isobeat.sources.raw import stream_raw
from isobeat.storage.scratch import scratch_scope
from isobeat.storage.table import BATCH_PREFIX, Table
from isobeat.warehouse.cleanse import (
    clean_crime_ref,
    cleanse_incidents,
    cleanse_weather,
)
from isobeat.warehouse.model import Warehouse

# Session config key for the micro-batch size limit. A file over the limit gets its own batch.
BATCH_SETTING = "spark.isobeat.stream.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 2**40


def incident_stream(warehouse: Warehouse) -> DataFrame:
    """Return a stream of cleansed incidents, including ``crime_ref`` and ``received_at``."""
    crimes = _raw_stream(warehouse, "street_crimes")
    return cleanse_incidents(crimes, warehouse.rules, clean_crime_ref(), "received_at")


def weather_stream(warehouse: Warehouse) -> DataFrame:
    """Return a stream of cleansed weather readings."""
    readings = _raw_stream(warehouse, "station_readings")
    return cleanse_weather(readings, warehouse.raw("station_feeds"), warehouse.rules)


def process_available_batches(
    stream: DataFrame, table: Table, write_fn: Callable[[DataFrame, str], object]
) -> None:
    """Call ``write_fn`` with each available micro-batch and its load ID.

    On restart, Spark replays the unfinished batch under the same ID. Table writes are idempotent
    per load ID, so no row is lost or duplicated. The checkpoint is stored in the table's folder.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            write_fn(batch_df, f"{BATCH_PREFIX}{batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{table.location}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a table, writing only the keys that change."""

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        if table.has_load(load_id):
            # A replayed batch must still be evaluated for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            upsert(table, batch_df, keys, load_id)

    process_available_batches(aggregate, table, upsert_batch)
    return read_or_empty(table, aggregate.schema.toDDL())


def read_or_empty(table: Table, schema: str) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if it does not exist yet."""
    return table.read() if table.exists() else table.spark.createDataFrame([], schema)


def _raw_stream(warehouse: Warehouse, name: str) -> DataFrame:
    max_bytes = int(
        warehouse.spark.conf.get(BATCH_SETTING, str(DEFAULT_BYTES_PER_BATCH))
    )
    return stream_raw(warehouse.spark, warehouse.data_dir, name, max_bytes)
