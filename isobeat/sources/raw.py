"""Read and validate the raw tables, each a Parquet file or directory named ``<table>.parquet``."""

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from isobeat.concurrency import map_concurrently
from isobeat.sources.schemas import RAW_SCHEMAS


class InputError(ValueError):
    """An input is missing or does not match its declared schema."""


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(data_dir, name))


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int
) -> DataFrame:
    """Read a raw table as a streaming file source."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    # A file stream accepts a directory or a glob, and only a glob can match a single file.
    escaped_dir = re.sub(r"([\[\]{}*?\\])", r"\\\1", data_dir)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
        f"{escaped_dir}/{{{name}.parquet}}"
    )


def check_inputs(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise one ``InputError`` listing any missing tables, missing columns and type mismatches."""

    def validate_table(name: str) -> list[str]:
        try:
            actual_types = dict(spark.read.parquet(raw_path(data_dir, name)).dtypes)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        expected_types = {
            field.name: field.dataType.simpleString() for field in RAW_SCHEMAS[name]
        }
        return [
            f"{name}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
            for column, data_type in expected_types.items()
            if actual_types.get(column) != data_type
        ]

    errors = [
        error
        for table_errors in map_concurrently(spark, validate_table, names)
        for error in table_errors
    ]
    if errors:
        raise InputError("; ".join(errors))
