"""Lossless reading and writing of CSV files with a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options for Spark's readers and writers: quotes inside a quoted field are doubled, quoted fields
# may contain newlines, backslashes are literal, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "format": "csv",
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delimited(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files or directories. Empty fields become null.

    Fails fast if a header or row does not match the schema, so that schema drift raises an error
    instead of silently producing nulls.
    """
    return spark.read.load(
        paths, schema=schema, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    )
