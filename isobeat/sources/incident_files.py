"""Parse police force incident files: ten comma-separated, optionally quoted fields per line.

Spark's CSV parser silently repairs bad quoting and drops some control characters, so these lines
are validated and split with a regex instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    when,
)

from isobeat.sources.schemas import INCIDENT_FIELDS

LINE_KEY = ["file_name", "line_no"]
HEADER_PREFIX = "Crime ID,Month,"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(INCIDENT_FIELDS) - 1}}}\z"
)


def parse_incident_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into file name, line number and fields. Empty fields become null."""
    fields = regexp_extract_all(
        concat("line_text", lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    valid_lines = (
        _drop_headers(lines).filter(_is_well_formed()).withColumn("fields", fields)
    )
    field_cols = (
        _unquote(get("fields", index)).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(INCIDENT_FIELDS.items())
    )
    return valid_lines.select(*LINE_KEY, *field_cols)


def find_malformed_incident_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that are empty, badly quoted or have the wrong number of fields."""
    return (
        _drop_headers(lines).filter(~_is_well_formed()).select(*LINE_KEY, "line_text")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line and any headers repeated in concatenated files."""
    is_header = coalesce(col("line_text").startswith(HEADER_PREFIX), lit(False))
    return lines.filter((col("line_no") != 1) & ~is_header)


def _is_well_formed() -> Column:
    return coalesce(col("line_text").rlike(_RECORD_PATTERN), lit(False))
