"""Test helpers for computing expected results from the SQL definitions and comparing tables."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isobeat.definitions import definitions, get_dependencies
from isobeat.sources.schemas import RAW_SCHEMAS, SHAPE

SHAPE_TYPE = SHAPE.simpleString()


class ExpectedResults:
    """Expected results, computed by running the SQL definitions on raw tables in DuckDB."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        self._built: set[str] = set()
        for name in RAW_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self._connection.read_parquet(str(files)).create_view(name)

    def table(self, name: str) -> pa.Table:
        for table_name in [*get_dependencies(name), name]:
            if table_name not in self._built:
                self._connection.execute(
                    f"CREATE TABLE {table_name} AS {definitions()[table_name]}"
                )
                self._built.add(table_name)
        return self._connection.table(name).to_arrow_table()

    def query(self, statement: str) -> pa.Table:
        return self._connection.sql(statement).to_arrow_table()

    def frame(self, name: str) -> pd.DataFrame:
        return self.table(name).to_pandas()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
        if previous_value is not None:
            spark.conf.set(key, previous_value)


def submit_jobs_concurrently(request, run_job):
    """Submit the selected tests' jobs to a thread pool; each is too small to keep Spark busy."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before(
    owner: type, method: str, when: Callable = lambda *_: True
) -> Iterator[None]:
    """Patch a method to raise ``Stop`` if ``when`` is true for the call's arguments."""
    original = getattr(owner, method)

    def wrapper(*args):
        if when(*args):
            raise Stop
        return original(*args)

    with patch.object(owner, method, wrapper):
        yield


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily overwrite Parquet files with zeros so that any job reading them fails."""
    paths = [Path(unquote(urlparse(file).path)) for file in files]
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sort_rows(actual), _sort_rows(expected)):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_records(children.apply(index)) for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_records(replanned_df._jdf.queryExecution().executedPlan())


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error rarely affects the order."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    rows = zip(
        *(
            [_strip_timezone(value) for value in column.to_pylist()]
            for column in columns
        )
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
