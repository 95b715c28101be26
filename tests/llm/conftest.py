from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.odd_corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(Path(sample_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    """Return a function that runs a DuckDB query against the sample tables."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(str(Path(sample_dir, f"{name}.parquet"))).create_view(
            name
        )
    return lambda query: connection.sql(query).to_arrow_table()


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force lookups to use the non-broadcast plan, salting keys with three or more rows."""
    monkeypatch.setattr("isobeat.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("isobeat.llm.distributed.ROWS_PER_SALT", 2)
