"""Incident and fact table writes use small tasks and skip costly Parquet dictionary encoding."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from isobeat.operators import joins
from isobeat.storage import splits
from isobeat.warehouse.model import Warehouse
from tests.support import Stop, assert_same_rows, setting

LARGE_TABLES = ["clean_incidents", "fact_incident"]


@pytest.fixture
def rows(spark, tmp_path, monkeypatch):
    """Return a DataFrame of twelve files per core, with limits lowered so it counts as large."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(splits, "MIN_SPLIT_BYTES", 1)
    num_files = 12 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "input")
    spark.range(200 * num_files, numPartitions=num_files).selectExpr(
        "id AS crime_id",
        "2014 AS year",
        "2 AS month",
        "38 AS date_id",
        "1L AS boundary_id",
        "id % 3 / 4 AS longitude",
        "51.5D AS latitude",
    ).write.parquet(path)
    return spark.read.parquet(path)


def write_and_read_metadata(df, name, base_dir):
    table = Warehouse(df.sparkSession, str(base_dir), str(base_dir / "large")).stored(
        name
    )
    assert_same_rows(table.replace(df).select(df.columns), df)
    return [
        pq.read_metadata(file) for file in Path(base_dir, "large").rglob("*.parquet")
    ]


@pytest.mark.parametrize("name", LARGE_TABLES)
def test_each_task_writes_at_most_half_the_rows_per_core(name, spark, rows, tmp_path):
    rows_per_core = rows.count() / spark.sparkContext.defaultParallelism
    assert (
        max(meta.num_rows for meta in write_and_read_metadata(rows, name, tmp_path))
        <= rows_per_core / 2
    )


@pytest.mark.parametrize("name", LARGE_TABLES)
def test_dictionary_encoding_is_disabled_only_for_crime_id_and_coordinates(
    name, rows, tmp_path
):
    row_group = write_and_read_metadata(rows, name, tmp_path)[0].row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    plain_encoded = {
        column.path_in_schema for column in columns if not column.has_dictionary_page
    }
    assert plain_encoded == {"crime_id", "longitude", "latitude"}


def test_small_splits_preserves_max_bytes_and_restores_config_on_failure(spark, rows):
    with setting(spark, splits.MAX_BYTES_SETTING, "1g"):
        with pytest.raises(Stop), splits.small_splits(rows):
            assert spark.conf.get(splits.MAX_BYTES_SETTING) == "1g"
            assert spark.conf.get(splits.MIN_TASKS_SETTING, None)
            raise Stop
        assert spark.conf.get(splits.MAX_BYTES_SETTING) == "1g"
        assert spark.conf.get(splits.MIN_TASKS_SETTING, None) is None
