"""Tests for table storage, catalog registration and the shared scratch directory."""

from functools import partial
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from isobeat.operators.keys import KeyViolation, require_primary_key
from isobeat.operators.upsert import upsert
from isobeat.storage.catalog import create_namespace, follow_table, register_table
from isobeat.storage.files import Location
from isobeat.storage.history import is_retained, rows_as_of, diff_snapshots
from isobeat.storage.scratch import materialize, scratch_scope, get_shared_dir
from isobeat.storage.table import Table
from tests.support import Stop, get_physical_plan, collect_rows, stop_before, create_df


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, "year int, id int, n long")


@pytest.fixture(params=[None, "year"], ids=["plain", "partitioned"])
def table(request, spark, tmp_path):
    return Table(spark, str(tmp_path / "it's a table"), partition_by=request.param)


def test_failed_or_rejected_write_preserves_previous_snapshot(table, rows):
    table.replace(rows((2014, 1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            rows((2015, 2, 1)).repartition(2).withColumn("n", raise_error("stop") + 1)
        )
    with pytest.raises(KeyViolation):
        table.replace(
            rows((2015, None, 1)), check=lambda df: require_primary_key(df, "id")
        )
    assert collect_rows(table.read()) == [(2014, 1, 1)]


def test_replace_retains_old_files_for_existing_readers(table, rows):
    assert not table.exists()
    previous_df = table.replace(rows((2014, 1, 1)))
    assert collect_rows(table.replace(rows())) == []
    assert table.read().columns == ["year", "id", "n"]
    assert collect_rows(previous_df) == [(2014, 1, 1)]
    (file,) = Path(table.location).glob(f"**/{Path(previous_df.inputFiles()[0]).name}")
    assert any(file.is_relative_to(folder) for folder in table.unused_folders())


def test_append_is_idempotent_per_load_until_table_is_replaced(table, rows):
    for load_id, row_id in [("a", 1), ("b", 2), ("a", 3)]:
        table.append(rows((None, row_id, 1)), load_id)
    assert collect_rows(table.read(), "id") == [(1,), (2,)]
    assert collect_rows(table.read("b"), "id") == [(2,)]
    table.replace(rows())
    assert not table.has_load("a")


def test_upsert_inserts_updates_and_merges_rows(table, rows):
    def sum_by_key(df):
        return df.groupBy("year", "id").agg(F.sum("n").alias("n"))

    key = ["year", "id"]
    upsert(
        table, rows((2013, 1, 1), (2014, 1, 1), (2014, 2, 1), (None, None, 1)), key, "a"
    )
    upsert(table, rows((2014, 2, 5), (2015, 1, 5)), key, "b")
    for _ in range(2):
        upsert(table, rows((2014, 2, 2), (None, None, 2)), key, "c", sum_by_key)
    expected = [(None, None, 3), (2013, 1, 1), (2014, 1, 1), (2014, 2, 7), (2015, 1, 5)]
    assert collect_rows(table.read()) == expected


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by="year")
    old_files = set(table.replace(rows((2013, 1, 1), (2014, 1, 1))).inputFiles())
    upsert(table, rows((2014, 1, 2)), ["year", "id"], "a")
    assert old_files & set(table.read().inputFiles()) == {
        f for f in old_files if "year=2013" in f
    }
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        table.read().filter("year = 2014")
    )


def test_catalog_table_reads_last_registered_snapshot(spark, table, rows, tmp_path):
    create_namespace(spark, "storage_test", str(tmp_path))
    for write in (
        lambda: table.replace(rows((2013, 1, 1))),
        lambda: table.replace(rows((2014, 2, 1))),
        lambda: table.append(rows((2014, 3, 1), (2015, 4, 1))),
        lambda: table.replace(rows()),
    ):
        stored_df = write()
        register_table(table, "storage_test.counts")
        assert collect_rows(
            spark.table("storage_test.counts"), *stored_df.columns
        ) == collect_rows(stored_df)


def crash_before_statement(statement_index):
    """Simulate a crash before the DDL statement with the given zero-based index."""
    ddl_counter = count()

    def should_crash(session, statement):
        return (
            statement.startswith(("CREATE", "ALTER", "DROP"))
            and next(ddl_counter) == statement_index
        )

    return stop_before(SparkSession, "sql", should_crash)


@pytest.mark.parametrize("as_view", [True, False])
def test_catalog_entry_survives_crash_at_any_update_step(
    as_view, spark, rows, tmp_path
):
    namespace = f"moving_{as_view}"
    name = f"{namespace}.counts"
    create_namespace(spark, namespace, str(tmp_path))
    table = Table(
        spark, Location(spark, tmp_path / "a, b").qualified(), ["year", "id"] * as_view
    )
    table.replace(rows((None, 0, -1)))
    register_table(table, name, as_view)
    for step in count():
        table.replace(rows((None, 0, step), (2014, 1, step)))
        try:
            with crash_before_statement(step):
                follow_table(table, name)
            break
        except Stop:
            assert {row.n for row in spark.table(name).collect()} in (
                {step - 1},
                {step},
            )
            follow_table(table, name)
    assert step > 3 if as_view else step == 1
    assert collect_rows(spark.table(name), "year", "id", "n") == collect_rows(
        table.read()
    )
    assert (
        len(spark.sql(f"SHOW TABLES IN {namespace} LIKE 'counts*'").collect())
        == 1 + as_view
    )


def test_catalog_entry_recovers_from_crash_during_schema_change(spark, rows, tmp_path):
    create_namespace(spark, "upgraded", str(tmp_path))
    sync_catalog = partial(follow_table, name="upgraded.counts")
    table = Table(
        spark,
        Location(spark, tmp_path / "counts").qualified(),
        after_write=sync_catalog,
    )
    table.replace(rows((2014, 1, 1)))
    register_table(table, "upgraded.counts", as_view=False)
    with crash_before_statement(2), pytest.raises(Stop):
        table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert collect_rows(spark.table("upgraded.counts")) == [(0,), (1,)]
    assert not spark.catalog.tableExists("upgraded.counts__next")


@pytest.mark.parametrize("step", [0, 1])
def test_catalog_entry_stays_readable_while_adding_column(step, spark, rows, tmp_path):
    name = f"widened_{step}.counts"
    create_namespace(spark, f"widened_{step}", str(tmp_path))
    sync_catalog = partial(follow_table, name=name)
    table = Table(
        spark,
        Location(spark, tmp_path / "counts").qualified(),
        after_write=sync_catalog,
    )
    table.replace(rows((2014, 1, 1)))
    register_table(table, name, as_view=False)
    with crash_before_statement(step), pytest.raises(Stop):
        table.replace(rows((2015, 1, 2)).selectExpr("*", "'late' AS remark"))
    assert collect_rows(spark.table(name), "year", "id", "n") == [(2014, 1, 1)]
    sync_catalog(table)
    assert collect_rows(spark.table(name)) == [(2015, 1, 2, "late")]


def test_earlier_snapshots_can_be_read_and_diffed(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by="year")
    table.replace(rows((2013, 1, 1), (2014, 1, 1)))
    unchanged_dir, replaced_dir = table.edition().folders
    table.append(rows((2015, 1, 2)), instead_of=[replaced_dir])
    table.confirm({"source": 7})
    assert (
        diff_snapshots(table, 1)[:2] == ([replaced_dir], [unchanged_dir])
        and not diff_snapshots(table, 2).added
    )
    assert collect_rows(table.scan(diff_snapshots(table, 1).added)) == [(2015, 1, 2)]
    assert collect_rows(rows_as_of(table, 1), "year") == [(2013,), (2014,)]
    assert is_retained(table, 1) and not is_retained(table, 0)
    assert table.edition().inputs == {"source": 7}
    with pytest.raises(ValueError, match="other columns"):
        table.append(rows((2015, 1, 2)).drop("n"))


def test_compaction_merges_small_appends_without_rewriting_large_files(
    spark, table, rows
):
    large_df = spark.range(100_000).selectExpr(
        "2014 AS year", "int(id) AS id", "xxhash64(id) AS n"
    )
    initial_files = set(table.append(large_df, "batch-0").inputFiles())
    for batch_id in range(1, 17):
        table.append(rows((2015, batch_id, 1)), f"batch-{batch_id}")
        table.compact()
    snapshot = table.edition()
    assert (
        initial_files < set(table.read().inputFiles())
        and table.read().count() == 100_016
    )
    assert len(snapshot.folders) <= 8 and list(snapshot.loads) == ["batch-16"]


def test_register_table_does_not_drop_unrelated_table(spark, tmp_path, rows):
    create_namespace(spark, "occupied", str(tmp_path / "theirs"))
    rows((2013, 1, 1)).write.saveAsTable("occupied.counts")
    table = Table(spark, str(tmp_path / "ours"))
    table.replace(rows())
    with pytest.raises(ValueError, match="is taken"):
        register_table(table, "occupied.counts")
    assert spark.table("occupied.counts").count() == 1


def test_snapshot_file_cannot_be_created_twice(spark, tmp_path):
    file = Location(spark, tmp_path / "1.json")
    file.create_text("é")
    with pytest.raises(FileExistsError):
        file.create_text("other")
    assert file.read_text() == "é"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = Location(spark, materialize(spark.range(3)).inputFiles()[0])
        assert inner_file.exists()
    assert (
        not inner_file.exists()
        and outer_df.count() == materialize(outer_df).count() == 3
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
