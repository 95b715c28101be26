"""Tests for incremental refresh: fingerprints, diffs, counts, bounding boxes and key bucketing."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from isobeat.incremental.reach import (
    MAX_BOXES,
    Box,
    covering_boxes,
    merge_boxes,
    filter_within_boxes,
)
from isobeat.operators import filing, joins
from isobeat.operators.differences import diff_rows
from isobeat.sources.fingerprints import fingerprint_tables
from isobeat.storage.scratch import materialize
from isobeat.storage.table import Table
from isobeat.warehouse import layout
from isobeat.warehouse.counts import find_area_month_folders, update_counts
from isobeat.warehouse.fact import MANDATORY_KEYS
from tests.support import (
    SHAPE_TYPE,
    get_physical_plan,
    collect_rows,
    setting,
    create_df,
    unreadable,
)
from tests.toy_country import box


def count_scanned_rows(df):
    """Return the number of rows output by the file scan, before any post-scan filter."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        replanned_df = df.select("*")
        replanned_df.collect()
        scan = replanned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()


def test_fingerprint_detects_changes_and_ignores_row_order(spark):
    cases = {
        "first": [("a", None, [[1], [2]]), ("b", "c", None)],
        "reordered": [("b", "c", None), ("a", None, [[1], [2]])],
        "null moved": [(None, "a", [[1], [2]]), ("b", "c", None)],
        "regrouped": [("a", None, [[1, 2]]), ("b", "c", None)],
        "tripled": [("a", None, [[1], [2]]), *[("b", "c", None)] * 3],
        "blank row": [(None, None, None)],
        "empty": [],
    }
    schema = "x string, y string, z array<array<int>>"
    tables = {name: create_df(spark, rows, schema) for name, rows in cases.items()}
    actual = fingerprint_tables(tables)
    assert actual.pop("reordered") == actual["first"] and len(
        set(actual.values())
    ) == len(actual)


def test_diff_rows_matches_by_key_with_float_tolerance(spark):
    pairs = {
        None: ((1.0, "a"), (1.0, "a")),
        1: ((99.0, None), (99.0099, None)),
        2: ((math.nan, "a"), (math.nan, "a")),
        3: ((99.0, "a"), (99.0101, "a")),
        4: ((None, "a"), (0.0, "a")),
        5: ((math.inf, "a"), (1.0, "a")),
        6: ((1.0, "a"), (1.0, "A")),
        7: ((None, None), None),
        8: (None, (None, None)),
    }
    sides = (
        [(key, *pair[side]) for key, pair in pairs.items() if pair[side]]
        for side in (0, 1)
    )
    old_df, new_df = (
        create_df(spark, rows, "key int, x double, old string") for rows in sides
    )
    changed = [(key, "changed") for key in (3, 4, 5, 6)]
    assert collect_rows(diff_rows(old_df, new_df, ["key"], 1e-4)) == [
        *changed,
        (7, "removed"),
        (8, "added"),
    ]


@pytest.fixture
def facts(spark, tmp_path):
    location = str(tmp_path / "facts")
    return Table(spark, location, layout.FACT_PARTITIONS, lay_out=layout.lay_out_facts)


@pytest.fixture
def counts(spark, tmp_path):
    return Table(spark, str(tmp_path / "counts"))


@pytest.fixture
def facts_of(spark):
    """Return a factory that builds a fact DataFrame from (year, boundary_id) pairs."""
    defaults = {key: lit(1) for key in MANDATORY_KEYS if key != "boundary_id"}
    return lambda *rows: create_df(
        spark, rows, "year int, boundary_id long"
    ).withColumns(defaults)


def test_counts_apply_inserts_and_deletes_without_rescanning_facts(
    spark, facts, counts, facts_of
):
    facts.replace(facts_of((2013, 1), (2014, 1), (2014, 1), (2014, 9), (2014, 2)))
    keys_df = create_df(spark, [(9, 1), (5, 1)], "boundary_id long, date_id int")
    (stale_folder,) = find_area_month_folders(
        facts.edition().folders, update_counts(counts, facts), keys_df
    )
    assert stale_folder.endswith("year=2014/area_bucket=1")

    counted_files = facts.read().inputFiles()
    facts.append(facts_of((2014, 1)), instead_of=[stale_folder])
    with setting(spark, layout.BUCKETS_SETTING, "2"):
        facts.append(facts_of((2013, 1), (2015, 7)))
    with unreadable(counted_files):
        updated = collect_rows(
            update_counts(counts, facts), "year", "boundary_id", "crime_count"
        )
    assert updated == [(2013, 1, 2), (2014, 1, 1), (2014, 2, 1), (2015, 7, 1)]
    facts.replace(facts_of())
    assert update_counts(counts, facts).count() == 0


@pytest.mark.parametrize("year", [2014, None])
def test_counts_update_after_partial_partition_replacement(
    facts, counts, facts_of, year
):
    facts.replace(facts_of((year, 1), (year, 1), (year, 9)))
    initial_folders = facts.edition().folders
    replaced_files = facts.read().inputFiles()
    facts.append(facts_of((year, 1), (year, 2), (2013, 1)))
    update_counts(counts, facts)

    facts.append(facts_of((year, 17)), instead_of=initial_folders)
    partition = initial_folders[0].split("/", 1)[1]
    unaffected_files = [
        file for file in facts.read().inputFiles() if partition not in file
    ]
    with unreadable(replaced_files + unaffected_files):
        updated = collect_rows(
            update_counts(counts, facts), "year", "boundary_id", "crime_count"
        )
    assert len(updated) == 4
    assert set(updated) == {(2013, 1, 1), (year, 1, 1), (year, 2, 1), (year, 17, 1)}


@given(st.lists(st.tuples(*[st.integers(0, 9)] * 6), max_size=20), st.integers(1, 5))
def test_merged_boxes_contain_all_input_boxes(box_specs, max_boxes):
    boxes = [Box(t, x, y, t + dt, x + dx, y + dy) for t, x, y, dt, dx, dy in box_specs]
    merged = merge_boxes(boxes, max_boxes)
    assert len(merged) == min(max_boxes, len(boxes))
    assert all(any(outer.around(inner) == outer for outer in merged) for inner in boxes)


def test_new_month_for_all_areas_does_not_widen_revised_area_box(spark):
    shapes = [
        (n, [[box(n % 20, n // 20, n % 20 + 1, n // 20 + 1)]]) for n in range(200)
    ]
    areas_df = create_df(
        spark, [*shapes, (200, None)], f"boundary_id long, shape {SHAPE_TYPE}"
    )
    added_keys = [
        *((n, 90) for n in range(201)),
        *((45, month) for month in range(1, 80)),
    ]
    boxes = covering_boxes(
        create_df(spark, added_keys, "boundary_id long, date_id int"), areas_df
    )
    assert len(boxes) == MAX_BOXES and boxes[0] == Box(1, 5, 2, 79, 6, 3)
    assert {(bbox.min_date, bbox.max_date) for bbox in boxes[1:]} == {(90, 90)}


def test_box_filter_skips_most_incident_parquet_pages(spark, tmp_path, monkeypatch):
    incidents_df = spark.range(600_000, numPartitions=1).selectExpr(
        "int(CASE WHEN id = 0 THEN 9999 WHEN id < 9 THEN 2013 ELSE 2014 END) AS year",
        "2 AS month",
        "pmod(hash(id), 8000) / 1000 AS longitude",
        "50 + pmod(hash(id, 1), 8000) / 1000 AS latitude",
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    assert "Exchange" not in get_physical_plan(layout.lay_out_incidents(incidents_df))
    table = Table(spark, str(tmp_path), layout.INCIDENT_PARTITIONS)
    stored_df = table.replace(layout.lay_out_incidents(incidents_df))

    filtered_df = filter_within_boxes(stored_df, [Box(38, 1, 52.0, 38, 2, 52.2)])
    predicate = (
        "year = 2014 AND longitude BETWEEN 1 AND 2 AND latitude BETWEEN 52 AND 52.2"
    )
    assert filtered_df.count() == incidents_df.filter(predicate).count() > 0
    assert count_scanned_rows(filtered_df) <= 60_000
    assert collect_rows(
        filter_within_boxes(stored_df, [Box(9000, 0, 0, 10**6, 90, 90)]), "year"
    ) == [(9999,)]


@pytest.mark.parametrize("keys", [[], [5, 4001, -1]])
def test_key_lookup_reads_one_bucket_per_write(keys, spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filing, "ROWS_PER_BUCKET", 150)
    table = Table(spark, str(tmp_path), filing.BUCKET_COLUMN)
    for batch_df in (spark.range(4000), spark.range(5, 5000, 999)):
        table.append(filing.file_by_key(batch_df, "id"))
    assert 32 < len(table.edition().folders) <= 37
    matched_df = filing.look_up_bucketed_rows(
        table, materialize(create_df(spark, zip(keys), "id long")), "id"
    )
    assert collect_rows(matched_df, "id") == [(5,), (5,), (4001,)] * bool(keys)
    assert sum("key_bucket" in file for file in matched_df.inputFiles()) <= 2 * len(
        keys
    )
