"""Incremental loads must produce the same tables for reordered, repeated or interrupted runs."""

from datetime import UTC, datetime

import pytest

from isobeat.incremental.boundaries import apply_boundary_revisions
from isobeat.incremental.deliveries import DELIVERIES, ChangedDelivery, split_deliveries
from isobeat.incremental.facts import incremental_fact_load
from isobeat.incremental.revisions import merge_latest_outcomes, merge_weather_revisions
from isobeat.operators.keys import require_primary_key
from isobeat.plans.cleanse_stage import clean_incidents
from isobeat.plans.dimension_stage import dim_crime_type, dim_weather
from isobeat.plans.mart_stage import publish_marts
from isobeat.quality.keys import report_foreign_keys
from isobeat.storage.files import Location
from isobeat.warehouse.model import Warehouse
from tests.support import (
    ExpectedResults,
    Stop,
    assert_same_rows,
    collect_rows,
    stop_before,
    unreadable,
)
from tests.toy_country import (
    feature,
    incident,
    make_reading,
    write_small_country,
    make_toy_tables,
    write_file,
    write_tables,
)


def new_year(year):
    return datetime(year, 1, 1, tzinfo=UTC)


@pytest.mark.parametrize("merge", [merge_latest_outcomes, merge_weather_revisions])
def test_merges_are_order_independent_and_idempotent(
    merge, spark, toy_dir, toy, tmp_path
):
    first, second, third = DELIVERIES
    partial_df = merge(spark, toy_dir, str(tmp_path), deliveries=[third, first])
    merged_df = merge(spark, toy_dir, str(tmp_path), deliveries=[first, second, third])
    assert_same_rows(merged_df, toy.table(merge.__name__))
    assert 0 < partial_df.count() <= merged_df.count()


def test_fact_load_recovers_from_crash_between_fact_and_count_writes(spark, tmp_path):
    tables = make_toy_tables()
    tables["street_crimes"].append(
        incident(crime_type="Arson", received_at=DELIVERIES[2].start)
    )
    data_dir = write_tables(tmp_path, tables)
    job_args = (spark, data_dir, str(tmp_path / "out"))
    incremental_fact_load(*job_args, deliveries=DELIVERIES[:1])
    initial_types = collect_rows(Warehouse(*job_args).read("dim_crime_type"))

    with stop_before(
        Location, "create_text", lambda file, _: "monthly_counts" in file.qualified()
    ):
        with pytest.raises(Stop):
            incremental_fact_load(*job_args)
    counts_df = incremental_fact_load(*job_args)

    warehouse = Warehouse(*job_args)
    expected = ExpectedResults(data_dir)
    assert_same_rows(counts_df, expected.table("incremental_fact_load"))
    assert_same_rows(incremental_fact_load(*job_args), counts_df)
    assert (
        warehouse.read("fact_incident").count()
        == expected.table("fact_incident").num_rows
    )
    assert warehouse.is_current("fact_incident")
    new_type = (len(initial_types) + 1, "Arson", None, 0, 0)
    assert collect_rows(warehouse.read("dim_crime_type")) == [*initial_types, new_type]
    require_primary_key(warehouse.read("clean_incidents"), "crime_id")
    violations_df = report_foreign_keys(warehouse).filter("orphan_rows > 0")
    assert collect_rows(violations_df, "child_table") == [("flood_events",)]


def test_fact_load_applies_reference_data_changes_after_crash(spark, toy, tmp_path):
    tables = make_toy_tables()
    draft_tables = {
        "calendar_months": [
            row for row in tables["calendar_months"] if row["cal_year"] != 2014
        ],
        "la_boundaries": tables["la_boundaries"][1:],
        "area_population": [
            row for row in tables["area_population"] if row["persons"] != 300
        ],
    }
    job_args = (
        spark,
        write_tables(tmp_path, tables | draft_tables),
        str(tmp_path / "out"),
    )

    def load_first_delivery():
        counts_df = incremental_fact_load(*job_args, deliveries=DELIVERIES[:1])
        return set(collect_rows(counts_df, "boundary_id"))

    assert load_first_delivery().isdisjoint({(1,), (7,)})
    incident_files = set(Warehouse(*job_args).read("clean_incidents").inputFiles())

    # The retry sees no new change and no pending delivery, but must still update the facts.
    write_file(tmp_path, "area_population", tables["area_population"])
    with stop_before(
        Location, "create_text", lambda file, _: "fact_incident" in file.qualified()
    ):
        with pytest.raises(Stop):
            load_first_delivery()
    assert (7,) in load_first_delivery()

    for table_name in ("calendar_months", "la_boundaries"):
        write_file(tmp_path, table_name, tables[table_name])
    assert_same_rows(
        incremental_fact_load(*job_args), toy.table("incremental_fact_load")
    )
    assert incident_files < set(
        Warehouse(*job_args).read("clean_incidents").inputFiles()
    )

    (tmp_path / "rules.json").write_text(
        '{"crime_type_aliases": {"Poaching": "Other theft"}}'
    )
    with pytest.raises(ValueError, match="aliases"):
        incremental_fact_load(*job_args)


def test_fact_load_reads_only_files_affected_by_reference_data_changes(
    spark, toy, tmp_path
):
    tables = make_toy_tables()
    draft_tables = {
        "calendar_months": [
            row for row in tables["calendar_months"] if row["cal_year"] != 2014
        ],
        "area_population": [
            row | {"persons": row["persons"] and row["persons"] + 1}
            for row in tables["area_population"]
        ],
    }
    job_args = (
        spark,
        write_tables(tmp_path, tables | draft_tables),
        str(tmp_path / "out"),
    )

    def get_table_files(table_name):
        return set(Warehouse(*job_args).stored(table_name).read().inputFiles())

    incremental_fact_load(*job_args)
    fact_files = get_table_files("fact_incident")
    write_file(tmp_path, "area_population", tables["area_population"])
    with unreadable(fact_files | get_table_files("clean_incidents")):
        incremental_fact_load(*job_args)
    assert Warehouse(*job_args).is_current("fact_incident")

    write_file(tmp_path, "calendar_months", tables["calendar_months"])
    with unreadable(fact_files):
        counts_df = incremental_fact_load(*job_args)
    assert fact_files < get_table_files("fact_incident")
    assert_same_rows(counts_df, toy.table("incremental_fact_load"))
    violations_df = report_foreign_keys(Warehouse(*job_args)).filter("orphan_rows > 0")
    assert collect_rows(violations_df, "child_table") == [("flood_events",)]


@pytest.mark.parametrize(
    "unwritten", ["dim_outcome", "fact_incident", "monthly_counts"]
)
def test_reference_data_changes_after_partial_load_do_not_drop_or_duplicate_rows(
    spark, tmp_path, unwritten
):
    tables = make_toy_tables()
    second_delivery = {"received_at": DELIVERIES[1].start}
    tables["street_crimes"] += [
        row | second_delivery for row in tables["street_crimes"]
    ]
    draft_tables = {
        "calendar_months": [
            r for r in tables["calendar_months"] if r["cal_year"] != 2014
        ]
    }
    data_dir = write_tables(tmp_path, tables | draft_tables)
    job_args = (spark, data_dir, str(tmp_path / "out"))
    incremental_fact_load(*job_args, deliveries=DELIVERIES[:1])
    with stop_before(
        Location, "create_text", lambda file, _: f"/{unwritten}/" in file.qualified()
    ):
        with pytest.raises(Stop):
            incremental_fact_load(*job_args)

    # Add a calendar year and remove one area's population before retrying.
    write_file(tmp_path, "calendar_months", tables["calendar_months"])
    population = [row for row in tables["area_population"] if row["persons"] != 300]
    write_file(tmp_path, "area_population", population)
    counts_df = incremental_fact_load(*job_args)
    expected = ExpectedResults(data_dir)
    assert_same_rows(counts_df, expected.table("incremental_fact_load"))
    facts_df = Warehouse(*job_args).stored("fact_incident").read()
    assert facts_df.count() == expected.table("fact_incident").num_rows


def test_incremental_load_is_rejected_after_full_build(spark, toy_dir, tmp_path):
    clean_incidents(spark, toy_dir, str(tmp_path))
    with pytest.raises(ValueError, match="built in full"):
        incremental_fact_load(spark, toy_dir, str(tmp_path))


def test_boundary_revisions_are_idempotent(spark, toy_dir, tmp_path):
    warehouse = Warehouse(spark, toy_dir, str(tmp_path))
    revised_table = warehouse.table("core", "revised_boundaries")
    report = apply_boundary_revisions(spark, toy_dir, str(tmp_path)).collect()
    first_run_rows = collect_rows(revised_table.read())
    apply_boundary_revisions(spark, toy_dir, str(tmp_path))

    assert collect_rows(revised_table.read()) == first_run_rows
    assert [row[0] for row in first_run_rows] == [1, 2, 3, 4, 5, 6, 8, 9, 10, 327, 392]
    moved_incidents = warehouse.table("audit", "moved_incidents").read().collect()
    area_changes = [
        set(row.areas_before) ^ set(row.areas_after) for row in moved_incidents
    ]
    assert all(area_changes)
    assert (
        sum(map(len, area_changes))
        == sum(area.gained + area.lost for area in report)
        > 0
    )


def test_second_revision_file_preserves_earlier_revisions(spark, tmp_path):
    job_args = (spark, write_tables(tmp_path, make_toy_tables()), str(tmp_path / "out"))
    apply_boundary_revisions(*job_args)
    write_file(
        tmp_path,
        "boundary_revisions",
        [{"line_no": 1, "feature_text": feature(1, None)}],
    )
    apply_boundary_revisions(*job_args)
    revised_df = Warehouse(*job_args).table("core", "revised_boundaries").read()
    assert [row[0] for row in collect_rows(revised_df)] == [
        2,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
        327,
        392,
    ]


@pytest.mark.parametrize(
    "later_jobs", [[], [publish_marts]], ids=["facts kept", "facts rebuilt"]
)
def test_facts_stay_consistent_when_surrogate_keys_change(spark, tmp_path, later_jobs):
    incidents = [incident()] * 5 + [
        incident(crime_type="Arson", received_at=new_year(2016))
    ]
    incidents.append(incident(crime_type="Drugs", received_at=new_year(2017)))
    data_dir = write_small_country(tmp_path, incidents, [make_reading("a", -0.5, 51.5)])
    job_args = (spark, data_dir, str(tmp_path / "renumbered"))
    incremental_fact_load(*job_args, deliveries=DELIVERIES[:2])
    publish_marts(*job_args)
    write_file(
        data_dir,
        "station_readings",
        [make_reading("a", -0.5, 51.5, mm=1, tmax="30")],
        "earlier",
    )
    dim_crime_type(*job_args)
    dim_weather(*job_args)
    assert not Warehouse(*job_args).is_current("fact_incident")
    for later_job in later_jobs:
        later_job(*job_args)

    counts = collect_rows(
        incremental_fact_load(*job_args), "crime_type", "crime_count", "first_delivery"
    )
    assert counts == [("arson", 1, 2), ("burglary", 5, 1), ("drugs", 1, 3)]
    assert Warehouse(*job_args).is_current("fact_incident")
    mart_df = spark.table("renumbered_mart.monthly_exploration")
    expected = [("Arson", 1, 6.0), ("Burglary", 5, 6.0), ("Drugs", 1, 6.0)]
    assert (
        collect_rows(mart_df, "crime_type", "crime_count", "average_temp") == expected
    )


def test_late_arriving_rows_in_open_ended_delivery_are_not_skipped(spark, tmp_path):
    incidents = [incident(crime_ref=f"r{number}") for number in range(2000)]
    job_args = (
        spark,
        write_small_country(tmp_path, incidents, []),
        str(tmp_path / "out"),
    )
    merge_latest_outcomes(*job_args)
    late_row = incident(
        crime_ref="r7", last_outcome_category="Closed", received_at=new_year(2020)
    )
    write_file(tmp_path, "street_crimes", [late_row], "late")
    with pytest.raises(
        ChangedDelivery, match="delivery 3 was loaded with 0 rows and now has 1"
    ):
        merge_latest_outcomes(*job_args)

    deliveries = split_deliveries(*map(new_year, (2016, 2017, 2019)))
    merged_df = merge_latest_outcomes(*job_args, deliveries=deliveries)
    assert merged_df.count() == 2000
    assert collect_rows(merged_df.filter("row_count > 1"), "crime_ref", "outcome") == [
        ("r7", "Closed")
    ]
    last_load_df = (
        Warehouse(*job_args).table("core", "latest_outcomes").read(deliveries[-1].load)
    )
    assert last_load_df.count() == 1
    table_name = "out_core.latest_outcomes"
    for current_df in (
        Warehouse(*job_args).table("core", "latest_outcomes").read(),
        spark.table(table_name),
    ):
        assert_same_rows(current_df, merged_df)
        assert current_df.count() == 2000
