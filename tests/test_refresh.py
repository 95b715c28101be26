"""After every change, an incremental refresh must match a full rebuild from the same inputs."""

import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from isobeat.incremental import amendment
from isobeat.incremental.definitions import (
    COUNT_RESTATEMENTS_SQL,
    EDITION_INPUTS,
    EDITION_REPORTS_SQL,
)
from isobeat.incremental.deliveries import Delivery
from isobeat.incremental.refresh import CHANGES, Change, warehouse_refresh
from isobeat.incremental.restatements import count_restatements
from isobeat.plans.dimension_stage import dim_crime_type
from isobeat.plans.rebuild import warehouse_rebuild
from isobeat.sources.schemas import RAW_SCHEMAS
from isobeat.storage.files import Location
from isobeat.warehouse import weather
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES
from tests.published import assert_published
from tests.support import (
    ExpectedResults,
    Stop,
    assert_same_rows,
    collect_rows,
    stop_before,
    unreadable,
)
from tests.toy_country import (
    make_boundary,
    box,
    feature,
    feed,
    incident,
    make_reading,
    write_small_country,
    write_file,
)


def build_expected_results(all_inputs, edition, input_dir):
    """Write one edition's inputs and return the reference SQL results for them."""
    input_dir.mkdir()
    for name in RAW_SCHEMAS:
        rows = all_inputs.query(EDITION_INPUTS[edition].get(name, f"FROM {name}"))
        pq.write_table(rows, input_dir / f"{name}.parquet")
    return ExpectedResults(str(input_dir))


def test_catalog_tables_match_each_edition_after_crash_recovery(
    spark, toy_dir, tmp_path
):
    job = (spark, toy_dir, str(tmp_path / "refreshed"))
    ids = {}
    toy = ExpectedResults(toy_dir)
    for edition, crash_table in enumerate(
        ["dim_outcome", "fact_counts", "fact_incident"], start=1
    ):
        with stop_before(
            Location, "create_text", lambda file, _: crash_table in file.qualified()
        ):
            with pytest.raises(Stop):
                warehouse_refresh(*job, changes=CHANGES[:edition])
        warehouse_refresh(*job, changes=CHANGES[:edition])
        assert_published(
            job, build_expected_results(toy, edition, tmp_path / str(edition)), ids
        )

    snapshots = [Warehouse(*job).stored(name).edition() for name in TABLES]
    assert_same_rows(warehouse_refresh(*job), toy.query(EDITION_REPORTS_SQL))
    with unreadable(list_stored_files(job, "fact_incident")):
        count_restatements(*job)
    restatements_df = count_restatements(*job)
    assert_same_rows(restatements_df, toy.query(COUNT_RESTATEMENTS_SQL))
    assert {
        (row.edition, row.count_after == 0) for row in restatements_df.collect()
    } >= {
        (2, False),
        (3, True),
    }
    assert [Warehouse(*job).stored(name).edition() for name in TABLES] == snapshots


def test_late_arriving_weather_backfills_incidents_after_full_rebuild(spark, tmp_path):
    def make_change(edition):
        bounds = (
            datetime(year, 1, 1, tzinfo=UTC)
            for year in (2015 + edition, 2016 + edition)
        )
        return Change(edition, Delivery(edition, *bounds))

    def load_delivery(edition, table, row):
        arrival = {"received_at": make_change(edition).delivery.start}
        write_file(tmp_path, table, [row | arrival], f"delivery{edition}")
        report = warehouse_refresh(*job, changes=[make_change(edition)])
        return collect_rows(
            report.filter(f"edition = {edition}"), "crime_type", "crime_count"
        )

    incidents = [incident(), incident(crime_month="2014-03")]
    data_dir = write_small_country(tmp_path, incidents, [make_reading("a", -0.5, 51.5)])
    job = (spark, data_dir, str(tmp_path / "late_weather"))
    warehouse_rebuild(*job)
    with pytest.raises(ValueError, match="must start where"):
        warehouse_refresh(*job)

    arson = incident(crime_type="Arson")
    assert load_delivery(1, "street_crimes", arson) == [("arson", 1), ("burglary", 1)]
    files_before = set(Warehouse(*job).read("fact_incident").inputFiles())
    march_reading = make_reading("a", -0.5, 51.5, mm=3)
    assert load_delivery(2, "station_readings", march_reading) == [
        ("arson", 1),
        ("burglary", 2),
    ]
    assert files_before < set(Warehouse(*job).read("fact_incident").inputFiles())
    dim_crime_type(*job)
    assert load_delivery(3, "street_crimes", incident()) == [
        ("arson", 1),
        ("burglary", 3),
    ]


def write_two_area_inputs(data_dir, **tables):
    """Write February 2013-2015 incidents and readings for areas 1 and 3, one station per area."""
    years = (2013, 2014, 2015)
    station_longitudes = {"a": -0.4, "b": 1.4}
    incidents = [
        incident(str(longitude + offset), crime_month=f"{year}-02")
        for year in years
        for longitude in station_longitudes.values()
        for offset in (0, 0.25)
    ]
    readings = [
        make_reading(name, lon, 51.5, year)
        for name, lon in station_longitudes.items()
        for year in years
    ]
    return write_small_country(data_dir, incidents, readings, **tables)


def list_stored_files(job, name):
    return set(Warehouse(*job).stored(name).read().inputFiles())


def months(*years):
    return [{"cal_year": year, "cal_month": 2} for year in years]


def test_refresh_after_sheet_edits_matches_full_rebuild(spark, tmp_path):
    data_dir = write_two_area_inputs(tmp_path, calendar_months=months(2013, 2014))
    job = (spark, data_dir, str(tmp_path / "edited"))
    ids = {}
    warehouse_refresh(*job, changes=CHANGES[:1])
    assert_published(job, ExpectedResults(data_dir), ids)

    # Backfill one month of incidents and load a new one. The refresh must not read other years'
    # files or earlier readings, or repeat the station search.
    arrival = {"received_at": CHANGES[1].delivery.start}
    write_file(data_dir, "calendar_months", months(2013, 2014, 2015, 2016))
    write_file(
        data_dir, "street_crimes", [incident(crime_month="2016-02", **arrival)], "new"
    )
    write_file(
        data_dir,
        "station_readings",
        [make_reading("a", -0.4, 51.5, 2016, **arrival)],
        "new",
    )
    incident_files = list_stored_files(job, "clean_incidents") | list_stored_files(
        job, "fact_incident"
    )
    old_files = list_stored_files(job, "clean_weather") | {
        file for file in incident_files if "year=2013" in file
    }
    with unreadable(old_files), stop_before(weather, "choose_sites"):
        warehouse_refresh(*job, changes=CHANGES[:2])
    assert_published(job, ExpectedResults(data_dir), ids)
    assert spark.table("edited_core.fact_incident").count() == 13

    # Population and flood edits propagate to the marts with no pending change or incident scan.
    population_rows = [{"area_name": f"Area {n}", "persons": 7 * n} for n in (1, 3)]
    write_file(data_dir, "area_population", population_rows)
    write_file(data_dir, "floods", [{"flood_id": 1, "place": "Area 1", "date_key": 38}])
    with unreadable(
        list_stored_files(job, "clean_incidents")
        | list_stored_files(job, "fact_incident")
    ):
        warehouse_refresh(*job, changes=CHANGES[:2])
    assert_published(job, ExpectedResults(data_dir), ids)

    write_file(
        data_dir, "station_feeds", [feed("a", in_use=False), feed("b", fixed_label="B")]
    )
    warehouse_refresh(*job, changes=[])
    assert_published(job, ExpectedResults(data_dir), ids)
    assert spark.table("edited_core.fact_incident").count() == 12


def test_boundary_revision_reprocesses_only_affected_area(spark, tmp_path, monkeypatch):
    halved_shape = [[box(1, 51, 1.5, 52)]]
    rekeyed_rows = []
    original_key_facts = amendment.key_facts

    def spy_key_facts(incidents, *args):
        rekeyed_rows.extend(collect_rows(incidents, "longitude"))
        return original_key_facts(incidents, *args)

    revision = {"line_no": 1, "feature_text": feature(3, halved_shape, "Area 3")}
    data_dir = write_two_area_inputs(tmp_path, boundary_revisions=[revision])
    job = (spark, data_dir, str(tmp_path / "one_area"))
    warehouse_rebuild(*job)
    unaffected_files = {
        file
        for file in list_stored_files(job, "fact_incident")
        if "area_bucket=3" not in file
    }
    monkeypatch.setattr(amendment, "key_facts", spy_key_facts)
    # The 2014 facts must stay readable because the flood map is rebuilt from them.
    with unreadable(file for file in unaffected_files if "year=2014" not in file):
        report = warehouse_refresh(*job, changes=[Change(1, boundary_revisions=True)])
    assert collect_rows(report, "boundary_id", "crime_count") == [(1, 6), (3, 3)]
    assert rekeyed_rows == [(1.4,)] * 3
    assert unaffected_files < list_stored_files(job, "fact_incident")

    # The revision still overrides a corrected boundary table. Treat earlier snapshots as expired.
    shape_1, shape_3 = (
        [[box(west, 51, east, 52)]] for west, east in ((-1, -0.3), (1, 2))
    )
    write_file(
        data_dir,
        "la_boundaries",
        [make_boundary(1, "Area 1", shape_1), make_boundary(3, "x", shape_3)],
    )
    monkeypatch.setattr(amendment, "is_retained", lambda *_: False)
    report = warehouse_refresh(*job, changes=[Change(2)]).filter("edition = 2")
    assert collect_rows(report, "boundary_id", "crime_count") == [(1, 3), (3, 3)]


def test_refresh_applies_rule_changes_unless_they_affect_clean_incidents(
    spark, tmp_path
):
    job = (spark, write_two_area_inputs(tmp_path), str(tmp_path / "ruled"))
    warehouse_refresh(*job, changes=CHANGES[:1])

    def refresh(**rules):
        (tmp_path / "rules.json").write_text(json.dumps(rules))
        warehouse_refresh(*job, changes=CHANGES[:1])

    fact_snapshot = Warehouse(*job).stored("fact_incident").edition()
    refresh(first_trend_year=2015, flood_month=[2014, 3])
    assert Warehouse(*job).stored("fact_incident").edition() == fact_snapshot
    assert (
        collect_rows(spark.table("ruled_mart.monthly_series"), "year") == [(2015,)] * 2
    )
    assert Warehouse(*job).is_current("gradients_with_density")
    assert spark.table("ruled_mart.flood_month_incidents").count() == 0

    refresh(
        severities={"Burglary": 1},
        first_weather_year=2014,
        excluded_boundary_ids=[3, 400],
    )
    assert collect_rows(spark.table("ruled_core.dim_crime_type"), "severity") == [(1,)]
    series = collect_rows(
        spark.table("ruled_mart.monthly_series"), "boundary_id", "year"
    )
    assert series == [(1, 2014), (1, 2015)]
    with pytest.raises(ValueError, match="rebuild"):
        refresh(crime_type_aliases={})
