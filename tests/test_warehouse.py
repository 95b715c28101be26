"""Tests for the warehouse stages: hand-calculated results, crash recovery and physical plans."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from isobeat import cli
from isobeat.operators import joins
from isobeat.operators.keys import KeyViolation
from isobeat.plans.cleanse_stage import clean_incidents, cleanse_stage, flood_events
from isobeat.plans.dimension_stage import dim_boundary, dimension_stage
from isobeat.plans.fact_stage import fact_incident
from isobeat.plans.mart_stage import monthly_exploration, publish_marts
from isobeat.plans.rebuild import warehouse_rebuild
from isobeat.quality.reconciliation import fact_loss_reasons
from isobeat.reports.floods import incidents_near_floods
from isobeat.sources.raw import InputError
from isobeat.storage.files import Location
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES
from tests.support import (
    Stop,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    setting,
    stop_before,
)
from tests.toy_country import (
    incident,
    make_reading,
    write_small_country,
    write_file,
    write_tables,
)


def test_series_and_gradients_match_hand_calculated_values(spark, tmp_path):
    months = [
        (2011, 1, 2, "2"),
        (2011, 2, 4, "4"),
        (2012, 1, 12, "6"),
        (2010, 12, 50, "9"),
    ]
    incidents = [
        incident(crime_month=f"{y}-{m}") for y, m, n, _ in months for _ in range(n)
    ]
    incidents.append(incident(crime_month="2011-01", crime_type="OTHER CRIME"))
    readings = [
        make_reading("a", -0.5, 51.5, y, m, tmax=t, tmin=t, af="0")
        for y, m, _, t in months
    ]
    warehouse = Warehouse(spark, write_small_country(tmp_path, incidents, readings))

    series = collect_rows(
        warehouse.read("monthly_series"), "crime_count", "normalized_crime_per_month"
    )
    assert series == [(2, 1.5), (4, 3.0), (12, 18.0)]
    (fit,) = warehouse.read("gradients_with_density").collect()
    assert (fit.slope_frost, fit.slope_sun, fit.average_crime_per_month) == (
        None,
        None,
        6,
    )
    assert (fit.slope_temp, fit.pop_density) == pytest.approx((4.125, 12.943812))


def test_reports_loss_reason_for_each_dropped_incident(spark, tmp_path):
    incidents_by_reason = {
        "no_month": incident(crime_month="2012-06"),
        "no_force": incident(reported_by=None, falls_within=None),
        "no_type": incident(crime_type=None),
        "no_point": incident(latitude="95"),
        "no_shape": incident(latitude="50"),
        "excluded_area": incident("2.5"),
        "no_population": incident("0.5"),
        "no_weather": incident("1.5"),
        "kept": incident("0", reported_by=" ", crime_type=""),
    }
    # Area 3's station has no February reading, and area 1's station is not used as a fallback.
    readings = [make_reading("a", -0.5, 51.5), make_reading("b", 1.5, 51.5, mm=3)]
    job = (
        spark,
        write_small_country(tmp_path, [*incidents_by_reason.values()], readings),
        str(tmp_path / "out"),
    )

    counts = collect_rows(
        fact_loss_reasons(*job), "fate", "incident_count", "fact_rows"
    )
    assert counts == sorted(
        (reason, 1, int(reason == "kept")) for reason in incidents_by_reason
    )
    dropped_df = Warehouse(*job).table("audit", "lost_incidents").read()
    assert (
        collect_rows(dropped_df, "crime_id", "fate")
        == list(enumerate(incidents_by_reason, start=1))[:-1]
    )


def test_rebuild_can_be_rerun_after_crash(spark, toy_dir, toy, tmp_path, caplog):
    job = (spark, toy_dir, str(tmp_path / "restarted"))
    with stop_before(
        Location, "create_text", lambda file, _: "fact_incident" in file.qualified()
    ):
        with pytest.raises(Stop):
            warehouse_rebuild(*job)
    assert not Warehouse(*job).stored("fact_incident").exists()

    assert_same_rows(warehouse_rebuild(*job), toy.table("warehouse_rebuild"))
    assert_same_rows(monthly_exploration(*job), toy.table("monthly_exploration"))
    orphan_keys_df = Warehouse(*job).table("audit", "orphan_keys").read()
    assert collect_rows(orphan_keys_df, "child_table", "key_value") == [
        ("flood_events", 113)
    ]
    assert "key violation" in caplog.text


def test_stale_tables_are_not_used(spark, tmp_path):
    data_dir = write_small_country(
        tmp_path, [incident()], [make_reading("a", -0.5, 51.5)]
    )
    job = (spark, data_dir, str(tmp_path / "outdated"))
    publish_marts(*job)
    write_file(data_dir, "street_crimes", [incident(crime_type="Arson")], "later")
    clean_incidents(*job)

    warehouse = Warehouse(*job)
    expected = [("Arson",), ("Burglary",)]
    assert warehouse.is_current("dim_weather") and not warehouse.is_current(
        "fact_incident"
    )
    assert collect_rows(warehouse.read("weather_gradients"), "crime_type") == expected
    publish_marts(*job)
    assert (
        collect_rows(spark.table("outdated_mart.monthly_exploration"), "crime_type")
        == expected
    )


def test_facts_and_dimensions_stay_consistent_when_raw_rows_arrive(spark, tmp_path):
    data_dir = write_small_country(
        tmp_path, [incident()], [make_reading("a", -0.5, 51.5)]
    )
    job = (spark, data_dir, str(tmp_path / "in_step"))
    columns = ("reported_by", "crime_type")
    fact_incident(*job)
    arson = incident(reported_by="New", crime_type="Arson")
    write_file(data_dir, "street_crimes", [arson], "later")
    assert collect_rows(fact_incident(*job), *columns) == [("North Force", "Burglary")]
    cleanse_stage(*job)
    assert collect_rows(fact_incident(*job), *columns) == [
        ("New", "Arson"),
        ("North Force", "Burglary"),
    ]

    warehouse = Warehouse(*job)
    null_key_df = warehouse.read("fact_incident").withColumn(
        "crime_type_id", lit(None).cast("int")
    )
    with pytest.raises(KeyViolation, match="values of crime_type_id point"):
        warehouse.enforce_keys("fact_incident", null_key_df)


def test_each_stage_updates_catalog_entries_only_for_its_own_warehouse(spark, tmp_path):
    data_dir = write_small_country(
        tmp_path, [incident()], [make_reading("a", -0.5, 51.5)]
    )
    job = (spark, data_dir, str(tmp_path / "it's followed"))
    warehouse_rebuild(*job)
    write_file(data_dir, "street_crimes", [incident(crime_type="Arson")], "later")
    clean_incidents(spark, data_dir, str(tmp_path / "namesake" / "it's followed"))

    stages = {"clean_incidents": cleanse_stage, "dim_crime_type": dimension_stage}
    for name, stage in (stages | {"fact_incident": fact_incident}).items():
        assert spark.table(f"it_s_followed_core.{name}").count() == 1
        stage(*job)
        assert spark.table(f"it_s_followed_core.{name}").count() == 2
    assert spark.table("it_s_followed_mart.monthly_exploration").count() == 2


def test_fact_stage_scans_raw_incidents_twice(spark, toy_dir, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with setting(spark, "spark.sql.maxMetadataStringLength", "999"):
        fact_incident(spark, toy_dir)
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("street_crimes.parquet" in scan for scan in scans) == 2
    assert sum("core/clean_incidents/" in scan for scan in scans) == 2


@pytest.mark.parametrize("name", [name for name in TABLES if name != "fact_incident"])
def test_rebuild_publishes_each_table_to_catalog(name, built, sample):
    warehouse = Warehouse(*built)
    expected = sample.table(name)
    published_df = warehouse.spark.table(warehouse.catalog_name(name))
    assert_same_rows(published_df.select(expected.column_names), expected)


def test_area_level_marts_are_published_with_geometry(built):
    warehouse = Warehouse(*built)
    for name in ("monthly_series", "weather_gradients", "gradients_with_density"):
        map_df = warehouse.spark.table(f"{warehouse.catalog_name(name)}_map")
        assert (
            map_df.filter("size(shape) > 0").count() == warehouse.read(name).count() > 0
        )


def test_single_month_fact_query_prunes_to_one_partition(built):
    plan = get_physical_plan(TABLES["flood_month_incidents"].derive(Warehouse(*built)))
    assert re.search(
        r"PartitionFilters: \[isnotnull\(year#\d+\), \(year#\d+ = 2014\)", plan
    )


def test_flood_month_filter_is_pushed_to_scan_and_below_spatial_join(built):
    with setting(built[0], "spark.sql.maxMetadataStringLength", "999"):
        stored_plan, derived_plan = (
            get_physical_plan(incidents_near_floods(*job)) for job in (built, built[:2])
        )
    assert re.search(
        r"PartitionFilters: \[year#\d+ IN .*PushedFilters: \[In\(date_id", stored_plan
    )
    grid_join_subplan = derived_plan.split("[_cell_x", 1)[1]
    assert re.search(r"Filter .*crime_month.* IN", grid_join_subplan)


def test_large_fact_build_avoids_shuffles_and_python_udfs(built, monkeypatch):
    warehouse = Warehouse(*built)
    incident_bytes = joins.estimate_size_bytes(warehouse.read("clean_incidents"))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", incident_bytes - 1)
    warehouse.grid = warehouse.grid.materialized()
    plan = get_physical_plan(TABLES["fact_incident"].derive(warehouse))
    assert not re.search(r"(?<!Broadcast)Exchange|Python|Arrow", plan)


def test_coordinates_are_parsed_once_and_remarks_column_is_pruned(spark, sample_dir):
    plan = get_physical_plan(Warehouse(spark, sample_dir).placed_counts())
    assert len(re.findall(r"END AS longitude#", plan)) == 1
    assert not re.search(r"Filter .*RLIKE\(longitude|remarks", plan)


def test_input_validation_reports_all_errors_before_writing(spark, tmp_path):
    spark.sql("SELECT 'one' AS flood_id").write.parquet(
        str(tmp_path / "floods.parquet")
    )
    with pytest.raises(InputError) as exc_info:
        cleanse_stage(spark, str(tmp_path), str(tmp_path / "out"))
    assert "floods.flood_id should be bigint but is string" in str(exc_info.value)
    assert "floods.place should be string but is missing" in str(exc_info.value)
    assert "street_crimes cannot be read" in str(exc_info.value)
    assert not (tmp_path / "out").exists()


def test_duplicate_flood_id_is_rejected(spark, tmp_path):
    with pytest.raises(KeyViolation, match="flood_id"):
        flood_events(spark, write_tables(tmp_path, {"floods": [{"flood_id": 1}] * 2}))


def test_rules_file_in_data_dir_overrides_defaults(spark, tmp_path):
    data_dir = write_small_country(tmp_path, [], [])
    (tmp_path / "rules.json").write_text(json.dumps({"excluded_boundary_ids": [1, 2]}))
    assert collect_rows(dim_boundary(spark, data_dir), "boundary_id") == [(3,), (327,)]


def test_cli_runs_job_with_options(spark, toy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    result_path = str(tmp_path / "result")
    cli.main(
        ["approx_frequent_locations", toy_dir, "--top", "1", "--result", result_path]
    )
    assert collect_rows(
        spark.read.parquet(result_path), "longitude", "count_estimate"
    ) == [(-0.9, 3000)]
    assert "warehouse_rebuild" in cli.build_parser().format_help()


def test_cli_loads_only_completed_deliveries():
    argv = ["incremental_fact_load", "raw", "--deliveries", "2016-01-01,2016-02-01"]
    first, second = cli.build_parser().parse_args(argv).deliveries
    assert (first.start, first.end, second.number) == (None, second.start, 2)
    assert second.end.isoformat() == "2016-02-01T00:00:00+00:00"


def test_cli_parses_changes_option():
    argv = [
        "warehouse_refresh",
        "raw",
        "--changes",
        "4=2018-01-01/+files",
        "5=boundaries",
    ]
    fourth, fifth = cli.build_parser().parse_args(argv).changes
    assert (fourth.delivery.start.year, fourth.delivery.end) == (2018, None)
    assert fourth.incident_files and fifth.boundary_revisions and not fifth.delivery
