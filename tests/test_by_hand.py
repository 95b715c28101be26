"""Check job results and side outputs on small inputs against values computed by hand, not SQL."""

import csv
from pathlib import Path

import pyarrow as pa
import pytest

from isobeat.jobs import all_jobs
from isobeat.plans.rebuild import warehouse_rebuild
from isobeat.warehouse.model import Warehouse
from tests.support import assert_same_rows, collect_rows, submit_jobs_concurrently
from tests.toy_country import feature, incident, make_reading, write_small_country
from tests.worked_examples import APRIL, FIVE_MONTH_RESULTS, TWO_YEAR_RESULTS

WORKED_EXAMPLES = FIVE_MONTH_RESULTS | TWO_YEAR_RESULTS


def make_population_rows(*area_names):
    return [{"area_name": name, "persons": 100_000} for name in area_names]


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    """Build a warehouse from five months of data and return the job arguments.

    Area 1 has 2, 4, 6 and 20 burglaries from January 2014, as its temperature rises from 1 to 4
    degrees. Its sunshine is 1, 2 and 3 hours, then missing. May has one more burglary and no
    weather data. Area 3 has weather data only in February, and one theft on its border with
    area 2, whose name is misspelled in the population sheet.
    """
    months = {1: (2, "1"), 2: (4, "2"), 3: (6, "3"), 4: (20, "---")}
    dates = [
        f"2014-{month}" for month, (count, _) in months.items() for _ in range(count)
    ]
    incidents = [incident(crime_month=date) for date in [*dates, "2014-05"]]
    incidents[0] |= {"crime_ref": "r", "last_outcome_category": "Open"}
    incidents[1] |= {
        "crime_ref": " r",
        "last_outcome_category": "Closed",
        "received_at": APRIL,
    }
    incidents.append(incident("1", "51.5", crime_type="Bicycle theft", lsoa_code="l1"))
    readings = [
        make_reading("a", -0.5, 51.5, mm=m, tmax=str(m), tmin=str(m), sun=sun)
        for m, (_, sun) in months.items()
    ]
    readings.append(make_reading("b", 1.5, 51.5, tmax="1", af="32", rain="-1"))
    readings.append(make_reading("b", None, 0, mm=13))
    flood = {"flood_id": 1, "flood_year": 2014, "flood_month": 2, "date_key": 38}
    lines = [
        {"line_no": 1, "feature_text": feature(3, None)},
        {"line_no": 2, "feature_text": "{"},
    ]
    base_dir = tmp_path_factory.mktemp("by_hand")
    data_dir = write_small_country(
        base_dir,
        incidents,
        readings,
        floods=[flood | {"longitude": -0.9, "latitude": 51.12}],
        boundary_revisions=lines,
        lsoa_bridge=[{"lsoacode": "L1", "la_name": "area 3"}],
        area_population=make_population_rows("Area 1", "Aera 2", "Area 3", "Area 327"),
    )
    warehouse_rebuild(spark, data_dir, str(base_dir / "by_hand"))
    return spark, data_dir, str(base_dir / "by_hand")


@pytest.fixture(scope="module")
def two_years(tmp_path_factory):
    """Write two years of raw data and return the data directory.

    Area 1 warms from 1 to 12 degrees in 2013 and cools again in 2014, with two burglaries per
    degree. A second force reports three of them, one of which falls within its own jurisdiction.
    """
    temps = {(2013, m): m for m in range(1, 13)} | {
        (2014, m): 13 - m for m in range(1, 13)
    }
    incidents, readings = [], []
    for (year, month), temp in temps.items():
        incidents += [incident(crime_month=f"{year}-{month}") for _ in range(2 * temp)]
        readings.append(
            make_reading("a", -0.5, 51.5, year, month, tmax=str(temp), tmin=str(temp))
        )
    for row in incidents[:3]:
        row["reported_by"] = "South Force"
    incidents[0]["falls_within"] = "SOUTH FORCE"
    base_dir = tmp_path_factory.mktemp("two_years")
    population = make_population_rows("Area 1", "Area 2", "Area 3")
    return write_small_country(
        base_dir, incidents, readings, area_population=population
    )


@pytest.fixture(scope="module")
def results(request, job, two_years):
    def run_job(name):
        if name in TWO_YEAR_RESULTS:
            return run(name, (job[0], two_years)).toArrow()
        # Jobs that write the star schema run in an isolated warehouse.
        writes_star_schema = all_jobs()[name].__module__.startswith("isobeat.plans")
        return run(name, job[:2] if writes_star_schema else job).toArrow()

    yield from submit_jobs_concurrently(request, run_job)


def run(name, job):
    return all_jobs()[name](*job)


def stored(job, layer, name):
    return Warehouse(*job).table(layer, name).read()


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_result_matches_worked_example(name, results):
    actual = results[name].result()
    expected = [
        dict(zip(actual.column_names, row, strict=True))
        for row in WORKED_EXAMPLES[name]
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_weather_gaps(job):
    # The calendar runs from December 2010 to February 2018, with June 2012 missing.
    area_1_gaps = [(1, 0, 17, 18, 0), (1, 19, 36, 18, 0), (1, 41, 86, 46, 1)]
    area_3_gaps = [(3, 0, 17, 18, 0), (3, 19, 37, 19, 0), (3, 39, 86, 48, 0)]
    assert collect_rows(run("weather_coverage_gaps", job)) == area_1_gaps + area_3_gaps


def test_border_incident_overcount_is_split_between_areas(job):
    assert collect_rows(run("double_counted_incidents", job)) == [
        (2, 1, 1, 0.5),
        (3, 1, 1, 0.5),
    ]


def test_missing_reading_biases_slope(job):
    audit_df = run("gradient_bias_audit", job).filter("crime_type = 'Burglary'")
    (sun_row,) = collect_rows(
        audit_df.filter("measure = 'hours_of_sun'").drop("crime_type", "measure")
    )
    assert sun_row == pytest.approx((1, 1, 1, 12, 2))
    pairwise_df = run("weather_gradients_pairwise", job).filter(
        "boundary_id = 1 AND slope IS NOT NULL"
    )
    expected = {"hours_of_sun": 2, "average_temp": 5.6}
    assert dict(collect_rows(pairwise_df, "measure", "slope")) == pytest.approx(
        expected
    )


def test_implausible_readings(job):
    expected = [("a", 4, 0, 0, 0, 0, 0, 0), ("b", 2, 1, 1, 0, 1, 1, 1)]
    assert collect_rows(run("implausible_readings", job)) == expected


def test_rates_per_temperature_band(job):
    burglaries = [
        (0, "Burglary", 2, 2, 1),
        (2, "Burglary", 2, 10, 5),
        (4, "Burglary", 1, 20, 20),
    ]
    theft = "Other theft"
    thefts = [(0, theft, 2, 1, 0.5), (2, theft, 2, 0, 0), (4, theft, 1, 0, 0)]
    rates_df = run("temperature_band_rates", job).drop("person_months")
    assert collect_rows(rates_df) == sorted(burglaries + thefts)


def test_flood_distances_and_impact_rings(job):
    distances = [row.distance_m for row in run("incidents_near_floods", job).collect()]
    assert distances == pytest.approx(
        [2223.9] * 4, abs=0.01
    )  # 0.02 degrees of latitude
    expected_rings = [
        (1, 1000, 0, 0, 0, 0),
        (1, 5000, 2, 4, 6, 0),
        (1, 10000, 0, 0, 0, 0),
    ]
    assert collect_rows(run("flood_impact_rings", job)) == expected_rings


def test_falls_back_to_nearest_active_station(job):
    weather_df = run("nearest_active_weather", job).filter("boundary_id = 3")
    actual = collect_rows(
        weather_df.selectExpr("date_id", "round(distance_m / 1000)", "average_temp")
    )
    assert actual == [(37, 104, 1), (38, 0, 1.5), (39, 104, 3), (40, 104, 4)]


def test_redelivered_record_updates_outcome(job):
    latest_df = run("merge_latest_outcomes", job)
    assert collect_rows(latest_df, "crime_ref", "outcome", "row_count") == [
        ("r", "Closed", 2)
    ]
    changes_df = run("stream_outcome_changes", job).drop("changed_at")
    assert collect_rows(changes_df) == [("r", 1, "open", "closed")]
    assert run("stream_new_incidents", job).count() == 33


def test_map_layer_csv_export_is_idempotent(job):
    run("export_map_layers", job)
    run("export_map_layers", job)

    def read_layer(name):
        files = Path(job[2], "export", f"{name}_layer").rglob("*.csv")
        readers = (csv.DictReader(file.read_text().splitlines()) for file in files)
        return sorted(tuple(row.values()) for reader in readers for row in reader)

    points = [
        ("1", "POINT(-0.900000 51.100000)", "32"),
        ("3", "POINT(1.000000 51.500000)", "1"),
    ]
    assert read_layer("point") == points
    assert [(area, count) for area, _, count in read_layer("area")] == [
        ("1", "32"),
        ("3", "1"),
    ]


def test_duplicate_keys_are_stored(job):
    run("audit_primary_keys", job)
    expected = [("calendar_months", ["2014", "2"], 2), ("street_crimes", ["r"], 2)]
    assert collect_rows(stored(job, "audit", "repeated_keys")) == expected


def test_location_sketches_are_stored(job):
    run("approx_distinct_locations", job)
    sketches_df = stored(job, "mart", "location_sketches")
    counts_df = sketches_df.selectExpr(
        "reported_by", "incident_count", "hll_sketch_estimate(sketch)"
    )
    assert collect_rows(counts_df) == [("north force", 34, 2)]


def test_invalid_feature_is_quarantined_and_withdrawn_area_is_deleted(job):
    run("import_boundary_features", job)
    assert collect_rows(stored(job, "quarantine", "boundary_revisions")) == [(2, "{")]
    changed_df = run("apply_boundary_revisions", job).filter("action != 'kept'")
    assert collect_rows(changed_df) == [(3, "deleted", "Area 3", 1, 0, 0, 1)]
