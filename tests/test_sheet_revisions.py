"""Sheet revisions must match a full rebuild and log exactly which rows each one changed."""

import pytest

from isobeat.incremental.sheets import ROW_KEYS, SHEETS, apply_sheet_revisions
from isobeat.plans.rebuild import warehouse_rebuild
from isobeat.storage.files import Location
from isobeat.warehouse.model import Warehouse
from tests.published import assert_published
from tests.sheet_effects import find_changed_keys, build_expected_sheet_report
from tests.support import ExpectedResults, Stop, collect_rows, stop_before
from tests.toy_country import make_toy_tables, write_file, write_tables


def make_faulty_sheets(tables):
    """Return deliberately incorrect sheets whose corrections insert, delete and update rows."""
    first_flood, *floods, _ = tables["floods"]
    population = [
        row for row in tables["area_population"] if "iamond" not in str(row).lower()
    ]
    inflated_areas = [
        area for area in tables["la_boundaries"] if area["objectid"] in (1, 5)
    ]
    population += [
        {"area_name": area["lad17nm"], "persons": 10**7} for area in inflated_areas
    ]
    calendar = [row for row in tables["calendar_months"] if row["cal_year"] != 2014]
    return {
        "floods": [first_flood | {"place": None}, *floods, {"flood_id": 99}],
        "area_deprivation": tables["area_deprivation"][-2:],
        "area_population": population,
        "calendar_months": [*calendar, {"cal_year": 2012, "cal_month": 6}],
    }


def crash_before_write(path):
    return stop_before(
        Location, "create_text", lambda file, _: path in file.qualified()
    )


def test_sheet_revisions_are_applied_and_logged_exactly_once_across_crashes(
    spark, tmp_path
):
    correct_tables = make_toy_tables()
    tables = correct_tables | make_faulty_sheets(correct_tables)
    data_dir = write_tables(tmp_path / "raw", tables)
    ids = {}
    job = (spark, data_dir, str(tmp_path / "corrected"))
    warehouse_rebuild(*job)
    expected_builds = [ExpectedResults(write_tables(tmp_path / "drafts", tables))]
    for sheet in SHEETS:
        write_file(data_dir, sheet, correct_tables[sheet])
        tables[sheet] = correct_tables[sheet]
        expected_builds.append(ExpectedResults(write_tables(tmp_path / sheet, tables)))
    assert sorted(Warehouse(*job).changed_sheets()) == sorted(SHEETS)

    # Crash just before logging each sheet, and for the last one also between fact and count writes.
    for version, expected in enumerate(expected_builds[1:], start=2):
        if expected is expected_builds[-1]:
            with crash_before_write("fact_counts"), pytest.raises(Stop):
                apply_sheet_revisions(*job)
        with crash_before_write(
            f"sheet_revisions/_editions/{version:08d}"
        ), pytest.raises(Stop):
            apply_sheet_revisions(*job)
        assert_published(job, expected, ids)

    steps = list(zip(SHEETS, expected_builds, expected_builds[1:]))
    report = collect_rows(apply_sheet_revisions(*job))
    assert report == sorted(
        row for step in steps for row in build_expected_sheet_report(*step)
    )
    fact_changes = [
        row for row in report if row[1] == "fact_incident" and row[3] and row[4]
    ]
    assert [row[0] for row in fact_changes] == ["area_population", "calendar_months"]

    audit_rows = Warehouse(*job).table("audit", "changed_rows").read().collect()
    actual = [
        (r.sheet, r.table_name, r.change, *(r[k] for k in ROW_KEYS[r[2]]))
        for r in audit_rows
    ]
    assert len(actual) == len(set(actual))
    assert set(actual) == {
        (sheet, name, change_type, *key)
        for sheet, before, after in steps
        for name in ROW_KEYS
        for change_type, keys in find_changed_keys(before, after, name).items()
        for key in keys
    }

    # Reordering the same rows is not a revision, so nothing is written.
    write_file(data_dir, "calendar_months", correct_tables["calendar_months"][::-1])
    with crash_before_write(""):
        assert collect_rows(apply_sheet_revisions(*job)) == report

    write_file(data_dir, "floods", correct_tables["floods"][1:])
    nonzero_changes = [
        row for row in collect_rows(apply_sheet_revisions(*job)) if any(row[3:])
    ]
    assert nonzero_changes == [("floods", "flood_events", 5, 0, 1, 0)]
