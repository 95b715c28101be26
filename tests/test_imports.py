"""Tests for the file importers. All malformed lines and features are synthetic."""

import csv
import json
import random

import pytest
from py4j.protocol import Py4JJavaError

from isobeat.plans import imports
from isobeat.plans.rebuild import warehouse_rebuild
from isobeat.sources.boundary_features import parse_features
from isobeat.sources.incident_files import (
    find_malformed_incident_lines,
    parse_incident_lines,
)
from isobeat.sources.lines import read_numbered_lines
from isobeat.sources.schemas import INCIDENT_FIELDS, RAW_SCHEMAS, READING_FIELDS
from isobeat.warehouse.model import Warehouse
from tests.support import (
    ExpectedResults,
    assert_same_rows,
    collect_rows,
    setting,
    create_df,
)
from tests.toy_country import feature, make_toy_tables, write_tables

LINE_SCHEMA = "file_name string, line_no long, line_text string"


def write_sheet(path, columns, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def test_random_fields_round_trip_through_csv(spark):
    rng = random.Random(1)

    def make_field():
        return "".join(
            rng.choices('a,""\\ \t#\'é\r\x00\U0001f327', k=rng.randint(0, 5))
        )

    def encode_field(text):
        if '"' in text or "," in text or rng.random() < 0.3:
            return '"' + text.replace('"', '""') + '"'
        return text

    records = [[make_field() for _ in range(10)] for _ in range(2000)] + [
        ['a, "b" ' * 20_000] * 10
    ]
    numbered = list(enumerate(records, start=2))
    lines = [
        ("f", line_no, ",".join(map(encode_field, fields)))
        for line_no, fields in numbered
    ]
    expected = [
        ("f", line_no, *(text or None for text in fields))
        for line_no, fields in numbered
    ]
    assert (
        collect_rows(parse_incident_lines(create_df(spark, lines, LINE_SCHEMA)))
        == expected
    )


def test_malformed_lines_are_rejected_and_headers_skipped(spark):
    commas = "," * 9
    malformed = [
        None,
        "",
        "," * 8,
        "," * 10,
        f'{commas}"cut',
        f'a"b{commas}',
        f'"a"b{commas}',
        f' "a"{commas}',
    ]
    texts = [f"any first line{commas}", *malformed, f"Crime ID,Month{commas}", commas]
    lines_df = create_df(
        spark, [("f", *line) for line in enumerate(texts, start=1)], LINE_SCHEMA
    )
    assert [
        row[2] for row in collect_rows(find_malformed_incident_lines(lines_df))
    ] == malformed
    assert collect_rows(parse_incident_lines(lines_df), "line_no") == [(len(texts),)]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name, count in [("a.csv", 3000), ("b.csv", 2)]:
        (tmp_path / name).write_text("".join(f"{n}\r\n" for n in range(1, count + 1)))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert (
        lines_df.filter("line_no = int(line_text)").count() == lines_df.count() == 3002
    )


def test_reimport_adds_only_new_lines(spark, tmp_path):
    file = tmp_path / "street.csv"
    output_dir = str(tmp_path / "out")
    valid_line = "r1" + "," * 9
    for text in (
        f"header\n{valid_line}\nshort\n",
        f"header\n{valid_line}\nshort\n{valid_line}\n",
    ):
        file.write_text(text)
        imported_df = imports.import_incident_files(
            spark, str(tmp_path), output_dir, files=str(file)
        )
    assert collect_rows(imported_df, "line_no", "status") == [
        (2, "ok"),
        (3, "rejected"),
        (4, "ok"),
    ]
    quarantine = Warehouse(spark, str(tmp_path), output_dir).table(
        "quarantine", "crime_file_lines"
    )
    assert collect_rows(quarantine.read(), "line_no", "line_text") == [(3, "short")]


def test_features_are_validated(spark):
    ring = [[0, 0], [1, 0.5], [1, 1], [0, 0]]

    def to_geojson(coordinates, geometry_type="Polygon", objectid=1):
        geometry = {"coordinates": coordinates, "type": geometry_type}
        return json.dumps(
            {"geometry": geometry, "id": [], "properties": {"objectid": objectid}}
        )

    valid = to_geojson([ring])
    template = '{"properties": {"objectid": 1}%s}'
    texts_by_status = {
        "ok": [valid, f" {valid} ", to_geojson([[ring, ring], [ring]], "MultiPolygon")],
        "withdrawn": [template % "", template % ', "geometry": null'],
        "rejected": [
            *(None, "", "null", "7", f"[{valid}]", valid.replace('"', "'")),
            *(
                valid[:-1],
                f"{valid} x",
                f"{valid}}}",
                valid + valid,
                f'{valid},"more":1',
            ),
            *(
                template % "" + suffix
                for suffix in ('],"x":[', '],"complete":true}', ',"x":1')
            ),
            *(
                to_geojson([ring], objectid=value)
                for value in (None, "1", 1.5, 2**64, True)
            ),
            *(template % f', "geometry": {value}' for value in ("5", "{}", "[]", '""')),
            *map(
                to_geojson,
                (None, [], [[]], [ring[1:]], [ring[:3] + [[2, 2]]], [ring, []]),
            ),
            *(
                to_geojson([[[0, 0], vertex, [1, 1], [0, 0]]])
                for vertex in ([1], None, [1, None], ["1", "2"])
            ),
            to_geojson([0, 0], "Point"),
            to_geojson([ring], "MultiPolygon"),
            to_geojson([[ring]]),
            to_geojson([[ring], []], "MultiPolygon"),
        ],
    }
    cases = [
        (text, status) for status, texts in texts_by_status.items() for text in texts
    ]
    numbered = enumerate(text for text, _ in cases)
    lines_df = create_df(spark, numbered, "line_no long, feature_text string")
    actual = collect_rows(parse_features(lines_df), "line_no", "status")
    assert [(cases[line_no][0], status) for line_no, status in actual] == cases


def test_sheet_with_mismatched_header_is_rejected(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    csv_path = tmp_path / "calendar_months.csv"
    row = {"cal_year": 2014, "cal_month": 2}
    write_sheet(csv_path, ["cal_year", "cal_month"], [row, row, {}])
    imports.import_lookup_files(
        spark, data_dir, output_dir, folder=data_dir, sheets=[csv_path.stem]
    )
    write_sheet(csv_path, ["cal_month", "cal_year"], [row])
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        imports.import_lookup_files(
            spark, data_dir, output_dir, folder=data_dir, sheets=[csv_path.stem]
        )
    stored_df = Warehouse(spark, data_dir, output_dir).raw(csv_path.stem)
    assert collect_rows(stored_df) == [(None, None), (2014, 2), (2014, 2)]


def test_warehouse_builds_from_source_files_only(spark, tmp_path):
    tables = make_toy_tables()
    source_dir = tmp_path / "files"
    sheets = [*imports.LOOKUP_SHEETS, "station_feeds", "floods"]
    for name in sheets:
        write_sheet(source_dir / f"{name}.csv", RAW_SCHEMAS[name].names, tables[name])
    for feed in tables["station_feeds"]:
        feed_readings = [
            row for row in tables["station_readings"] if row["feed"] == feed["feed"]
        ]
        path = (
            source_dir / feed["sun_column"] / f"station={feed['feed']}" / "readings.csv"
        )
        write_sheet(path, [*READING_FIELDS, feed["sun_column"]], feed_readings)
    write_sheet(source_dir / "street.csv", INCIDENT_FIELDS, tables["street_crimes"])
    areas = tables["la_boundaries"]
    features = (
        feature(area["objectid"], area["spatial_obj"], area["lad17nm"])
        for area in areas
    )
    (source_dir / "areas.geojsonl").write_text("\n".join(features))

    job_args = (spark, str(tmp_path / "no raw tables"), str(tmp_path / "from_files"))
    imports.import_lookup_files(*job_args, folder=str(source_dir), sheets=sheets)
    imports.import_station_files(*job_args, folder=str(source_dir))
    imports.import_incident_files(*job_args, files=str(source_dir / "street.csv"))
    imports.import_boundary_features(*job_args, file=str(source_dir / "areas.geojsonl"))
    warehouse_rebuild(*job_args)
    published_df = spark.table("from_files_mart.monthly_exploration")
    # The CSV files do not distinguish empty strings from nulls.
    normalized = [
        {key: text or None for key, text in row.items()}
        for row in tables["street_crimes"]
    ]
    expected = ExpectedResults(
        write_tables(tmp_path / "tables", tables | {"street_crimes": normalized})
    )
    assert_same_rows(published_df, expected.table("monthly_exploration"))
