"""Synthetic test data for a small country that covers the edge cases. All values are fictional.

53 +---+---+---+---+---+
   | 4 | 5 |327| 6 |392|     1 has a lake with an island; 7 is a diamond overlapping 2 and 3;
52 +---+---+---+---+---+     5 is missing from the population table; 8 has no geometry.
   | 1 | 2 | 3 |
51 +---+---+---+
  -1   0   1   2   3   4
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from isobeat.rules import DEPRIVATION_DOMAIN, DEPRIVATION_MEASUREMENT
from isobeat.sources.schemas import RAW_SCHEMAS


def ring(*vertices):
    return [
        {"lon": float(lon), "lat": float(lat)} for lon, lat in (*vertices, vertices[0])
    ]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def make_boundary(objectid, name, polygons):
    return {
        "objectid": objectid,
        "lad17cd": f" A{objectid}",
        "lad17nm": name,
        "spatial_obj": polygons,
    }


def incident(longitude="-0.9", latitude="51.1", **changes):
    return {
        "crime_month": "2014-02",
        "reported_by": "North Force",
        "falls_within": "North Force",
        "longitude": longitude,
        "latitude": latitude,
        "crime_type": "Burglary",
        "received_at": datetime(2014, 3, 20, tzinfo=UTC),
    } | changes


def make_reading(feed, longitude, latitude, yyyy=2014, mm=2, **changes):
    key_fields = {
        "feed": feed,
        "longitude": longitude,
        "latitude": latitude,
        "yyyy": yyyy,
        "mm": mm,
    }
    defaults = {
        "tmax": "10",
        "tmin": "2",
        "received_at": datetime(2014, 3, 2, tzinfo=UTC),
    }
    return key_fields | defaults | changes


def feed(name, **changes):
    return {"feed": name, "sun_column": "sun", "in_use": True} | changes


def feature(objectid, polygons, name="Revised"):
    geometry = polygons and {
        "type": "MultiPolygon",
        "coordinates": [
            [[[v["lon"], v["lat"]] for v in vertices] for vertices in polygon]
            for polygon in polygons
        ],
    }
    return json.dumps(
        {"properties": {"objectid": objectid, "lad17nm": name}, "geometry": geometry}
    )


def write_file(folder, name, rows, file_name="all"):
    """Write one Parquet file to a raw table's directory."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[name]))
    pq.write_table(table, table_dir / f"{file_name}.parquet")


def write_tables(folder, tables):
    """Write all raw tables and return the folder path. Omitted tables are written empty."""
    for name in RAW_SCHEMAS:
        write_file(folder, name, tables.get(name, []))
    return str(folder)


def write_small_country(folder, incidents, readings, **table_overrides):
    """Write a dataset with the toy calendar and areas 1, 2 (no population), 3 and 327 (excluded) in a row."""
    area_ids = (1, 2, 3, 327)
    tables = {
        "street_crimes": incidents,
        "station_readings": readings,
        "station_feeds": [feed(name) for name in {row["feed"] for row in readings}],
        "la_boundaries": [
            make_boundary(area_id, f"Area {area_id}", [[box(x - 1, 51, x, 52)]])
            for x, area_id in enumerate(area_ids)
        ],
        "area_population": [
            {"area_name": f"Area {area_id}", "persons": 100_000}
            for area_id in (1, 3, 327)
        ],
        "calendar_months": _make_lookups()["calendar_months"],
    }
    return write_tables(folder, tables | table_overrides)


def make_toy_tables():
    rng = random.Random(7)
    return {
        "street_crimes": _make_incidents(rng),
        "crime_file_lines": _make_file_lines(),
        "station_readings": _make_readings(rng),
        "station_feeds": [
            *map(feed, ("west", "twin", "border", "closing", "lost")),
            feed("east", sun_column="f10", fixed_label="East Head"),
            feed("idle", in_use=False),
        ],
        "la_boundaries": _make_boundaries(),
        "boundary_revisions": _make_revisions(),
        "floods": _make_floods(),
        **_make_lookups(),
    }


def _make_boundaries():
    lake = box(-0.75, 51.25, -0.25, 51.75)
    island = box(-0.625, 51.375, -0.375, 51.625)
    return [
        make_boundary(1, "Lakeside", [[box(-1, 51, 0, 52), lake], [island]]),
        make_boundary(2, " vale of glamorgan ", [[box(0, 51, 1, 52)[::-1]]]),
        make_boundary(3, "Île d'Est", [[box(1, 51, 2, 52)]]),
        make_boundary(4, "Empty Moor", [[box(-1, 52, 0, 53)]]),
        make_boundary(5, "Misspelt", [[box(0, 52, 1, 53)]]),
        make_boundary(327, "Abroad", [[box(1, 52, 2, 53)]]),
        make_boundary(6, "Uncounted", [[box(2, 52, 3, 53)]]),
        make_boundary(392, "Farside", [[box(3, 52, 4, 53)]]),
        make_boundary(
            7, "Diamond", [[ring((1, 51), (1.5, 51.5), (1, 52), (0.5, 51.5))]]
        ),
        make_boundary(8, "Nowhere", None),
        make_boundary(9, None, []),
    ]


def _make_incidents(rng):
    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    forces = ["North Force", "NORTH FORCE ", "Évry Force", "évry force", "South Force"]
    crime_types = [
        "Burglary",
        " burglary",
        "Violent crime",
        "Bicycle theft",
        "Other crime",
        "Poaching",
    ]
    outcomes = [None, "", "  ", "Charged", "CHARGED", " Closed ", 'Marked "done"']
    malformed_months = [None, "n/a", "201402", "2013-13", "2014-2"]
    rows = []
    for _ in range(6000):
        year = rng.randint(2010, 2017)
        month = rng.randint(1, 12)
        # A 1/8-degree grid puts many points exactly on polygon edges and vertices.
        lon = rng.randint(-9, 33) / 8
        lat = 51 + rng.randint(-1, 17) / 8
        delay = timedelta(days=rng.choice([31, 31, 45, 400]), hours=rng.choice([0, 23]))
        rows.append(
            incident(
                maybe_edge_case(
                    str(lon),
                    None,
                    "",
                    "NaN",
                    "1d",
                    "361",
                    " -5e-1 ",
                    "-0.0",
                    "0.0000001",
                ),
                maybe_edge_case(str(lat), None, "95", "51.5\t", "+51.5", "0"),
                crime_ref=rng.choice([None, " ", f"r{rng.randint(1, 600)}", " R1"]),
                crime_month=maybe_edge_case(f"{year}-{month:02}", *malformed_months),
                reported_by=maybe_edge_case(rng.choice(forces), None, None, " "),
                falls_within=maybe_edge_case(rng.choice(forces), None),
                lsoa_code=rng.choice([None, "", "L1", " l2 ", "L3", "L4", "L5"]),
                crime_type=maybe_edge_case(
                    rng.choice(crime_types), None, "", "Burglary\t"
                ),
                last_outcome_category=rng.choice(outcomes),
                received_at=datetime(year, month, 1, tzinfo=UTC) + delay,
            )
        )
    # Simulate data skew: a third of all rows are duplicates of a single record.
    return (
        rows
        + rows[:100]
        + [incident(crime_ref="hot", last_outcome_category="Closed")] * 3000
    )


def _make_readings(rng):
    sites = {
        "west": (-0.9, 51.9),
        "twin": (-0.9, 51.9),
        "border": (0.0, 51.5),
        "east": (1.8, 51.2),
        "closing": (4.5, 52.5),
        "idle": (2.5, 52.5),
        "unlisted": (2.5, 52.6),
        "lost": (None, 561.0),
    }

    def make_raw_value(value):
        edge_cases = ["---", "", None, "12.3*", "NaN", " 1e1 ", "1e999", "4.0#$"]
        return rng.choice(edge_cases) if rng.random() < 0.05 else f"{value:.1f}"

    rows = []
    for name, site in sites.items():
        for year in range(2009, 2014 if name == "closing" else 2018):
            for month in [*range(1, 13), rng.choice([None, 13, 6, 7])]:
                seasonality = -math.cos((month or 1) * math.pi / 6)
                row = make_reading(
                    name,
                    *site,
                    year,
                    month,
                    area=rng.choice([None, f"{name} "]),
                    tmax=make_raw_value(12 + 9 * seasonality + rng.gauss(0, 1)),
                    tmin=make_raw_value(2 + 8 * seasonality + rng.gauss(0, 1)),
                    af=(
                        "0"
                        if name == "east"
                        else make_raw_value(max(0, rng.gauss(-8 * seasonality, 2)))
                    ),
                    rain=make_raw_value(rng.uniform(20, 140)),
                    sun=(
                        "---"
                        if name == "closing"
                        else make_raw_value(rng.gauss(120 + 70 * seasonality, 9))
                    ),
                    f10=f"{rng.gauss(130 + 70 * seasonality, 9):.1f}$",
                    received_at=datetime(
                        year + rng.randint(0, 1), 12, 31, 23, tzinfo=UTC
                    ),
                )
                rows.append(row)
    return rows + rows[20:40]


def _make_lookups():
    population = [
        (" LAKESIDE", 1000),
        ("Lakeside", 1200),
        ("The Vale of Glamorgan", 5000),
        ("île d'est", 800),
        ("Empty Moor", 0),
        ("Mispelt", 700),
        ("Abroad", 900),
        ("Uncounted", None),
        ("Farside", 400),
        ("Diamond", 300),
        ("Nowhere", 10),
        ("ALL AREAS", 99999),
        (" ", 1),
        (None, None),
    ]
    deprivation = [
        ("A1", DEPRIVATION_MEASUREMENT, DEPRIVATION_DOMAIN, "0.1"),
        ("a1 ", DEPRIVATION_MEASUREMENT.lower(), f" {DEPRIVATION_DOMAIN}", " 0.3"),
        ("A2", DEPRIVATION_MEASUREMENT, DEPRIVATION_DOMAIN, "n/a"),
        ("A3", DEPRIVATION_MEASUREMENT, f"{DEPRIVATION_DOMAIN} (children)", "9"),
        ("A3", "Mean score", DEPRIVATION_DOMAIN, "9"),
        ("A7", DEPRIVATION_MEASUREMENT, DEPRIVATION_DOMAIN, "0.3"),
        ("A392", DEPRIVATION_MEASUREMENT, DEPRIVATION_DOMAIN, "0"),
    ]
    bridge = [
        ("L1", "lakeside"),
        ("L1", "Lakeside "),
        ("L2", "Diamond"),
        ("l2", "Île d'Est"),
    ]
    bridge += [("L3", "Abroad"), ("L4", None), ("", "Farside")]
    calendar = [(year, month) for year in range(2011, 2018) for month in range(1, 13)]
    calendar.remove((2012, 6))
    calendar += [(2010, 12), (2014, 2), (2018, 1), (2018, 2), (2013, 13), (None, None)]
    lookups = {
        "area_population": population,
        "area_deprivation": deprivation,
        "lsoa_bridge": bridge,
        "calendar_months": calendar,
    }
    return {name: _make_records(name, rows) for name, rows in lookups.items()}


def _make_floods():
    return _make_records(
        "floods",
        [
            (1, "Lakeside", 2, 2014, 38, -0.88, 51.11),
            (2, "Lakeside", 2, 2014, 38, -0.9, 51.1),
            (3, " Mistyped", 1, 2012, 113, 1.0, 51.5),
            (4, "No centre", 3, 2015, 51, None, None),
            (5, None, None, 2011, None, 0.5, 51.5),
            (6, "No such month", 13, 2013, 37, 0.01, 51.5),
        ],
    )


def _make_revisions():
    lines = [
        feature(2, [[box(0, 51, 0.25, 52)]], "Superseded"),
        feature(2, [[box(0, 51, 0.5, 52)]], " Vale of Glamorgan"),
        feature(2, [[box(0, 51, 0.5, 52)[:-1]]], "Open ring"),
        feature(
            10, [[box(0.5, 51, 1, 52)], [box(0.625, 51.25, 1.25, 51.75)]], 'New "Town"'
        ),
        feature(7, None),
        feature(99, None),
        feature(8, [[box(2, 51, 3, 52)]]),
        feature(None, [[box(0, 0, 1, 1)]]),
        "export finished",
        "",
        None,
    ]
    return _make_records("boundary_revisions", enumerate(lines, start=1))


def _make_file_lines():
    header = "Crime ID,Month,Reported by"
    lines = [
        f"\ufeff{header}",
        'a,b, c ,"d,""e""",,"",\\,h,i,j',
        header,
        "a,b",
        '"cut',
        "",
        None,
    ]
    return _make_records(
        "crime_file_lines", [("f.csv", *line) for line in enumerate(lines, start=1)]
    )


def _make_records(name, rows):
    return [dict(zip(RAW_SCHEMAS[name].names, row)) for row in rows]
