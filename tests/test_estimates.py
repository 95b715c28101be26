"""Check reports that cannot be expressed in SQL against brute-force results on sample data."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from isobeat.geography.maps import simplified_boundaries, stratified_map_sample
from isobeat.geography.stations import approx_station_distance_quantiles
from isobeat.reports.area_rates import smoothed_area_rates
from isobeat.reports.hotspots import (
    approx_distinct_locations,
    approx_frequent_locations,
    hotspot_clusters,
)
from isobeat.warehouse.model import Warehouse
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

COORDINATE_COLUMNS = ["longitude", "latitude"]


@pytest.fixture(params=["sample", "toy"])
def case(request, spark):
    """Return the job arguments and expected tables for each dataset.

    The sample dataset has a prebuilt warehouse; the toy dataset of edge cases does not.
    """
    get_fixture = request.getfixturevalue
    job_args = (
        get_fixture("built")
        if request.param == "sample"
        else (spark, get_fixture("toy_dir"))
    )
    return job_args, get_fixture(request.param)


def test_hotspot_clusters(case):
    job_args, expected = case
    points = (
        expected.frame("clean_incidents")
        .query("has_point")[COORDINATE_COLUMNS]
        .to_numpy()
    )
    cells = pd.Series(map(tuple, np.floor(points * 128).astype(int).tolist()))
    counts = cells.value_counts()
    dense_cells = counts[(counts >= 3) & (counts >= 2 * counts.mean())].to_dict()
    expected_rows = [
        (
            *min(cluster),
            len(cluster),
            len(coords),
            max(map(dense_cells.get, cluster)),
            *coords.mean(axis=0),
        )
        for cluster in brute_force.find_connected_cells(dense_cells)
        for coords in [points[cells.isin(cluster)]]
    ]
    actual_df = hotspot_clusters(*job_args)
    assert_same_rows(actual_df, pa.table(list(zip(*expected_rows)), actual_df.columns))


def test_smoothed_area_rates(case):
    job_args, expected = case
    edges = (
        expected.frame("area_neighbours")[["boundary_id", "neighbour_id"]]
        .to_numpy()
        .tolist()
    )
    all_rates = expected.frame("area_crime_rates").dropna(subset="rate_per_1000")
    expected_rows = []
    for year, group in all_rates.groupby("year"):
        rates = dict(zip(group.boundary_id, group.rate_per_1000))
        neighbour_counts = Counter(
            area for area, neighbour in edges if neighbour in rates
        )
        smoothed = brute_force.smoothed(rates, edges, 0.5)
        expected_rows += [
            (area, year, rates[area], neighbour_counts[area], smoothed[area])
            for area in rates
        ]
    actual_df = smoothed_area_rates(*job_args)
    assert_same_rows(actual_df, pa.table(list(zip(*expected_rows)), actual_df.columns))


def test_distinct_locations_are_within_five_percent(case):
    job_args, expected = case
    incidents = expected.frame("clean_incidents").query("has_point")
    groups = {}
    for row in incidents.dropna(subset=["year", "reported_by"]).itertuples():
        for force in (row.reported_by.lower(), None):
            for year in (row.year, None):
                groups.setdefault((force, year), []).append(
                    (row.longitude, row.latitude)
                )
    actual = collect_rows(approx_distinct_locations(*job_args))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(points) for key, points in groups.items()
    }
    for force, year, _, estimate in actual:
        assert estimate == pytest.approx(len(set(groups[force, year])), rel=0.05, abs=2)


def test_frequent_locations(case):
    job_args, expected = case
    counts = (
        expected.frame("clean_incidents")
        .query("has_point")
        .value_counts(COORDINATE_COLUMNS)
    )
    actual = collect_rows(approx_frequent_locations(*job_args))
    assert [(row[0], row[3]) for row in actual] == list(enumerate(counts[:20], start=1))
    for _, lon, lat, count, total in actual:
        assert (count, total) == (counts[lon, lat], counts.sum())


def test_station_distance_quantiles(case):
    job_args, expected = case
    distances = expected.frame("fact_station_distances")
    actual = collect_rows(approx_station_distance_quantiles(*job_args))
    assert len(actual) == 4 * distances.year.nunique()
    for year, percentile, count, estimate in actual:
        year_distances = distances.distance_m[distances.year == year]
        assert count == len(year_distances)
        assert (year_distances < estimate - 0.001).mean() <= percentile / 100 + 0.001
        assert (year_distances <= estimate + 0.001).mean() >= percentile / 100 - 0.001


def test_map_sample_covers_every_stratum(case):
    job_args, expected = case
    stratum_columns = ["boundary_id", "crime_type"]
    facts = expected.frame("fact_incident")
    sampled = stratified_map_sample(*job_args).toPandas()
    sizes = facts.groupby(stratum_columns).size()
    by_stratum = sampled.groupby(stratum_columns)

    assert by_stratum.stratum_rows.max().to_dict() == sizes.to_dict()
    assert by_stratum.weight.sum().to_dict() == pytest.approx(sizes.to_dict())
    draw_numbers = {
        key: list(range(1, min(size, 20) + 1)) for key, size in sizes.items()
    }
    assert by_stratum.draw_no.apply(sorted).to_dict() == draw_numbers
    columns = [*stratum_columns, "date_id", *COORDINATE_COLUMNS]
    sample_counts, fact_counts = (
        Counter(df[columns].itertuples(index=False)) for df in (sampled, facts)
    )
    assert sample_counts <= fact_counts


def test_simplified_boundaries_are_within_tolerance_and_stored(built):
    warehouse = Warehouse(*built)
    actual = {row[:3]: row[3:] for row in collect_rows(simplified_boundaries(*built))}
    stored_rows = (
        warehouse.table("mart", "simplified_shapes").read().toArrow().to_pylist()
    )
    simplified_shapes = {area["boundary_id"]: area["shape"] for area in stored_rows}
    assert (
        sum(len(indices) for _, indices in actual.values())
        < sum(n for n, _ in actual.values()) / 3
    )

    for area in warehouse.raw("la_boundaries").toArrow().to_pylist():
        for p, polygon in enumerate(area["spatial_obj"] or []):
            for r, ring in enumerate(polygon):
                count, positions = actual.pop((area["objectid"], p + 1, r + 1))
                line = np.array(
                    [complex(vertex["lon"], vertex["lat"]) for vertex in ring]
                )
                assert (positions[0], positions[-1], count) == (1, len(ring), len(ring))
                assert simplified_shapes[area["objectid"]][p][r] == [
                    ring[n - 1] for n in positions
                ]
                for start, end in zip(positions, positions[1:]):
                    assert (
                        brute_force.max_distance_from_segment(line, start - 1, end - 1)
                        <= 0.002
                    )
    assert not actual
