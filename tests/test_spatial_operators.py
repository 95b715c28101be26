"""Test the spatial joins against brute-force reference implementations."""

import math
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isobeat.operators import covering, joins
from isobeat.operators.covering import ShapeGrid
from isobeat.operators.edges import compute_surface_areas
from isobeat.operators.nearest import join_nearest_site
from isobeat.operators.proximity import join_within
from isobeat.operators.shape_distance import (
    find_candidate_sites,
    keep_closest,
    compute_all_distances,
    compute_pair_distances,
)
from tests import brute_force
from tests.support import (
    SHAPE_TYPE,
    get_physical_plan,
    collect_rows,
    setting,
    create_df,
)
from tests.toy_country import box, ring

POINT_SCHEMA = "longitude double, latitude double"

SHAPES = {
    1: [
        [box(-1, 51, 0, 52), box(-0.75, 51.25, -0.25, 51.75)],
        [box(-0.625, 51.375, -0.5, 51.5)],
    ],
    2: [[box(0, 51, 1, 52)[::-1]]],
    3: [[ring((0, 51), (1, 52), (0, 53), (-1, 52))]],
    4: [[ring((1, 51), (2, 51), (2, 51), (2, 53), (1.5, 51.5), (1, 53))]],
    5: [[box(-1, 52, -0.5, 52.5)], [box(-0.5, 52.5, 0, 53)]],
    6: None,
    7: [],
    8: [[[]]],
    # Duplicate, nested and overlapping parts; duplicate and out-of-shell holes; self-intersection.
    11: [[box(0, 51, 1, 52)]] * 2
    + [[box(0.25, 51.25, 0.5, 51.75)], [box(0.5, 51.5, 2, 53)]],
    12: [
        [box(-1, 51, 1, 52), *[box(-0.5, 51.25, 0.5, 51.75)] * 2, box(-1, 52.25, 0, 53)]
    ],
    13: [[ring((-1, 51), (1, 53), (1, 51), (-1, 53))]],
}


def create_shapes_df(spark, shapes):
    return create_df(spark, shapes.items(), f"id long, shape {SHAPE_TYPE}")


def make_star_ring(rng, lon, lat, max_radius, num_vertices=40):
    """Build a random star-shaped ring, snapped to a lattice so points can land on its vertices."""
    angles = (2 * math.pi * i / num_vertices for i in range(num_vertices))
    polar_coords = [(angle, max_radius * rng.uniform(0.4, 1)) for angle in angles]
    vertices = [
        (lon + r * math.cos(angle), lat + r * math.sin(angle))
        for angle, r in polar_coords
    ]
    return ring(*((round(x * 128) / 128, round(y * 128) / 128) for x, y in vertices))


def assert_spatial_join_matches(spark, shapes, points, cells_per_degree):
    grid = ShapeGrid.of(
        create_shapes_df(spark, shapes), "id", cells_per_degree=cells_per_degree
    )
    joined_df = grid.join(create_df(spark, points, POINT_SCHEMA))
    expected = [
        (*p, key)
        for p in points
        for key in shapes
        if brute_force.covers(shapes[key], p)
    ]
    assert collect_rows(joined_df) == sorted(expected)
    return joined_df


LATTICE = [(x / 8, 51 + y / 8) for x, y in product(range(-10, 19), range(-2, 19))]


@pytest.mark.parametrize("cells_per_degree", [None, 1 / 16, 1, 3, 8])
def test_point_in_polygon_join_is_independent_of_grid_resolution(
    spark, cells_per_degree
):
    near_edge_points = [(1e-9, 51.25), (-1e-9, 51.125), (-1 - 1e-9, 51.5), (-0.0, 51.5)]
    assert_spatial_join_matches(
        spark, SHAPES, LATTICE + near_edge_points + LATTICE[:50], cells_per_degree
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6), cells_per_degree=st.sampled_from([None, 0.5, 4, 16, 50])
)
def test_point_in_polygon_join_handles_irregular_shapes(spark, seed, cells_per_degree):
    rng = random.Random(seed)
    shapes = {
        key: [[make_star_ring(rng, key, 0, 2), make_star_ring(rng, key, 0, 0.5, 9)]]
        for key in (0, 1)
    }
    points = [
        (rng.randint(-48, 48) / 16, rng.randint(-40, 40) / 16) for _ in range(100)
    ]
    for (x1, y1), (x2, y2) in brute_force.edges(shapes[0]):
        points += [(x1, y1), (x1 - 0.25, y1), ((x1 + x2) / 2, (y1 + y2) / 2)]
    assert_spatial_join_matches(spark, shapes, points, cells_per_degree)


def test_grid_over_broadcast_limit_uses_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(covering, "MAX_BROADCAST_ENTRIES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" not in get_physical_plan(
            assert_spatial_join_matches(spark, SHAPES, LATTICE, 4)
        )


def test_grid_size_does_not_exceed_max_entries(spark):
    grid = ShapeGrid.of(create_shapes_df(spark, SHAPES), "id")
    entry_count_sql = (
        "coalesce(size(_certain), size(_rings) + size(flatten(_rings.edges)))"
    )
    assert (
        grid.cells.selectExpr(f"sum({entry_count_sql})").first()[0] <= grid.max_entries
    )


def test_with_keys_preserves_unmatched_rows_and_null_coordinates(spark):
    points_df = create_df(
        spark, [(None, 51.5), (0.0, 51.0), (9.0, 9.0), (1e300, 51.5)], POINT_SCHEMA
    )
    result_df = ShapeGrid.of(create_shapes_df(spark, SHAPES), "id").with_keys(
        points_df, "ids"
    )
    assert [sorted(ids) for _, _, ids in collect_rows(result_df)] == [
        [],
        [1, 2, 3, 11, 12],
        [],
        [],
    ]


def test_surface_area_subtracts_holes_and_ignores_winding_order(spark):
    shell = box(-1, 51, 0, 52)
    hole = box(-0.75, 51.25, -0.25, 51.75)
    halves = [[ring((-1, 51), (0, 51), (0, 52))], [ring((-1, 51), (-1, 52), (0, 52))]]
    shapes = [[[shell]], [[shell[::-1]]], halves, [[hole]], [[shell, hole]], [], None]
    areas = dict(
        collect_rows(
            compute_surface_areas(
                create_shapes_df(spark, dict(enumerate(shapes))), "id"
            )
        )
    )
    shell_area, reversed_area, halves_area, hole_area, net_area = areas.values()
    assert [
        shell_area,
        reversed_area,
        halves_area,
        hole_area + net_area,
    ] == pytest.approx([7725.6996] * 4, abs=1e-4)


def test_shape_distances_match_brute_force(spark):
    rng = random.Random(1)
    shapes = SHAPES | {
        9: [[make_star_ring(rng, 30, 75, 3, 200)]],
        10: [[make_star_ring(rng, 178, -20, 1)]],
    }
    sites = [
        (-0.5, 52.5),
        (-0.3, 51.5),
        (0.0, 51.5),
        (-179.9, -20.0),
        (30.0, 75.0),
        (0.0, 90.0),
    ]
    sites += LATTICE[::23]
    sites += [(rng.uniform(-5, 40), rng.uniform(48, 80)) for _ in range(30)]
    actual = collect_rows(
        compute_all_distances(
            create_df(spark, sites, POINT_SCHEMA), create_shapes_df(spark, shapes), "id"
        )
    )
    assert len(actual) == 10 * len(sites)
    for key, *site, is_inside, distance in actual:
        assert is_inside == brute_force.covers(shapes[key], site)
        assert distance == pytest.approx(
            brute_force.shape_distance_m(shapes[key], site), abs=1e-6
        )


def test_edge_pruning_does_not_use_window_functions(spark):
    distances_df = compute_all_distances(
        create_df(spark, LATTICE, POINT_SCHEMA), create_shapes_df(spark, SHAPES), "id"
    )
    assert "Window" not in get_physical_plan(distances_df)


def run_closest_site_search(spark, shapes, sites):
    shapes_df = create_shapes_df(spark, shapes)
    candidates_df = find_candidate_sites(
        shapes_df, create_df(spark, sites, POINT_SCHEMA), "id"
    )
    closest_df = keep_closest(
        compute_pair_distances(candidates_df, shapes_df, "id"), "id"
    )
    return collect_rows(closest_df, "id", "longitude", "latitude"), candidates_df


@pytest.mark.parametrize(
    ("chosen", "others"),
    [
        ([(-1.5, 51.5), (0.5, 51.5)], [(0.6, 51.5)]),
        ([(-0.9, 51.1), (-0.1, 51.9), (1e-9, 51.5)], [(1e-6, 51.6)]),
        ([(179.0, -51.0)], []),
        ([], []),
    ],
    ids=[
        "a tie",
        "all inside or within a millimetre",
        "the far side of the globe",
        "no site",
    ],
)
def test_closest_site_search_handles_edge_cases(spark, chosen, others):
    actual, _ = run_closest_site_search(
        spark, {1: [[box(-1, 51, 0, 52)]], 2: None}, chosen + others
    )
    assert actual == [(1, *site) for site in chosen]


def test_closest_site_search_is_exact_and_prunes_most_pairs(spark):
    rng = random.Random(2)
    shapes = {
        key: [[make_star_ring(rng, key % 6 * 2, 45 + key // 6 * 2, 0.3, 8)]]
        for key in range(30)
    }
    sites = [(rng.uniform(0, 6), rng.uniform(45, 53)) for _ in range(200)]
    sites += [(rng.gauss(2, 0.01), rng.gauss(47.4, 0.01)) for _ in range(100)]
    expected = []
    for key, shape in shapes.items():
        distances = {site: brute_force.shape_distance_m(shape, site) for site in sites}
        max_distance_m = min(distances.values()) + 0.001
        expected += [
            (key, *site) for site in sites if distances[site] <= max_distance_m
        ]
    actual, candidates_df = run_closest_site_search(spark, shapes, sites)
    assert actual == sorted(expected)
    assert candidates_df.count() < len(shapes) * len(sites) / 4


@pytest.mark.parametrize("radius_m", [0.0, 5_000.0, 3e7])
def test_radius_join_works_at_the_poles_and_the_antimeridian(spark, radius_m):
    rng = random.Random(3)
    centres = [(0, 0.0, 51.5), (1, 179.99, 0.0), (2, 10.0, 89.99)]
    points = [(0.0, 51.5), (0.0, 51.5), (-179.99, 0.0), (-170.0, 89.99)]
    points += [(rng.gauss(0, 0.07), rng.gauss(51.5, 0.04)) for _ in range(300)]
    joined_df = join_within(
        create_df(spark, points, POINT_SCHEMA),
        create_df(spark, centres, f"id int, {POINT_SCHEMA}"),
        radius_m,
    )
    assert collect_rows(joined_df, "id", "longitude", "latitude") == sorted(
        (key, *position)
        for (key, *centre), position in product(centres, points)
        if brute_force.great_circle_m(centre, position) <= radius_m
    )


@pytest.mark.parametrize("rows_per_task", [100_000, 150])
def test_nearest_site_per_group(spark, rows_per_task):
    rng = random.Random(4)

    def sample_points(count, stddev):
        return [(rng.gauss(0, stddev), rng.gauss(50, stddev)) for _ in range(count)]

    sites = {
        1: sample_points(200, 5) + sample_points(100, 0.5),
        2: [(-1.0, 50.0), (1.0, 50.0)],
        3: [],
    }
    points = [
        (1, *position)
        for position in sample_points(400, 7) + [(179.0, -50.0), sites[1][0]]
    ]
    points += [(2, 0.0, 50.0), (2, 0.5, 50.0), (3, 0.0, 0.0)]
    site_rows = [
        (group, *site) for group, group_sites in sites.items() for site in group_sites
    ]
    joined_df = join_nearest_site(
        *(
            create_df(spark, rows, f"month int, {POINT_SCHEMA}")
            for rows in (points, site_rows)
        ),
        by=["month"],
        rows_per_task=rows_per_task,
    )
    assert collect_rows(joined_df.drop("distance_m")) == sorted(
        (group, *position, *brute_force.find_nearest_site(position, sites[group]))
        for group, *position in points
    )


@pytest.mark.parametrize(
    ("count", "rows_per_task"), [(1, 100), (300, 100_000), (300, 200)]
)
def test_nearest_site_excludes_self_matches(spark, count, rows_per_task):
    rng = random.Random(5)
    sites = [(rng.uniform(-20, 20), rng.uniform(30, 60)) for _ in range(count)]
    sites_df = create_df(spark, sites, POINT_SCHEMA)
    joined_df = join_nearest_site(
        sites_df, sites_df, skip_own=True, rows_per_task=rows_per_task
    )
    assert collect_rows(joined_df.drop("distance_m")) == sorted(
        (*site, *brute_force.find_nearest_site(site, set(sites) - {site}))
        for site in sites
    )


def test_broadcast_hint_is_applied_only_within_size_limit(
    spark, sample_dir, monkeypatch
):
    incidents_df = spark.read.parquet(f"{sample_dir}/street_crimes.parquet")
    projected_df = incidents_df.select("crime_month")
    assert joins.broadcast_if_small(projected_df) is not projected_df
    monkeypatch.setattr(
        joins, "BROADCAST_LIMIT_BYTES", joins.estimate_size_bytes(incidents_df) - 1
    )
    assert joins.broadcast_if_small(projected_df) is projected_df
