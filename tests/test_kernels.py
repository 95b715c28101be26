"""The NumPy routines that run inside tasks."""

import math
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from isobeat.kernels import graphs, nearest, regression, simplify
from tests import brute_force

steps = st.tuples(st.integers(-3, 3), st.integers(-3, 3))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(steps, min_size=4, max_size=18),
    st.sampled_from([0.123, 1.234, 3.456, 99.0]),
)
def test_a_thinned_ring_is_close_and_as_short_as_can_be(walk, tolerance):
    corners = np.cumsum([complex(*step) for step in walk])
    line = np.append(corners, corners[0])

    def is_shortcut(start, end):
        return brute_force.max_distance_from_segment(line, start, end) <= tolerance

    reached, fewest = {0}, 1
    while fewest < 4 or len(line) - 1 not in reached:
        reached = {
            j for i in reached for j in range(i + 1, len(line)) if is_shortcut(i, j)
        }
        fewest += 1
    kept = np.array(simplify.kept_positions(line.real, line.imag, tolerance)) - 1
    assert (kept[0], kept[-1], len(kept)) == (0, len(line) - 1, fewest)
    assert (np.diff(kept) > 0).all() and all(map(is_shortcut, kept, kept[1:]))


@pytest.mark.parametrize("count", range(5))
def test_a_short_ring_is_kept_whole(count):
    assert simplify.kept_positions(np.zeros(count), np.zeros(count), 1.0) == [
        *range(1, count + 1)
    ]


@pytest.mark.parametrize("skip_own", [False, True])
def test_nearest_indexes_on_a_lattice_full_of_ties(skip_own):
    sites = [(x / 2, 50 + y / 2) for x in range(-9, 9) for y in range(-7, 7)]
    points = [(x / 4, 50 + y / 4) for x in range(-12, 12) for y in range(-8, 8)]
    found = nearest.nearest_indexes(np.array(points), np.array(sites), skip_own)
    assert [sites[index] for index in found] == [
        brute_force.find_nearest_site(
            position, set(sites) - {position} if skip_own else sites
        )
        for position in points
    ]


def test_the_median_slope_ignores_a_freak_month_and_equal_temperatures():
    x = np.array([1.0, 2, 3, 4, 5, 5])
    y = np.array([2.0, 4, 6, 8, 10, 500])
    assert regression.median_slope(x, y) == (14, 2.0)
    assert regression.median_slope(np.ones(3), np.arange(3.0)) == (0, None)


def test_least_squares_drops_constant_measures_and_refuses_collinear_ones():
    a, b = np.random.default_rng(1).normal(size=(2, 30))
    y, constant = 3 + 2 * a - b, np.full(30, 0.1)
    assert regression.least_squares(y, a, constant, b) == pytest.approx(
        (3, 2, None, -1, 0)
    )
    assert regression.least_squares(y, constant) == pytest.approx(
        (y.mean(), None, y.std())
    )
    assert regression.least_squares(y, a, b, 5 + a - 3 * b) == (None,) * 5


def test_poisson_effects_are_recovered_whatever_the_levels():
    chance = np.random.default_rng(2)
    stratum = np.repeat(np.arange(50), 12)
    warmth = chance.normal(10, 5, 600) + stratum
    rain = chance.uniform(0, 2, 600)
    means = (stratum % 7) * np.exp(0.3 * (warmth - stratum) - 0.5 * rain)
    assert regression.poisson_effects(stratum, means, warmth, rain) == pytest.approx(
        (0.3, -0.5)
    )


@pytest.mark.parametrize(
    ("counts", "rain", "effects"),
    [
        ([1, 2, 4], [0, 0, 1], (math.log(2), 0)),
        ([0, 2, 4], [0, 0, 1], (None, None)),
        ([1, 2, 4], [0, 2, 4], (None, None)),
        ([1, 2, 4], [0.1, 0.1, 0.1], (None, None)),
        ([0, 0, 0], [0, 0, 1], (None, None)),
    ],
    ids=["finite", "infinite", "collinear", "constant", "no incidents"],
)
def test_poisson_effects_need_a_single_finite_peak(counts, rain, effects):
    found = regression.poisson_effects(
        np.zeros(3), np.array(counts), np.arange(3), np.array(rain)
    )
    assert found == pytest.approx(effects, abs=1e-9)


def test_kernels_load_where_the_package_is_not_installed(tmp_path):
    kernels = [
        nearest.attach_nearest,
        simplify.kept_positions,
        regression.poisson_effects,
    ]
    kernels += [
        regression.least_squares,
        graphs.merge_touching,
        graphs.blend_until_settled,
    ]
    program = "import pickle, sys; sys.modules['isobeat'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(kernels)
    subprocess.run(
        [sys.executable, "-c", program], input=pickled, cwd=tmp_path, check=True
    )
