"""Check column expressions against hand-computed results. The malformed values are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from isobeat.functions import months, numbers, sphere, statistics, text, wkt
from isobeat.rules import CRIME_TYPE_ALIASES, SEVERITIES, THEFT_TYPES
from tests.support import SHAPE_TYPE, create_df
from tests.toy_country import ring


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression for each input.

    A single value populates column ``a``; a pair populates columns ``a`` and ``b``.
    """

    def evaluate_expression(expression, inputs, data_type="string"):
        rows = [
            value if isinstance(value, tuple) else (value, None) for value in inputs
        ]
        result_df = create_df(spark, rows, f"a {data_type}, b {data_type}").select(
            expression
        )
        return [row[0] for row in result_df.collect()]

    return evaluate_expression


def test_split_year_month_does_not_validate_month_range(evaluate):
    cases = {
        " 2014-02 ": (2014, 2),
        "2016-7": (2016, 7),
        "2013-13": (2013, 13),
        "201402": (2014, 201402),
        "2014-02-15": (2014, None),
        "2015-03\t": (2015, None),
        "2015-03\n": (2015, None),
        "2014- 3": (2014, 3),
        "2014-99999999999": (2014, None),
        "Mar-13": (None, 13),
        "n/a": (None, None),
        None: (None, None),
    }
    assert evaluate(struct(*months.split_year_month("a")), cases) == list(
        cases.values()
    )


def test_parse_decimal_accepts_only_finite_decimals(evaluate):
    valid = {
        " 7.5 ": 7.5,
        "-5.1E-05": -5.1e-05,
        "+3": 3,
        ".5": 0.5,
        "5.": 5,
        "1" * 30: 1 / 9e-30,
    }
    invalid = [
        "---",
        "12.3*",
        "",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "7\t",
        "7\n",
        "1,5",
        ".",
    ]
    parsed = evaluate(
        numbers.parse_decimal(col("a")), [*valid, *invalid, "9" * 400, "٣", None]
    )
    assert parsed[: len(valid)] == pytest.approx(list(valid.values()))
    assert set(parsed[len(valid) :]) == {None}


def test_coalesce_trimmed_fills_nulls_but_not_blanks(evaluate):
    pairs = [(None, " B "), ("A", None), ("", "B"), (None, None)]
    assert evaluate(text.coalesce_trimmed("a", "b"), pairs) == ["B", "A", "", None]


def test_blank_to_null_trims_only_spaces(evaluate):
    values = ["", "  ", " Closed ", "\t", "\u00a0"]
    assert evaluate(text.blank_to_null("a"), values) == [
        None,
        None,
        "Closed",
        "\t",
        "\u00a0",
    ]


def test_recode_lookup_and_membership_flag_are_case_insensitive(evaluate):
    crime_type = text.recode("a", CRIME_TYPE_ALIASES)
    attributes = struct(
        crime_type,
        text.look_up(crime_type, SEVERITIES),
        text.membership_flag(crime_type, THEFT_TYPES),
    )
    assert evaluate(
        attributes, [" Bicycle theft ", "public order", " Poaching", None]
    ) == [
        ("Other theft", 4, 1),
        ("Public disorder and weapons", 3, 0),
        ("Poaching", None, 0),
        (None, None, 0),
    ]
    assert evaluate(text.recode("a", {}), [" Drugs"]) == ["Drugs"]


def test_date_id_encodes_and_decodes_year_month(evaluate):
    key = months.date_id(col("a"), col("b"))
    dates = [(2014, 2), (2017, 9), (2010, 12), (2009, 1)]
    invalid_dates = [(2013, 13), (None, 1), (2014, 2**31 - 1), (2**31 - 1, 1)]
    assert evaluate(key, dates + invalid_dates, "int") == [
        38,
        81,
        0,
        -23,
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate(struct(months.year_of(key), months.month_of(key)), dates, "int")
        == dates
    )


def test_seasons(evaluate):
    seasons = evaluate(months.season_of(col("a")), [12, 2, 3, 8, 9, 13, None], "int")
    assert seasons == ["Winter", "Winter", "Spring", "Summer", "Autumn", None, None]


def test_weeks_start_on_monday_in_utc(evaluate):
    timestamps = [
        datetime(2016, 1, 3, 23, 59, tzinfo=UTC),
        datetime(2016, 1, 4, tzinfo=UTC),
    ]
    weeks = evaluate(months.week_start(months.utc_date("a")), timestamps, "timestamp")
    assert weeks == [date(2015, 12, 28), date(2016, 1, 4)]


def test_make_point_requires_valid_coordinates(evaluate):
    coords = [
        (-1.5, 52.0),
        (180.0, -90.0),
        (None, 52.0),
        (-1.5, 95.0),
        (float("nan"), 0.0),
    ]
    points = evaluate(sphere.make_point(sphere.point("a", "b")), coords, "double")
    assert points == [(-1.5, 52.0), (180.0, -90.0), None, None, None]


def test_distance_is_accurate_up_to_antipodal_points(evaluate):
    distance = sphere.distance_m(
        sphere.point("a", "b"), sphere.Point(lit(-0.5), lit(52.0))
    )
    actual = evaluate(
        distance, [(-0.5, 52.5), (-0.5, 52.0), (179.5, -52.0), (None, 1.0)], "double"
    )
    assert actual[:3] == pytest.approx([55_597.54, 0, 20_015_114.4], abs=0.2)
    assert actual[3] is None


def test_wkt_has_six_decimals_and_no_negative_zero(evaluate):
    coords = [(-1.5, 52.0), (-1e-9, 5e-7), (-0.1234565, 1e-5), (None, 1.0)]
    assert evaluate(wkt.point_wkt(sphere.point("a", "b")), coords, "double") == [
        "POINT(-1.500000 52.000000)",
        "POINT(0.000000 0.000001)",
        "POINT(-0.123457 0.000010)",
        None,
    ]
    line = ring((1, 2))
    line_wkt = "(1.000000 2.000000,1.000000 2.000000)"
    assert evaluate(wkt.shape_wkt(col("a")), [[[line, line], [line]]], SHAPE_TYPE) == [
        f"MULTIPOLYGON(({line_wkt},{line_wkt}),({line_wkt}))"
    ]


@pytest.mark.parametrize(
    ("points", "published", "least_squares"),
    [
        ([(2, 1.5), (4, 3), (6, 18)], 4.125, 4.125),
        ([(1, 2), (2, 4), (3, 6), (None, 20)], -10, 2),
        ([(0.1, 1), (0.1, 2), (0.1, 4)], None, None),
        ([(None, 1), (None, 2)], None, None),
        ([(3, 1)], None, None),
    ],
)
def test_slopes(spark, points, published, least_squares):
    x, y = col("x"), col("y")
    fits_df = create_df(spark, points, "x double, y double").agg(
        statistics.gradient(y, x), *statistics.least_squares_line(y, x)
    )
    assert fits_df.first()[:2] == pytest.approx((published, least_squares))
