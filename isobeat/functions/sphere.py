"""Positions and great-circle distances, in WGS 84 degrees and metres."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    greatest,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from isobeat.functions.numbers import square

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180

# Distances within this tolerance of each other are treated as tied.
TIE_TOLERANCE_M = 0.001

# Names of the coordinate columns.
POSITION_COLUMNS = ("longitude", "latitude")

_HALF_RADIANS_PER_DEGREE = math.pi / 360


class Point(NamedTuple):
    """A pair of longitude and latitude column expressions."""

    lon: Column
    lat: Column


def point(lon_col: str = "longitude", lat_col: str = "latitude") -> Point:
    """Build a ``Point`` from two column names."""
    return Point(col(lon_col), col(lat_col))


def is_valid_position(position: Point) -> Column:
    """Return whether both coordinates are non-null and in range; never null."""
    in_range = (F.abs(position.lon) <= 180) & (F.abs(position.lat) <= 90)
    return coalesce(in_range, lit(False))


def make_point(position: Point) -> Column:
    """Build a ``struct<lon, lat>``; null if either coordinate is null or out of range."""
    fields = struct(position.lon.alias("lon"), position.lat.alias("lat"))
    return when(is_valid_position(position), fields)


def haversine(a: Point, b: Point) -> Column:
    """Return the haversine of the central angle (0 to 1), a cheap monotonic proxy for distance."""
    lat_term = square(sin((b.lat - a.lat) * _HALF_RADIANS_PER_DEGREE))
    lon_term = square(sin((b.lon - a.lon) * _HALF_RADIANS_PER_DEGREE))
    return lat_term + cos(radians(a.lat)) * cos(radians(b.lat)) * lon_term


def haversine_to_m(value: Column) -> Column:
    """Convert a haversine to a distance in metres."""
    # Rounding error can push the haversine slightly above 1 for antipodal points.
    half_angle = nanvl(asin(sqrt(value)), lit(math.pi / 2))
    return half_angle * (2 * EARTH_RADIUS_M)


def distance_m(a: Point, b: Point) -> Column:
    """Return the great-circle distance in metres; null if any coordinate is null."""
    return haversine_to_m(haversine(a, b))


def unit_vector(position: Point) -> tuple[Column, Column, Column]:
    """Convert a position to Cartesian x, y and z on the unit sphere."""
    lon = radians(position.lon)
    lat = radians(position.lat)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def enclosing_circle(
    west: Column, south: Column, east: Column, north: Column
) -> dict[str, Column]:
    """Return the centre and radius of a circle enclosing a bounding box, keyed by column name."""
    # A degree of longitude is longest at the latitude closest to the equator.
    max_lon_scale = cos(radians(greatest(south, -north, lit(0.0))))
    return {
        "centre_lon": (west + east) / 2,
        "centre_lat": (south + north) / 2,
        "radius_m": hypot((east - west) * max_lon_scale, north - south)
        * (METRES_PER_DEGREE / 2),
    }
