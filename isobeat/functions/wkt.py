"""Well-known text (WKT) for points and shapes, longitude first and with six decimal places."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit, transform

from isobeat.functions.sphere import Point


def point_wkt(position: Point) -> Column:
    """Text like ``POINT(-1.500000 52.000000)``; null if a coordinate is."""
    return concat(lit("POINT("), _position(position), lit(")"))


def shape_wkt(shape: Column) -> Column:
    """Text like ``MULTIPOLYGON(((x y,x y),(x y,x y)),((x y,x y)))``; null for a null shape."""

    def format_ring(ring: Column) -> Column:
        return _bracketed(
            ring, lambda vertex: _position(Point(vertex["lon"], vertex["lat"]))
        )

    def format_polygon(polygon: Column) -> Column:
        return _bracketed(polygon, format_ring)

    return concat(lit("MULTIPOLYGON"), _bracketed(shape, format_polygon))


def _bracketed(items: Column, formatter: Callable[[Column], Column]) -> Column:
    return concat(lit("("), array_join(transform(items, formatter), ","), lit(")"))


def _position(position: Point) -> Column:
    # The decimal cast rounds half away from zero and avoids scientific notation and negative zero.
    lon, lat = (value.try_cast("decimal(18,6)").cast("string") for value in position)
    return concat(lon, lit(" "), lat)
