"""Column expressions for shapes (multipolygons) and their edges.

A shape is an array of polygons, a polygon is an array of rings (exterior first, then holes) and
a ring is a closed array of ``struct<lon, lat>`` whose last vertex repeats the first. Edges are
linear in longitude and latitude, and rings may have either winding order.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrays_zip,
    atanh,
    col,
    cos,
    flatten,
    greatest,
    least,
    lit,
    radians,
    sin,
    try_divide,
    when,
    zeroifnull,
)

from isobeat.functions.numbers import clamp, square
from isobeat.functions.sphere import Point, haversine

# The WGS 84 ellipsoid.
SEMI_MAJOR_AXIS_KM = 6378.137
ECCENTRICITY_SQUARED = 0.00669437999014

# Nodes and weights for three-point Gauss-Legendre quadrature along an edge.
_QUADRATURE = (
    (0.5 - math.sqrt(0.15), 5 / 18),
    (0.5, 8 / 18),
    (0.5 + math.sqrt(0.15), 5 / 18),
)


class Edge(NamedTuple):
    """An edge from its southern endpoint (x1, y1) to its northern endpoint (x2, y2).

    Ordering the endpoints gives identical floating-point results on both sides of a shared
    border, so no point can fall in a gap between adjacent shapes.
    """

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of_columns(cls) -> "Edge":
        """Build an edge from the columns x1, y1, x2 and y2."""
        return cls(*map(col, cls._fields))

    @classmethod
    def of_struct(cls, struct: Column) -> "Edge":
        """Build an edge from a struct with the fields x1, y1, x2 and y2."""
        return cls(*(struct[name] for name in cls._fields))


def ray_crossings(edge: Edge, origin: Point) -> Column:
    """Return 1 if an eastward ray from ``origin`` crosses the edge, else 0; null if on the edge.

    An edge includes its southern endpoint but not its northern one, so a ray through a vertex is
    counted once. A point is inside a ring if its ray crosses an odd number of the ring's edges.
    """
    x1, y1, x2, y2 = edge
    # Offsets east of x1 for the edge and the point at the point's latitude, scaled by edge height.
    edge_offset = (x2 - x1) * (origin.lat - y1)
    origin_offset = (y2 - y1) * (origin.lon - x1)
    in_lon_range = origin.lon.between(least(x1, x2), greatest(x1, x2))
    return (
        when((origin.lat < y1) | (origin.lat > y2), 0)
        .when(edge_offset > origin_offset, (origin.lat < y2).cast("int"))
        .when(in_lon_range & (edge_offset == origin_offset), None)
        .otherwise(0)
    )


def haversine_to_edge(edge: Edge, origin: Point) -> Column:
    """Return the haversine from ``origin`` to the closest point on the edge.

    The closest point is found in an equirectangular projection centred on ``origin``.
    """
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    weighted_dx = dx * square(cos(radians(origin.lat)))
    projection = (origin.lon - edge.x1) * weighted_dx + (origin.lat - edge.y1) * dy
    fraction = clamp(try_divide(projection, dx * weighted_dx + dy * dy), 0.0, 1.0)
    return haversine(origin, Point(edge.x1 + fraction * dx, edge.y1 + fraction * dy))


def rings(shape: Column) -> Column:
    """Return all rings of a shape, including holes."""
    return flatten(shape)


def vertices(shape: Column) -> Column:
    """Return all vertices of a shape, including each ring's closing vertex."""
    return flatten(rings(shape))


def vertex_pairs(ring: Column) -> Column:
    """Return a ring's edges in stored order, as an array of ``struct<start, end>``."""
    edge_count = greatest(array_size(ring) - 1, lit(0))
    return arrays_zip(
        F.slice(ring, 1, edge_count).alias("start"),
        F.slice(ring, 2, edge_count).alias("end"),
    )


def part_counts(shape: Column) -> dict[str, Column]:
    """Return polygon, ring and vertex counts, keyed by column name; null for a null shape."""
    return {
        "polygon_count": array_size(shape),
        "ring_count": array_size(rings(shape)),
        "vertex_count": array_size(vertices(shape)),
    }


def has_vertices(shape: Column) -> Column:
    """Return whether a shape is neither null nor empty; never null."""
    return zeroifnull(array_size(vertices(shape))) > 0


def bounds(points: Column) -> dict[str, Column]:
    """Return the bounding box of a vertex array, keyed by column name; null if it is empty."""
    lons, lats = points["lon"], points["lat"]
    return {
        "min_lon": array_min(lons),
        "min_lat": array_min(lats),
        "max_lon": array_max(lons),
        "max_lat": array_max(lats),
    }


def edge_strip_area_km2(start: Column, end: Column) -> Column:
    """Return the signed area between an edge and the equator. These sum to the ring's area."""
    lat = start["lat"]
    dlat = end["lat"] - start["lat"]
    height = sum(
        weight * _authalic_q(lat + dlat * node) for node, weight in _QUADRATURE
    )
    return radians(end["lon"] - start["lon"]) * height * (SEMI_MAJOR_AXIS_KM**2 / 2)


def _authalic_q(lat: Column) -> Column:
    """Return q, the height in a cylindrical equal-area projection.

    See Snyder, Map Projections: A Working Manual, eq. 3-12.
    """
    eccentricity = math.sqrt(ECCENTRICITY_SQUARED)
    e_sin = sin(radians(lat)) * eccentricity
    scale = (1 - ECCENTRICITY_SQUARED) / eccentricity
    return (e_sin / (1 - square(e_sin)) + atanh(e_sin)) * scale
