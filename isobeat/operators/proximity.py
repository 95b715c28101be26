"""Distance joins, implemented as equi-joins on a 3D grid index.

The grid divides space into cubes, which unlike longitude/latitude cells need no special handling
at the poles or the antimeridian. Chord distance never exceeds great-circle distance, so the cubes
around a centre contain every point within its search radius.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence

from isobeat.functions.sphere import (
    EARTH_RADIUS_M,
    TIE_TOLERANCE_M,
    Point,
    distance_m,
    point,
    unit_vector,
)
from isobeat.operators.joins import broadcast_if_small

CUBE_COLUMNS = ("_cube_x", "_cube_y", "_cube_z")


def with_cube(df: DataFrame, position: Point, side_m: Column | float) -> DataFrame:
    """Add ``CUBE_COLUMNS``, identifying the cube that contains each row's position."""
    cubes_per_radius = EARTH_RADIUS_M / side_m
    indexes = (floor(axis * cubes_per_radius) for axis in unit_vector(position))
    return df.withColumns(dict(zip(CUBE_COLUMNS, indexes)))


def explode_nearby_cubes(
    df: DataFrame,
    centre: Point,
    search_radius_m: Column | float,
    side_m: Column | float,
) -> DataFrame:
    """Emit one row per cube in the search radius: at most 27 if the radius is below ``side_m``."""
    cubes_per_radius = EARTH_RADIUS_M / side_m
    grid_radius = search_radius_m / side_m
    for name, axis in zip(CUBE_COLUMNS, unit_vector(centre)):
        grid_coord = axis * cubes_per_radius
        indexes = sequence(
            floor(grid_coord - grid_radius), floor(grid_coord + grid_radius)
        )
        df = df.withColumn(name, explode(indexes))
    return df


def flag_proximity_candidates(
    points: DataFrame, centres: DataFrame, radius_m: float, name: str
) -> DataFrame:
    """Flag points that may be within ``radius_m`` of a centre, keeping one row per point.

    Every point within the radius is flagged; nearby points outside it may be false positives.
    """
    search_radius_m = radius_m + TIE_TOLERANCE_M
    centre_cubes = explode_nearby_cubes(
        centres, point(), search_radius_m, side_m=2 * search_radius_m
    )
    cubes = centre_cubes.select(*CUBE_COLUMNS, lit(True).alias(name)).distinct()
    indexed_points = with_cube(points, point(), side_m=2 * search_radius_m)
    flagged = indexed_points.join(
        broadcast_if_small(cubes, sized_like=centres), list(CUBE_COLUMNS), "left"
    )
    return flagged.drop(*CUBE_COLUMNS).fillna(False, name)


def join_within(
    points: DataFrame, centres: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join points to centres that match on the ``on`` keys and are at most ``radius_m`` away.

    Both sides need a valid longitude and latitude. The result has the point's columns, the centre's
    non-coordinate columns, and ``distance_m``. ``points`` may be a streaming DataFrame.
    """
    if radius_m < 0:
        raise ValueError("the radius cannot be negative")
    search_radius_m = radius_m + TIE_TOLERANCE_M
    centre = point("_centre_lon", "_centre_lat")
    renamed = centres.withColumnsRenamed(
        {"longitude": "_centre_lon", "latitude": "_centre_lat"}
    )
    centre_cubes = explode_nearby_cubes(
        renamed, centre, search_radius_m, side_m=2 * search_radius_m
    )
    return (
        with_cube(points, point(), side_m=2 * search_radius_m)
        .join(
            broadcast_if_small(centre_cubes, sized_like=centres), [*CUBE_COLUMNS, *on]
        )
        .withColumn("distance_m", distance_m(centre, point()))
        .filter(col("distance_m") <= radius_m)
        .drop(*CUBE_COLUMNS, "_centre_lon", "_centre_lat")
    )
