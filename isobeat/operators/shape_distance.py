"""Shape-to-site distances and nearest-neighbour search.

A site is a distinct longitude/latitude pair. Its distance is 0 if the shape covers it, otherwise
the distance to the nearest edge. Distance bounds prune most sites and edges, but never one that
could be the nearest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    hypot,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from isobeat.functions.numbers import square
from isobeat.functions.shapes import (
    Edge,
    bounds,
    haversine_to_edge,
    ray_crossings,
    vertices,
)
from isobeat.functions.sphere import (
    EARTH_RADIUS_M,
    METRES_PER_DEGREE,
    POSITION_COLUMNS,
    TIE_TOLERANCE_M,
    Point,
    distance_m,
    enclosing_circle,
    haversine_to_m,
    point,
    unit_vector,
)
from isobeat.operators.edges import RING_COLUMNS, explode_rings, explode_edges
from isobeat.operators.joins import (
    broadcast_if_small,
    cross_join_axis,
    repartition_for_parallelism,
)
from isobeat.operators.proximity import CUBE_COLUMNS, with_cube, explode_nearby_cubes
from isobeat.storage.scratch import materialize

EDGES_PER_CHUNK = 16

# Cube sizes range from 1 km to more than twice the Earth's diameter.
_CUBE_SIDES_M = [1000.0 * 4**level for level in range(9)]


def find_candidate_sites(
    shapes: DataFrame, sites: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return distinct (shape key, site) candidates that include all nearest sites and ties.

    With ``by``, the guarantee holds within each group of sites, such as those active in one month.

    Sites are indexed on a multi-resolution cube grid. One site from each cube around a vertex of
    the shape gives an upper bound on the nearest distance, and the cubes within that radius supply
    the candidates. Cost therefore scales with local site density, not the total number of sites.
    Both joins are lookups against the shapes' cubes, so the indexed sites are not shuffled.
    """
    sides = explode(lit(_CUBE_SIDES_M))
    side = col("_side")
    cube_keys = ["_side", *CUBE_COLUMNS]
    anchor = point("anchor_lon", "anchor_lat")
    centre = point("centre_lon", "centre_lat")
    shape_bounds = _compute_chunk_bounds(
        shapes.select(key, vertices(col("shape")).alias("line"))
    )
    indexed_sites = with_cube(
        sites.select(*by, *POSITION_COLUMNS, sides.alias("_side")), point(), side
    )

    probes = explode_nearby_cubes(
        shape_bounds.withColumn("_side", sides), anchor, side / 2, side
    )
    probes = broadcast_if_small(probes, sized_like=shapes)
    samples = (
        indexed_sites.join(probes, cube_keys, "left_semi")
        .groupBy(*cube_keys, *by)
        .agg(F.min(struct(*POSITION_COLUMNS)).alias("sample"))
    )
    sample_distance = distance_m(anchor, point("sample.longitude", "sample.latitude"))
    radius_bound = sample_distance + col("slack_m") + col("radius_m")
    search_radii = samples.join(probes, cube_keys).groupBy(key, *centre, *by)
    search_radii = search_radii.agg(F.min(radius_bound).alias("reach_m"))

    search_radius = col("reach_m")
    min_side = array_min(
        F.filter(lit(_CUBE_SIDES_M), lambda size: size >= search_radius)
    )
    with_side = search_radii.withColumn(
        "_side", coalesce(min_side, lit(_CUBE_SIDES_M[-1]))
    )
    search_cubes = explode_nearby_cubes(with_side, centre, search_radius, side)
    # Without groups there are at most 27 cubes per shape; with groups, materialize to get the size.
    if by:
        search_cubes = broadcast_if_small(materialize(search_cubes))
    else:
        search_cubes = broadcast_if_small(search_cubes, sized_like=shapes)
    pairs = indexed_sites.join(search_cubes, [*cube_keys, *by]).filter(
        distance_m(centre, point()) <= search_radius
    )
    return (
        pairs.select(key, *POSITION_COLUMNS).distinct()
        if by
        else pairs.select(key, *POSITION_COLUMNS)
    )


def compute_pair_distances(pairs: DataFrame, shapes: DataFrame, key: str) -> DataFrame:
    """Add ``is_inside`` and ``distance_m`` to distinct (shape key, site) pairs."""
    return _compute_distances(_repartition_by_hash(pairs), shapes, key)


def compute_all_distances(sites: DataFrame, shapes: DataFrame, key: str) -> DataFrame:
    """Like ``compute_pair_distances``, for every shape and site. Only the sites are shuffled."""
    return _compute_distances(
        cross_join_axis(_repartition_by_hash(sites), shapes, key), shapes, key
    )


def keep_closest(distances: DataFrame, *keys: str) -> DataFrame:
    """Return the rows with the smallest ``distance_m`` in each group, including ties.

    Uses an aggregate and a join instead of a window, as one group can hold a large share of all sites.
    """
    grouped = distances.groupBy(*(col(key).alias(f"_{key}") for key in keys))
    thresholds = grouped.agg((F.min("distance_m") + TIE_TOLERANCE_M).alias("_limit"))
    key_conditions = [col(key) == col(f"_{key}") for key in keys]
    return distances.join(
        thresholds, [*key_conditions, col("distance_m") <= col("_limit")], "left_semi"
    )


def _repartition_by_hash(df: DataFrame) -> DataFrame:
    """Repartition by row hash to shuffle only once; Spark does not reuse partitioning on doubles."""
    return repartition_for_parallelism(
        df.withColumn("_shard", xxhash64(*df.columns)), "_shard"
    )


def _compute_distances(pairs: DataFrame, shapes: DataFrame, key: str) -> DataFrame:
    """Compute containment and distance for sharded pairs. Shapes without edges produce no rows.

    Rings are split into short chunks. Edges are evaluated only in chunks that could be the nearest
    or that the site's point-in-polygon ray could cross.
    """
    pair_keys = ["_shard", key, *POSITION_COLUMNS]
    chunk_keys = [key, *RING_COLUMNS, "first_vertex"]
    site = point()
    chunks = _split_rings_into_chunks(shapes, key)
    centre, anchor = (
        _unit_vector_struct(point(f"{prefix}_lon", f"{prefix}_lat"))
        for prefix in ("centre", "anchor")
    )
    extent_cols = ["radius_m", "slack_m", "min_lat", "max_lat"]
    bounds_struct = struct(
        *chunk_keys[1:], centre.alias("centre"), anchor.alias("anchor"), *extent_cols
    )
    bounds_by_shape = (
        _compute_chunk_bounds(chunks)
        .groupBy(key)
        .agg(collect_list(bounds_struct).alias("bounds"))
    )

    def upper_bound_m(chunk: Column) -> Column:
        return _chord_m(col("site"), chunk["anchor"]) + chunk["slack_m"]

    def is_candidate(chunk: Column) -> Column:
        lower_bound_m = _chord_m(col("site"), chunk["centre"]) - chunk["radius_m"]
        return site.lat.between(chunk["min_lat"], chunk["max_lat"]) | (
            lower_bound_m <= col("best")
        )

    # explode(array(...)) stops Spark from recomputing the site vector and best bound for each chunk.
    candidate_chunks = (
        pairs.withColumn("site", explode(array(_unit_vector_struct(site))))
        .join(broadcast_if_small(bounds_by_shape, sized_like=shapes), key)
        .withColumn(
            "best", explode(array(array_min(transform("bounds", upper_bound_m))))
        )
        .select(*pair_keys, inline(F.filter("bounds", is_candidate)))
        .join(broadcast_if_small(chunks, sized_like=shapes), chunk_keys)
    )

    edge = Edge.of_columns()
    crossings = col("crossings")
    edge_metrics = explode_edges(
        candidate_chunks.select(*pair_keys, *RING_COLUMNS, "line"), "line"
    ).withColumns(
        {
            "crossings": ray_crossings(edge, site),
            "haversine": haversine_to_edge(edge, site),
        }
    )
    min_haversine = F.min("haversine").alias("haversine")
    by_ring = edge_metrics.groupBy(*pair_keys, *RING_COLUMNS).agg(
        min_haversine,
        bool_or(isnull(crossings)).alias("is_on"),
        (F.sum(crossings) % 2 == 1).alias("encloses"),
    )
    # A polygon contains the site if its exterior ring (ring 0) encloses it and no hole does.
    contains_site = F.max(when(col("encloses"), col("ring_no"))).eqNullSafe(0)
    by_polygon = by_ring.groupBy(*pair_keys, "polygon_no").agg(
        min_haversine, (bool_or("is_on") | contains_site).alias("covers")
    )
    is_inside = bool_or("covers")
    distances = by_polygon.groupBy(*pair_keys).agg(
        is_inside.alias("is_inside"),
        when(is_inside, 0.0)
        .otherwise(haversine_to_m(F.min("haversine")))
        .alias("distance_m"),
    )
    return distances.drop("_shard")


def _unit_vector_struct(position: Point) -> Column:
    return struct(
        *(value.alias(axis) for axis, value in zip("xyz", unit_vector(position)))
    )


def _chord_m(a: Column, b: Column) -> Column:
    """Return the chord distance in metres between two unit vectors; monotonic in arc length."""
    return sqrt(sum(square(a[axis] - b[axis]) for axis in "xyz")) * EARTH_RADIUS_M


def _split_rings_into_chunks(shapes: DataFrame, key: str) -> DataFrame:
    """Split each ring into consecutive chunks, with their vertices in ``line``."""
    edge_count = array_size("ring") - 1
    chunk_starts = sequence(lit(1), edge_count, lit(EDGES_PER_CHUNK))
    return (
        explode_rings(shapes, key)
        .filter(edge_count > 0)
        .withColumn("first_vertex", explode(chunk_starts))
        .withColumn("line", F.slice("ring", col("first_vertex"), EDGES_PER_CHUNK + 1))
        .drop("ring")
    )


def _compute_chunk_bounds(lines: DataFrame) -> DataFrame:
    """Replace the vertices in ``line`` with columns that bound the distance to its edges.

    All edges lie within ``radius_m`` of the centre. The first edge lies within ``slack_m`` of the
    anchor (the first vertex); ``slack_m`` also includes a tolerance for ties.
    """
    line = col("line")
    first, second = get(line, 0), get(line, 1)
    first_edge_deg = hypot(second["lon"] - first["lon"], second["lat"] - first["lat"])
    bbox = bounds(line)
    bounds_cols = {
        **enclosing_circle(*map(col, bbox)),
        "anchor_lon": first["lon"],
        "anchor_lat": first["lat"],
        "slack_m": first_edge_deg * METRES_PER_DEGREE + 2 * TIE_TOLERANCE_M,
    }
    return (
        lines.filter(isnotnull(second))
        .withColumns(bbox)
        .withColumns(bounds_cols)
        .drop("line")
    )
