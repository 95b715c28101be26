"""Brute-force reference implementations used to verify the operators."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np

EARTH_RADIUS_M = 6_371_008.8


def great_circle_m(a, b):
    delta_lon = math.radians(b[0] - a[0])
    delta_lat = math.radians(b[1] - a[1])
    cos_lat_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(haversine)))


def edges(shape, numeric_type=float):
    for polygon in shape or []:
        for ring in polygon:
            yield from pairwise(
                (numeric_type(v["lon"]), numeric_type(v["lat"])) for v in ring
            )


def covers(shape, point):
    """Return whether a point is on a ring, or inside a polygon's shell and outside its holes."""
    polygon_locations = [
        [classify_point_in_ring(ring, point) for ring in polygon]
        for polygon in shape or []
    ]
    return any(
        "on" in locs or (locs[:1] == ["in"] and "in" not in locs[1:])
        for locs in polygon_locations
    )


def classify_point_in_ring(ring, point):
    """Classify a point by ray casting in exact arithmetic, casting north instead of east."""
    x, y = map(Fraction, point)
    crossings = 0
    for (x1, y1), (x2, y2) in edges([[ring]], Fraction):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return "on"
        crossings += (x1 > x) != (x2 > x) and y < y1 + (y2 - y1) * (x - x1) / (x2 - x1)
    return "in" if crossings % 2 else "out"


def shape_distance_m(shape, site):
    if covers(shape, site):
        return 0.0
    lon_scale = math.cos(math.radians(site[1]))
    distances = []
    for a, b in edges(shape):
        start = complex((a[0] - site[0]) * lon_scale, a[1] - site[1])
        segment = complex((b[0] - a[0]) * lon_scale, b[1] - a[1])
        fraction = min(1, max(0, (-start / segment).real)) if segment else 0
        closest_point = (
            a[0] + fraction * (b[0] - a[0]),
            a[1] + fraction * (b[1] - a[1]),
        )
        distances.append(great_circle_m(site, closest_point))
    return min(distances)


def find_nearest_site(point, sites):
    distances = {site: great_circle_m(point, site) for site in sites}
    tie_threshold_m = min(distances.values(), default=0) + 0.001
    return min(
        (site for site in sites if distances[site] <= tie_threshold_m),
        default=(None, None),
    )


def find_connected_cells(cells):
    """Return the connected components of cells that share an edge or corner (8-connectivity)."""
    unvisited, components = set(cells), set()
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            neighbours = {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbours
            component.extend(neighbours)
        components.add(frozenset(component))
    return components


def smoothed(values, graph_edges, self_weight):
    """Compute each node's smoothed value by solving the linear system directly."""
    index = {node: position for position, node in enumerate(values)}
    adjacency = np.zeros((len(index), len(index)))
    for node, neighbour in graph_edges:
        if node in index and neighbour in index:
            adjacency[index[node], index[neighbour]] = 1
    adjacency += np.diag(adjacency.sum(axis=1) == 0)
    coefficients = np.eye(len(index)) - (1 - self_weight) * adjacency / adjacency.sum(
        axis=1, keepdims=True
    )
    return dict(
        zip(
            values,
            np.linalg.solve(coefficients, self_weight * np.array([*values.values()])),
        )
    )


def max_distance_from_segment(line, start, end):
    """Return the max distance of complex-valued vertices ``start`` to ``end`` from their chord."""
    offsets = line[start : end + 1] - line[start]
    segment = line[end] - line[start]
    fractions = np.clip((offsets / segment).real, 0, 1) if segment else 0
    return np.abs(offsets - fractions * segment).max()
