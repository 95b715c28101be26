"""Nearest-neighbour search from a tile's points to its candidate sites."""

import numpy as np
import pyarrow as pa

from isobeat.functions.sphere import EARTH_RADIUS_M, TIE_TOLERANCE_M

_TIE_TOLERANCE_RADIANS = TIE_TOLERANCE_M / EARTH_RADIUS_M
_PAIRS_PER_BATCH = 16_384


def attach_nearest(points: pa.Table, sites: pa.Table, skip_own: bool) -> pa.Table:
    """Append the nearest site's columns to each point, or nulls if there is no such site."""
    sites = sites.sort_by(
        [("site_longitude", "ascending"), ("site_latitude", "ascending")]
    )
    nearest_idx = nearest_indexes(
        np.column_stack([points["longitude"], points["latitude"]]),
        np.column_stack([sites["site_longitude"], sites["site_latitude"]]),
        skip_own,
    )
    nearest_sites = sites.take(pa.array(nearest_idx, mask=nearest_idx < 0))
    for name in nearest_sites.column_names:
        if name not in points.column_names:
            points = points.append_column(name, nearest_sites[name])
    return points


def nearest_indexes(
    points: np.ndarray, sites: np.ndarray, skip_own: bool
) -> np.ndarray:
    """Return the nearest site's index for each (lon, lat) point, or -1. Ties go to the first site.

    The points are bisected recursively. For each partition, a site is pruned if its distance to the
    centre exceeds that of the nearest site by more than the partition's diameter.
    """
    nearest_idx = np.full(len(points), -1)
    point_xyz = _unit_vectors(points)
    site_xyz = _unit_vectors(sites)
    stack = (
        [(np.arange(len(points)), np.arange(len(sites)))]
        if len(points) and len(sites)
        else []
    )
    while stack:
        rows, candidates = stack.pop()
        xyz = point_xyz.take(rows, axis=1)
        low, high = xyz.min(axis=1), xyz.max(axis=1)
        centre = (low + high)[:, None] / 2
        centre_dist = np.sqrt(
            _squared_chords(centre, site_xyz.take(candidates, axis=1))[0]
        )
        # The site nearest the centre may be skipped as a self-match, so use the second nearest.
        rank = min(int(skip_own), len(candidates) - 1)
        max_dist = (
            np.partition(centre_dist, rank)[rank]
            + np.linalg.norm(high - low)
            + 2 * _TIE_TOLERANCE_RADIANS
        )
        candidates = candidates[centre_dist <= max_dist]

        if len(rows) > 1 and len(rows) * len(candidates) > _PAIRS_PER_BATCH:
            mid = len(rows) // 2
            partitioned = rows[np.argpartition(xyz[np.argmax(high - low)], mid)]
            stack += [(partitioned[:mid], candidates), (partitioned[mid:], candidates)]
            continue

        squared_chords = _squared_chords(xyz, site_xyz.take(candidates, axis=1))
        if skip_own:
            squared_chords[(points[rows, None] == sites[candidates]).all(axis=2)] = (
                np.inf
            )
        nearest_idx[rows] = _select_first_nearest(squared_chords, candidates)
    return nearest_idx


def _squared_chords(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    offsets = origins[:, :, None] - targets[:, None, :]
    return np.einsum("aij,aij->ij", offsets, offsets)


def _select_first_nearest(
    squared_chords: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    min_squared = squared_chords.min(axis=1)
    half_arc = np.arcsin(np.minimum(np.sqrt(min_squared) / 2, 1))
    tie_threshold = np.maximum(
        (2 * np.sin(half_arc + _TIE_TOLERANCE_RADIANS / 2)) ** 2, min_squared
    )
    first_idx = np.argmax(squared_chords <= tie_threshold[:, None], axis=1)
    return np.where(np.isfinite(min_squared), candidates[first_idx], -1)


def _unit_vectors(positions: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(positions.T)
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
