"""Simplifies a ring to the fewest vertices that approximate it within a tolerance.

A *shortcut* is a segment between two vertices that passes within the tolerance of all intermediate
vertices. The result is a shortest path of shortcuts (Imai and Iri, 1988). Shortcuts are found by
narrowing a cone of feasible directions from each end (Chan and Chin, 1996).
"""

import numpy as np

MIN_VERTICES = 4


def kept_positions(lon: np.ndarray, lat: np.ndarray, tolerance: float) -> list[int]:
    """Return the 1-based positions of the vertices to keep.

    Both endpoints are always kept, and at least four vertices if the ring has that many.
    """
    n_vertices = len(lon)
    if n_vertices <= MIN_VERTICES:
        return list(range(1, n_vertices + 1))
    # The margin keeps floating-point error from pushing a dropped vertex over the tolerance.
    ring = lon + 1j * lat
    tolerance = tolerance * (1 - 1e-9)
    forward = _rays_within_tolerance(ring, tolerance)
    backward = _rays_within_tolerance(ring[::-1], tolerance)[::-1]
    max_span = min(forward.shape[1], backward.shape[1])

    def find_shortcut_starts(end: int) -> np.ndarray:
        skip_counts = np.flatnonzero(backward[end, :max_span])
        starts = end - 1 - skip_counts
        return starts[forward[starts, skip_counts]]

    # ``hops`` is the shortest path length to a vertex; ``indirect_hops`` requires two hops or more.
    hops = np.full(n_vertices, n_vertices)
    indirect_hops = np.full(n_vertices, n_vertices)
    predecessor = np.zeros(n_vertices, dtype=int)
    for end in range(1, n_vertices - 1):
        starts = find_shortcut_starts(end)
        predecessor[end] = starts[hops[starts].argmin()]
        indirect_hops[end] = hops[predecessor[end]] + 1
        hops[end] = 1 if starts[-1] == 0 else indirect_hops[end]

    starts = find_shortcut_starts(n_vertices - 1)
    penultimate = starts[indirect_hops[starts].argmin()]
    path = [n_vertices - 1, penultimate, predecessor[penultimate]]
    while hops[path[-1]] > 1:
        path.append(predecessor[path[-1]])
    return [1, *(int(vertex) + 1 for vertex in reversed(path))]


def _rays_within_tolerance(ring: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a mask of the rays that pass within the tolerance of all vertices they skip.

    Entry [i, k] is for the ray from vertex i through vertex i + k + 1, which skips k vertices.
    """
    n_vertices = len(ring)
    starts = np.arange(n_vertices - 1)
    # Each cone spans the angles from low to high about its axis. An axis of 0 means unconstrained.
    axis = np.zeros(n_vertices - 1, dtype=complex)
    low = np.full(n_vertices - 1, -np.pi)
    high = np.full(n_vertices - 1, np.pi)
    columns = []
    while len(starts):
        step = len(columns) + 1
        direction = ring[starts + step] - ring[starts]
        length = np.abs(direction)
        is_unconstrained = axis == 0
        angle = np.where(is_unconstrained, 0, np.angle(direction * axis.conj()))
        columns.append(np.zeros(n_vertices, dtype=bool))
        columns[-1][starts] = is_unconstrained | (
            (length > 0) & (low <= angle) & (angle <= high)
        )

        is_far = length > tolerance
        half_angle = np.where(
            is_far, np.arcsin(tolerance / np.maximum(length, tolerance)), np.inf
        )
        axis = np.where(is_unconstrained & is_far, direction, axis)
        low = np.maximum(low, angle - half_angle)
        high = np.minimum(high, angle + half_angle)
        is_active = (low <= high) & (starts + step < n_vertices - 1)
        starts = starts[is_active]
        axis = axis[is_active]
        low = low[is_active]
        high = high[is_active]
    return np.column_stack(columns)
