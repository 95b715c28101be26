"""Kernels for bounded subgraphs: connected components of grid cells, and neighbour smoothing."""

import numpy as np
import pyarrow as pa


def merge_touching(cells: pa.Table, column_step: int) -> pa.Table:
    """Map each ``patch`` to the smallest patch id connected to it through adjacent cells.

    A ``cell`` id increases by 1 to the north and by ``column_step`` to the east. Only patches
    that merge into a smaller id are returned.
    """
    cells = cells.sort_by("cell")
    cell_ids = cells["cell"].to_numpy()
    patches, patch_idx = np.unique(cells["patch"].to_numpy(), return_inverse=True)

    offsets = np.array([1, column_step - 1, column_step, column_step + 1])
    neighbour_ids = cell_ids[:, None] + offsets
    neighbour_idx = np.minimum(
        np.searchsorted(cell_ids, neighbour_ids), len(cell_ids) - 1
    )
    has_neighbour = cell_ids[neighbour_idx] == neighbour_ids
    edges = np.array(
        [
            patch_idx[np.nonzero(has_neighbour)[0]],
            patch_idx[neighbour_idx[has_neighbour]],
        ]
    )

    root = np.arange(len(patches))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_merged = patches[root] != patches
    return pa.table({"patch": patches[is_merged], "merged": patches[root][is_merged]})


def blend_until_settled(nodes: pa.Table, own_weight: float, sweeps: int) -> pa.Table:
    """Add ``smoothed``: each ``node``'s ``value``, iteratively averaged with its ``neighbours``."""
    nodes = nodes.sort_by("node").combine_chunks()
    values = nodes["value"].to_numpy()
    neighbours = nodes["neighbours"].chunk(0)
    degree = neighbours.value_lengths().to_numpy()
    src_idx = np.repeat(np.arange(len(values)), degree)
    dst_idx = np.searchsorted(nodes["node"].to_numpy(), neighbours.flatten().to_numpy())

    smoothed = values
    for _ in range(sweeps):
        neighbour_mean = np.bincount(
            src_idx, smoothed[dst_idx], len(values)
        ) / np.maximum(degree, 1)
        smoothed = np.where(
            degree > 0, own_weight * values + (1 - own_weight) * neighbour_mean, values
        )
    return nodes.append_column("smoothed", pa.array(smoothed))
