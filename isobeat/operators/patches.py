"""Connected-component labelling of grid cells in a fixed number of passes, for any component size.

Adjacent cells are first merged within small tiles. A component can only extend beyond a tile
through its border, so each later pass processes just the border cells, in tiles 32 times as wide.
The last tile spans the whole grid. No task processes more than a few million cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor

from isobeat.kernels.graphs import merge_touching
from isobeat.storage.scratch import materialize

# Exclusive upper bound on the absolute value of a cell coordinate.
GRID_LIMIT = 2**16

_TILE_WIDTHS = (2**7, 2**12, 2 * GRID_LIMIT)
_COLUMN_STEP = 4 * GRID_LIMIT


def label_connected_cells(cells: DataFrame) -> DataFrame:
    """Add a component ID, ``patch``, shared by distinct cells connected at a side or a corner.

    Cells are identified by ``cell_x`` and ``cell_y``. The input is read twice, so it should be
    cheap to recompute.
    """
    x = col("cell_x") + GRID_LIMIT
    y = col("cell_y") + GRID_LIMIT
    cell_id = (x.cast("long") * _COLUMN_STEP + y).alias("cell")
    labelled = cells.withColumn("patch", cell_id)
    prev_width = 1
    for width in _TILE_WIDTHS:
        border_cells = labelled.filter(
            _is_on_tile_border(x, prev_width) | _is_on_tile_border(y, prev_width)
        )
        tile_cols = [floor(x / width).alias("tile_x"), floor(y / width).alias("tile_y")]
        label_mapping = (
            border_cells.select(*tile_cols, cell_id, "patch")
            .groupBy("tile_x", "tile_y")
            .applyInArrow(
                lambda tile: merge_touching(tile, _COLUMN_STEP),
                "patch long, merged long",
            )
        )
        component_id = coalesce("merged", "patch").alias("patch")
        labelled = materialize(
            labelled.join(label_mapping, "patch", "left").select(
                *cells.columns, component_id
            )
        )
        prev_width = width
    return labelled


def _is_on_tile_border(coordinate: Column, width: int) -> Column:
    return (coordinate % width).isin(0, width - 1)
