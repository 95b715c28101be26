"""Point-in-polygon join, implemented as an equi-join on grid cells.

Shapes are indexed on a grid. Each cell lists the rings that overlap it, keeping only the edges
that touch the cell. A point joins to a single cell and is tested against those edges, so the
cost per point is independent of shape size and there are no duplicate matches.

Containment uses ray casting: count the ring edges crossed by an eastward ray. Because rings are
closed, edges beyond the cell's grid column are not needed. They form chains that start and end
with an *exit*, an edge that leaves the column to the east, and the ray crosses a chain an odd
number of times if and only if exactly one of its ends lies north of the ray. Counting the exits
whose eastern endpoint is north of the point therefore gives the same parity. Exits that touch the
cell are tested per point, while the count of those entirely north of it is precomputed.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    sequence,
    struct,
    when,
)

from isobeat.functions.shapes import Edge, bounds, ray_crossings, rings
from isobeat.functions.sphere import is_valid_position, point
from isobeat.operators.edges import RING_COLUMNS, explode_rings, explode_edges
from isobeat.operators.joins import repartition_for_parallelism, repartition_if_small
from isobeat.storage.scratch import materialize

# An index entry is an edge in a cell or an interior cell of a shape, and takes about 100 bytes.
MAX_BROADCAST_ENTRIES = 5_000_000
ENTRIES_PER_EDGE = 3
MIN_ENTRIES = 10_000

# Halving the cell size quadruples the cell count and halves the edges tested per point, so the
# optimal entry count scales with point_bytes ** (2/3). This coefficient is empirical.
ENTRIES_FOR_POINTS = 6

_CELL_COLUMNS = ["_cell_x", "_cell_y"]
_RESOLUTIONS = [2.0**exponent for exponent in range(16, -9, -1)]


@dataclass(frozen=True)
class ShapeGrid:
    """Grid index of shapes, for joining with any number of rows with a longitude and latitude.

    A shape covers a point that lies on any of its rings, or inside the exterior ring of one of
    its polygons and outside that polygon's holes.
    """

    cells: DataFrame
    key: str
    cells_per_degree: float
    max_entries: float

    @classmethod
    def of(
        cls,
        shapes_df: DataFrame,
        key: str,
        point_bytes: int = 0,
        cells_per_degree: float | None = None,
    ) -> "ShapeGrid":
        """Index the ``shape`` column, by default at a resolution suited to ``point_bytes``."""
        extent = _Extent.of(shapes_df)
        resolution = cells_per_degree or extent.best_resolution(point_bytes)
        return cls(
            _split_into_cells(shapes_df, key, resolution),
            key,
            resolution,
            extent.max_entries(resolution),
        )

    def materialized(self) -> "ShapeGrid":
        """Return a materialized copy of the grid for reuse across jobs or micro-batches."""
        return replace(self, cells=materialize(self.cells))

    def join(self, points_df: DataFrame) -> DataFrame:
        """Return one row per point and covering shape, with the shape's key added."""
        # With a plain explode, Spark infers a non-empty filter and tests every point twice.
        exploded_df = self.with_keys(points_df, "_keys").withColumn(
            self.key, explode_outer("_keys")
        )
        return exploded_df.filter(isnotnull(self.key)).drop("_keys")

    def with_keys(self, points_df: DataFrame, name: str) -> DataFrame:
        """Add an array column of the keys of the shapes covering each row, empty if none do."""
        shape_keys = coalesce("_certain", self._covering_keys(), array())
        return self._with_cell(points_df).select(
            *points_df.columns, shape_keys.alias(name)
        )

    def _with_cell(self, points_df: DataFrame) -> DataFrame:
        position = point()
        is_valid = is_valid_position(position)
        cell_indices = [
            when(is_valid, _cell_index(degrees, self.cells_per_degree))
            for degrees in position
        ]
        cells_df = (
            broadcast(self.cells)
            if self.max_entries <= MAX_BROADCAST_ENTRIES
            else self.cells
        )
        indexed_df = repartition_if_small(points_df).withColumns(
            dict(zip(_CELL_COLUMNS, cell_indices))
        )
        return indexed_df.join(cells_df, _CELL_COLUMNS, "left")

    def _covering_keys(self) -> Column:
        position = point()

        def add_crossings(acc: Column, edge: Column) -> Column:
            exits_north = (edge["exit_lat"] > position.lat).cast("int")
            return acc + exits_north + ray_crossings(Edge.of_struct(edge), position)

        def check_crossings(
            ring: Column, predicate: Callable[[Column], Column]
        ) -> Column:
            """Apply ``predicate`` to the crossing count, which is null for a point on the ring."""
            return aggregate(ring["edges"], ring["parity"], add_crossings, predicate)

        def covers_point(ring: Column) -> Column:
            def is_enclosing_hole(other_ring: Column) -> Column:
                is_polygon_hole = other_ring["is_hole"] & (
                    other_ring["polygon"] == ring["polygon"]
                )
                return is_polygon_hole & check_crossings(other_ring, _is_odd)

            outside_holes = ~ring["is_hole"] & ~exists("_rings", is_enclosing_hole)
            return check_crossings(
                ring, lambda count: isnull(count) | (_is_odd(count) & outside_holes)
            )

        return array_distinct(F.filter("_rings", covers_point)["polygon"][self.key])


@dataclass(frozen=True)
class _Extent:
    """Totals, in degrees, over the bounding boxes of all rings and all edges."""

    boxes: int
    half_perimeter: float
    surface: float

    @classmethod
    def of(cls, shapes_df: DataFrame) -> "_Extent":
        rings_df = shapes_df.select(explode(rings(col("shape"))).alias("ring"))
        ring_boxes_df = rings_df.select(*bounds(col("ring")).values())
        x1, y1, x2, y2 = Edge.of_columns()
        width, height = F.abs(x2 - x1), y2 - y1
        boxes_df = explode_edges(rings_df, "ring").union(ring_boxes_df)
        totals = boxes_df.agg(
            F.count("*"), F.sum(width + height), F.sum(width * height)
        ).first()
        return cls(*(total or 0 for total in totals))

    def expected_entries(self, resolution: float) -> float:
        return (
            self.boxes + self.half_perimeter * resolution + self.surface * resolution**2
        )

    def max_entries(self, resolution: float) -> float:
        """Return an upper bound on entries: a w-by-h box touches at most (w + 2)(h + 2) cells."""
        return (
            4 * self.boxes
            + 2 * self.half_perimeter * resolution
            + self.surface * resolution**2
        )

    def best_resolution(self, point_bytes: int) -> float:
        """Return the finest resolution within the entry budget.

        The budget is a few entries per edge, or more if ``point_bytes`` justifies a larger index
        and that index can still be broadcast.
        """
        base_budget = max(ENTRIES_PER_EDGE * self.boxes, MIN_ENTRIES)
        broadcast_budget = max(ENTRIES_FOR_POINTS * point_bytes ** (2 / 3), base_budget)
        for resolution in _RESOLUTIONS:
            can_broadcast = self.max_entries(resolution) <= MAX_BROADCAST_ENTRIES
            if self.expected_entries(resolution) <= (
                broadcast_budget if can_broadcast else base_budget
            ):
                return resolution
        return _RESOLUTIONS[-1]


def _cell_index(degrees: Column, resolution: float) -> Column:
    return floor(degrees * resolution).cast("int")


def _is_odd(count: Column) -> Column:
    return count % 2 == 1


def _split_into_cells(shapes_df: DataFrame, key: str, resolution: float) -> DataFrame:
    """Return one row per cell, with each ring's polygon, parity and local edges in ``_rings``.

    Most cells lie entirely inside one exterior ring and store only the shape key, in ``_certain``.
    """
    grid_row = col("_row")
    is_hole = col("ring_no") > 0
    north_to_south = Window.partitionBy("_cell_x", key, *RING_COLUMNS).orderBy(
        grid_row.desc()
    )
    parity = (F.sum("exits").over(north_to_south) - col("exits")) % 2
    # With odd parity, the cells without edges up to the next border cell lie inside the ring.
    last_grid_row = when(parity == 1, lag(grid_row).over(north_to_south) - 1).otherwise(
        grid_row
    )
    cells_df = (
        _border_cells(shapes_df, key, resolution)
        .withColumns({"parity": parity.cast("int"), "_last_row": last_grid_row})
        .withColumn("_cell_y", explode(sequence(grid_row, "_last_row")))
    )

    is_border = col("_cell_y") == grid_row
    ring = struct(
        struct(key, "polygon_no").alias("polygon"),
        is_hole.alias("is_hole"),
        "parity",
        when(is_border, col("edges")).otherwise(array()).alias("edges"),
    )
    is_interior = (F.count("*") == 1) & ~bool_or(is_border | is_hole)
    return cells_df.groupBy(*_CELL_COLUMNS).agg(
        when(is_interior, collect_list(ring)["polygon"][key]).alias("_certain"),
        when(~is_interior, collect_list(ring)).alias("_rings"),
    )


def _border_cells(shapes_df: DataFrame, key: str, resolution: float) -> DataFrame:
    """Collect each ring's edges per cell, and count the exits that start in the cell's grid row."""
    rings_df = explode_rings(shapes_df, key)
    x1, y1, x2, y2 = Edge.of_columns()
    west = _cell_index(least(x1, x2), resolution)
    east = _cell_index(greatest(x1, x2), resolution)
    south = _cell_index(y1, resolution)
    north = _cell_index(y2, resolution)
    is_exit = col("_cell_x") < east
    exit_lat = when(~is_exit, float("-inf")).when(x1 > x2, y1).otherwise(y2)
    edges_df = explode_edges(rings_df, "ring").withColumn(
        "_cell_x", explode(sequence(west, east))
    )
    # Shuffle once by grid column; all downstream steps reuse this partitioning.
    return (
        repartition_for_parallelism(edges_df, "_cell_x")
        .withColumn("_row", explode(sequence(south, north)))
        .groupBy("_cell_x", key, *RING_COLUMNS, "_row")
        .agg(
            collect_list(struct(x1, y1, x2, y2, exit_lat.alias("exit_lat"))).alias(
                "edges"
            ),
            count_if(is_exit & (col("_row") == south)).alias("exits"),
        )
    )
