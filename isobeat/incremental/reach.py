"""Bounding box pushdown filters for the stored incidents that may fall in given area-months."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, ntile

from isobeat.functions.months import BASE_YEAR, PLAUSIBLE_YEARS
from isobeat.functions.shapes import bounds, vertices
from isobeat.operators.sequences import consecutive_run_id
from isobeat.warehouse.layout import spatial_sort_keys

# More boxes would be more selective, but make the predicate too large for the JVM to compile.
MAX_BOXES = 8
MAX_COLLECTED_BOXES = 256


class Box(NamedTuple):
    """A bounding box over ``date_id``, longitude and latitude, with inclusive bounds."""

    min_date: int
    min_lon: float
    min_lat: float
    max_date: int
    max_lon: float
    max_lat: float

    def around(self, other: "Box") -> "Box":
        """Return the smallest box that contains both this box and ``other``."""
        return Box(*map(min, self[:3], other[:3]), *map(max, self[3:], other[3:]))

    @property
    def volume(self) -> float:
        """The number of months multiplied by the area in square degrees."""
        months = self.max_date - self.min_date + 1
        return months * (self.max_lon - self.min_lon) * (self.max_lat - self.min_lat)

    def holds_row(self) -> Column:
        """Return a predicate matching the stored clean incidents inside this box.

        The predicate is written to allow partition pruning and page skipping.
        """
        min_year, max_year = (
            (date_id - 1) // 12 + BASE_YEAR
            for date_id in (self.min_date, self.max_date)
        )
        partition_filter = col("filing_year").between(min_year, max_year)
        if min_year < PLAUSIBLE_YEARS[0] or max_year > PLAUSIBLE_YEARS[1]:
            partition_filter |= isnull("filing_year")
        return (
            partition_filter
            & col("date_id").between(self.min_date, self.max_date)
            & col("longitude").between(self.min_lon, self.max_lon)
            & col("latitude").between(self.min_lat, self.max_lat)
        )


def covering_boxes(area_months: DataFrame, areas: DataFrame) -> list[Box]:
    """Return up to ``MAX_BOXES`` boxes covering each area's ``shape`` in all its distinct months.

    Starts with one box per area and run of consecutive months. Spark merges neighbouring boxes down
    to a fixed limit, so the data collected to the driver is bounded for any number of areas.
    """
    date_ranges = (
        area_months.withColumn("run", consecutive_run_id(["boundary_id"], "date_id"))
        .groupBy("boundary_id", "run")
        .agg(F.min("date_id").alias("min_date"), F.max("date_id").alias("max_date"))
    )
    extents = areas.withColumns(bounds(vertices(col("shape")))).dropna(subset="min_lon")
    sort_keys = [
        "min_date",
        "max_date",
        *spatial_sort_keys(col("min_lon"), col("min_lat")),
    ]
    bound_aggs = [*map(F.min, Box._fields[:3]), *map(F.max, Box._fields[3:])]
    groups = (
        date_ranges.join(extents, "boundary_id")
        .withColumn(
            "group", ntile(MAX_COLLECTED_BOXES).over(Window.orderBy(*sort_keys))
        )
        .groupBy("group")
        .agg(*bound_aggs)
    )
    return merge_boxes([Box(*row[1:]) for row in sorted(groups.collect())], MAX_BOXES)


def merge_boxes(boxes: Sequence[Box], max_boxes: int) -> list[Box]:
    """Merge the consecutive pair that adds the least volume until at most ``max_boxes`` remain."""
    boxes = list(boxes)
    while len(boxes) > max_boxes:
        merge_costs = [
            a.around(b).volume - a.volume - b.volume for a, b in pairwise(boxes)
        ]
        best_index = merge_costs.index(min(merge_costs))
        boxes[best_index : best_index + 2] = [
            boxes[best_index].around(boxes[best_index + 1])
        ]
    return boxes


def filter_within_boxes(incidents: DataFrame, boxes: Sequence[Box]) -> DataFrame:
    """Filter stored clean incidents to those inside at least one of the boxes."""
    return incidents.filter(reduce(or_, (box.holds_row() for box in boxes), lit(False)))
