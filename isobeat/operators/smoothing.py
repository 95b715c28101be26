"""Graph smoothing: solves for the unique fixed point at which each node's value is a weighted
average of its own raw value and the mean of its neighbours' smoothed values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_list, sort_array
from pyspark.sql.types import DoubleType, StructType

from isobeat.kernels.graphs import blend_until_settled
from isobeat.storage.scratch import materialize

MAX_ERROR = 1e-11


def smooth_over_links(
    node_values: DataFrame, links: DataFrame, own_weight: float
) -> DataFrame:
    """Add ``neighbour_count`` and ``smoothed`` to rows of ``layer``, ``node`` and ``value``.

    ``links`` is an edge list of ``node`` and ``neighbour``. Each layer is smoothed independently,
    over the nodes that have a value in it. Isolated nodes keep their value.

    Each iteration reduces the error by a known factor, so the iteration count is computed up front.
    Each layer runs in a single task, which suits fixed-size graphs such as area adjacency.
    """
    if not 0 < own_weight < 1:
        raise ValueError("own_weight must lie between 0 and 1")
    valid_neighbours = node_values.select("layer", col("node").alias("neighbour"))
    nodes = materialize(
        node_values.join(
            links.join(valid_neighbours, "neighbour"), ["layer", "node"], "left"
        )
        .groupBy("layer", "node", "value")
        .agg(sort_array(collect_list("neighbour")).alias("neighbours"))
    )
    value_range = nodes.agg(F.max("value") - F.min("value")).first()[0] or 0
    iterations = math.ceil(
        math.log(MAX_ERROR / max(value_range, MAX_ERROR), 1 - own_weight)
    )
    smoothed = nodes.groupBy("layer").applyInArrow(
        lambda layer: blend_until_settled(layer, own_weight, iterations),
        StructType(list(nodes.schema)).add("smoothed", DoubleType()),
    )
    neighbour_count = array_size("neighbours").cast("long").alias("neighbour_count")
    return smoothed.select("layer", "node", "value", neighbour_count, "smoothed")
