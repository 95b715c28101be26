"""Explode shapes into edge rows, since Spark uses codegen for rows but interprets array lambdas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, posexplode, when

from isobeat.functions.shapes import Edge, edge_strip_area_km2, vertex_pairs

# Zero-based indices of a ring within its shape. Ring 0 of a polygon is its exterior ring.
RING_COLUMNS = ("polygon_no", "ring_no")


def explode_rings(shapes_df: DataFrame, key: str) -> DataFrame:
    """Explode ``shape`` into one row per ``ring``, with the shape's key and the ring's indices."""
    polygons_df = shapes_df.select(
        key, posexplode("shape").alias("polygon_no", "polygon")
    )
    return polygons_df.select(
        key, "polygon_no", posexplode("polygon").alias("ring_no", "ring")
    )


def explode_edges(df: DataFrame, vertices_col: str) -> DataFrame:
    """Explode ``vertices_col`` into one row per edge, replacing it with the ``Edge`` columns."""
    other_cols = [column for column in df.columns if column != vertices_col]
    pairs_df = df.select(*other_cols, inline(vertex_pairs(col(vertices_col))))
    start, end = col("start"), col("end")
    is_northward = start["lat"] <= end["lat"]
    south = when(is_northward, start).otherwise(end)
    north = when(is_northward, end).otherwise(start)
    edge = Edge(south["lon"], south["lat"], north["lon"], north["lat"])
    return pairs_df.withColumns(edge._asdict()).drop("start", "end")


def compute_surface_areas(shapes_df: DataFrame, key: str) -> DataFrame:
    """Compute the ellipsoidal ``area_km2``, excluding holes, of each ``shape`` that has edges."""
    ring_areas_df = (
        explode_rings(shapes_df, key)
        .select(key, *RING_COLUMNS, inline(vertex_pairs(col("ring"))))
        .groupBy(key, *RING_COLUMNS)
        .agg(F.abs(F.sum(edge_strip_area_km2(col("start"), col("end")))).alias("km2"))
    )
    signed_area = when(col("ring_no") == 0, col("km2")).otherwise(-col("km2"))
    return ring_areas_df.groupBy(key).agg(F.sum(signed_area).alias("area_km2"))
