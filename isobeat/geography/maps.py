"""Map layers for the dashboard."""

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    element_at,
    least,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from isobeat.concurrency import map_concurrently
from isobeat.functions.shapes import has_vertices
from isobeat.functions.sphere import POSITION_COLUMNS, point
from isobeat.functions.wkt import point_wkt, shape_wkt
from isobeat.kernels.simplify import kept_positions
from isobeat.operators.edges import RING_COLUMNS, explode_rings
from isobeat.operators.frames import union_with_source
from isobeat.operators.joins import repartition_for_parallelism
from isobeat.operators.ranking import sample_per_group
from isobeat.sources.delimited import CSV_OPTIONS, read_delimited
from isobeat.storage.files import Location
from isobeat.storage.scratch import materialize
from isobeat.warehouse.marts import AREA_CRIME_TYPE_KEYS
from isobeat.warehouse.model import Warehouse


def export_map_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export area shapes and fact locations as WKT, with their fact counts.

    Each layer is written to the unversioned directory ``export/<layer>_layer``, which contains
    only the latest export. The previous export is archived under ``export/_replaced``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = warehouse.fact_counts(*POSITION_COLUMNS)
    total = F.sum("crime_count").alias("crime_count")
    shapes = warehouse.read("dim_boundary").filter(has_vertices(col("shape")))
    areas = shapes.join(
        counts.groupBy("boundary_id").agg(total), "boundary_id", "left"
    ).select(
        "boundary_id",
        shape_wkt(col("shape")).alias("wkt"),
        zeroifnull("crime_count").alias("crime_count"),
    )
    points = counts.groupBy("boundary_id", point_wkt(point()).alias("wkt")).agg(total)
    layers = {"area": areas, "point": points}

    def export(layer: str) -> DataFrame:
        base_dir = f"{warehouse.output_dir}/export"
        name = f"{layer}_layer"
        staging_path = f"{base_dir}/_drafts/{uuid.uuid4().hex}"
        target_path = f"{base_dir}/{name}"
        layers[layer].write.save(staging_path, **CSV_OPTIONS)
        if Location(spark, target_path).exists():
            Location(spark, target_path).move_to(
                f"{base_dir}/_replaced/{name}-{uuid.uuid4().hex}"
            )
        Location(spark, staging_path).move_to(target_path)
        return read_delimited(spark, target_path, layers[layer].schema)

    return union_with_source(
        dict(zip(layers, map_concurrently(spark, export, layers))), "layer"
    )


def stratified_map_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified random sample of up to ``size`` facts per area and crime type.

    Weights sum to each stratum's row count. The sample is deterministic for a given seed and set
    of facts, regardless of row order or file layout.
    """
    counts = Warehouse(spark, data_dir, output_dir).fact_counts(
        "crime_type", *POSITION_COLUMNS
    )
    strata = counts.groupBy(*AREA_CRIME_TYPE_KEYS).agg(
        F.sum("crime_count").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return (
        sample_per_group(counts, AREA_CRIME_TYPE_KEYS, "crime_count", size, seed)
        .join(strata, AREA_CRIME_TYPE_KEYS)
        .withColumns({"draw_no": col("position"), "weight": weight})
        .select(
            *AREA_CRIME_TYPE_KEYS,
            "draw_no",
            "stratum_rows",
            "weight",
            "date_id",
            *POSITION_COLUMNS,
        )
    )


def simplified_boundaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Simplify each ring within ``tolerance`` degrees and return the retained vertex indices.

    The simplified shapes overwrite ``mart/simplified_shapes``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    simplified = materialize(
        simplify_rings(warehouse.read("clean_boundaries"), tolerance)
    )
    warehouse.table("mart", "simplified_shapes").replace(assemble_shapes(simplified))
    return simplified.drop("ring")


def simplify_rings(boundaries: DataFrame, tolerance: float) -> DataFrame:
    """Return each simplified ``ring``, its position in the shape and its ``kept`` indices."""
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")

    @arrow_udf("array<int>")
    def find_kept_indices(lons: pa.Array, lats: pa.Array) -> pa.Array:
        lines = (
            (lon.values.to_numpy(), lat.values.to_numpy())
            for lon, lat in zip(lons, lats)
        )
        return pa.array(
            [kept_positions(*line, tolerance) for line in lines], pa.list_(pa.int32())
        )

    rings = repartition_for_parallelism(explode_rings(boundaries, "boundary_id"))
    return rings.withColumn("kept", find_kept_indices("ring.lon", "ring.lat")).select(
        "boundary_id",
        *((col(name) + 1).alias(name) for name in RING_COLUMNS),
        array_size("ring").alias("vertex_count"),
        "kept",
        transform("kept", lambda index: element_at("ring", index)).alias("ring"),
    )


def assemble_shapes(rings: DataFrame) -> DataFrame:
    """Aggregate numbered rings into one ``shape`` per area."""
    polygons = rings.groupBy("boundary_id", "polygon_no").agg(
        sort_array(collect_list(struct("ring_no", "ring")))["ring"].alias("polygon")
    )
    return polygons.groupBy("boundary_id").agg(
        sort_array(collect_list(struct("polygon_no", "polygon")))["polygon"].alias(
            "shape"
        )
    )
