"""Exact nearest-neighbour join between two DataFrames of positions, with no distance limit.

Points are partitioned into tiles, and each tile gets only the candidate sites that could be
nearest to one of its points. Tiles with too many sites are subdivided and tiles with too many
points are salted, which bounds the number of sites and points per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from isobeat.functions.sphere import (
    POSITION_COLUMNS,
    TIE_TOLERANCE_M,
    distance_m,
    enclosing_circle,
    is_valid_position,
    point,
)
from isobeat.kernels.nearest import attach_nearest
from isobeat.operators.joins import broadcast_if_small, repartition_for_parallelism
from isobeat.storage.scratch import materialize

ROWS_PER_TASK = 100_000

# Tile side lengths in degrees, down to about a centimetre.
_TILE_SIZES = [16.0 / 4**level for level in range(15)]


def join_nearest_site(
    points_df: DataFrame,
    sites_df: DataFrame,
    by: Sequence[str] = (),
    skip_own: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join each point with a valid position to the nearest site with equal, non-null ``by`` keys.

    Adds ``site_longitude``, ``site_latitude``, the site's other columns and ``distance_m``, all
    null if no site matches. Ties are broken by lowest longitude, then latitude. ``skip_own``
    excludes sites at the point's exact position. Both inputs are read twice, so they should be
    cheap to compute.
    """
    tile_keys = [*by, "_tile"]
    # A plain literal would be constant-folded, leaving the joins below without a join key.
    root_tile = when(is_valid_position(point()), 0).cast("long")
    points_df = points_df.withColumn("_tile", root_tile)
    sites_df = sites_df.withColumn("_tile", root_tile).withColumnsRenamed(
        {name: f"site_{name}" for name in POSITION_COLUMNS}
    )
    for tile_size in _TILE_SIZES:
        dense_tiles_df = (
            sites_df.groupBy(*tile_keys)
            .count()
            .filter(col("count") > rows_per_task)
            .select(*tile_keys)
        )
        if dense_tiles_df.isEmpty():
            break
        points_df, sites_df = _split_dense_tiles(
            points_df, sites_df, materialize(dense_tiles_df), tile_size, skip_own
        )

    salt_counts_df = points_df.groupBy(*tile_keys).agg(
        ceil(count("*") / rows_per_task).alias("_slices")
    )
    salt_counts_df = broadcast_if_small(materialize(salt_counts_df))
    point_salt = pmod(xxhash64(*points_df.columns), "_slices")
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    points_df = (
        points_df.join(salt_counts_df, tile_keys)
        .withColumn("_slice", point_salt)
        .drop("_slices")
    )
    sites_df = (
        sites_df.join(salt_counts_df, tile_keys)
        .withColumn("_slice", all_salts)
        .drop("_slices")
    )

    group_keys = [*tile_keys, "_slice"]
    site_fields = [
        field for field in sites_df.schema.toNullable() if field.name not in group_keys
    ]
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    sites_df = sites_df.select(*(col(name).alias(name) for name in sites_df.columns))
    cogrouped = (
        repartition_for_parallelism(points_df, *group_keys)
        .groupBy(*group_keys)
        .cogroup(
            repartition_for_parallelism(sites_df, *group_keys).groupBy(*group_keys)
        )
    )
    nearest_df = cogrouped.applyInArrow(
        lambda group_points, candidate_sites: attach_nearest(
            group_points, candidate_sites, skip_own
        ),
        StructType([*points_df.schema, *site_fields]),
    )
    distance = distance_m(point(), point("site_longitude", "site_latitude"))
    return nearest_df.drop("_tile", "_slice").withColumn("distance_m", distance)


def _split_dense_tiles(
    points_df: DataFrame,
    sites_df: DataFrame,
    dense_tiles_df: DataFrame,
    tile_size: float,
    skip_own: bool,
) -> tuple[DataFrame, DataFrame]:
    """Subdivide dense tiles on a grid and prune the candidate sites for each subtile."""
    tile_keys = dense_tiles_df.columns
    lon, lat = point()
    dense_flags_df = broadcast_if_small(
        dense_tiles_df.withColumn("_crowded", lit(True))
    )
    cell_id = xxhash64("_tile", floor(lon / tile_size), floor(lat / tile_size))
    subtile_id = when(col("_crowded"), cell_id).otherwise(col("_tile"))
    subtile_points_df = materialize(
        points_df.join(dense_flags_df, tile_keys, "left").withColumn(
            "_piece", subtile_id
        )
    )

    circle = enclosing_circle(F.min(lon), F.min(lat), F.max(lon), F.max(lat))
    subtile_keys = [*tile_keys, "_piece"]
    subtiles_df = subtile_points_df.groupBy(*subtile_keys).agg(
        *(expr.alias(name) for name, expr in circle.items())
    )
    candidates_df = sites_df.join(
        broadcast_if_small(materialize(subtiles_df)), tile_keys
    ).withColumn(
        "_to_centre",
        distance_m(
            point("centre_lon", "centre_lat"), point("site_longitude", "site_latitude")
        ),
    )

    centre_distance = col("_to_centre")
    radius = col("radius_m")
    # A site outside the circle cannot coincide with a point in it, so skip_own never excludes it.
    eligible_distance = (
        when(centre_distance > radius + TIE_TOLERANCE_M, centre_distance)
        if skip_own
        else centre_distance
    )
    limits_df = candidates_df.groupBy(*subtile_keys).agg(
        F.min(eligible_distance + 2 * (radius + TIE_TOLERANCE_M)).alias("_limit")
    )
    pruned_sites_df = candidates_df.join(
        broadcast_if_small(materialize(limits_df)), subtile_keys
    ).filter("_limit IS NULL OR _to_centre <= _limit")

    def reassign_tiles(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.withColumn("_tile", col("_piece")).select(*columns)

    return reassign_tiles(subtile_points_df, points_df.columns), materialize(
        reassign_tiles(pruned_sites_df, sites_df.columns)
    )
