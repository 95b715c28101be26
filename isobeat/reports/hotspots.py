"""Crime hotspot reports by location, grid cell and cluster of cells."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from isobeat.functions.numbers import sum_where
from isobeat.functions.sphere import POSITION_COLUMNS, point
from isobeat.operators.labels import folded
from isobeat.operators.patches import GRID_LIMIT, label_connected_cells
from isobeat.operators.ranking import most_frequent, top_per_group
from isobeat.storage.scratch import materialize
from isobeat.warehouse.cleanse import located
from isobeat.warehouse.model import Warehouse

# Powers of two, so that each cell nests within exactly one cell of every coarser level.
HEAT_LEVELS = (4, 32, 256)

DENSE_MIN_COUNT = 3
DENSE_FACTOR = 2

# Each HyperLogLog sketch has 2^14 registers, for a standard error below 1%.
SKETCH_BITS = 14


def incident_heat_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute incident count, distinct locations and top crime type per cell at three zoom levels.

    A single pass aggregates the finest cells by location and by type; coarser levels roll those up.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    finest_level = max(HEAT_LEVELS)
    cell_keys = ["cell_x", "cell_y"]
    incidents = located(warehouse.read("clean_incidents"), "crime_type").select(
        *_cell_of_point(finest_level), *POSITION_COLUMNS, folded("crime_type")
    )
    base_counts = incidents.groupingSets(
        [[*cell_keys, *POSITION_COLUMNS], [*cell_keys, "crime_type"]],
        *cell_keys,
        *POSITION_COLUMNS,
        "crime_type",
    ).count()

    level = col("cells_per_degree")
    is_point = isnotnull("longitude")
    scaled_cell_cols = [
        floor(col(axis) * level / finest_level).alias(axis) for axis in cell_keys
    ]
    counts_by_type = (
        base_counts.withColumn("cells_per_degree", explode(lit(list(HEAT_LEVELS))))
        .groupBy(level, *scaled_cell_cols, "crime_type")
        .agg(
            sum_where(~is_point, "count").alias("count"),
            count_if(is_point).alias("points"),
        )
    )
    return (
        warehouse.respell(counts_by_type, "crime_type")
        .groupBy(level, *cell_keys)
        .agg(
            F.sum("count").alias("crime_count"),
            F.sum("points").alias("location_count"),
            most_frequent("crime_type", "count").alias("top_crime_type"),
        )
    )


def repeat_location_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 5
) -> DataFrame:
    """Return each authority's top locations by crime count, with their cumulative share."""
    location_counts = materialize(
        Warehouse(spark, data_dir, output_dir)
        .placed_counts(*POSITION_COLUMNS)
        .groupBy("boundary_id", *POSITION_COLUMNS)
        .agg(
            F.sum("crime_count").alias("crime_count"),
            F.count("*").alias("active_months"),
        )
    )
    totals = location_counts.groupBy("boundary_id").agg(
        F.sum("crime_count").alias("total")
    )
    running_total = F.sum("crime_count").over(
        Window.partitionBy("boundary_id").orderBy("position")
    )
    top_locations = top_per_group(
        location_counts, ["boundary_id"], top, desc("crime_count"), *POSITION_COLUMNS
    )
    return top_locations.join(totals, "boundary_id").select(
        "boundary_id",
        "position",
        *POSITION_COLUMNS,
        "crime_count",
        "active_months",
        (running_total / col("total")).alias("cumulative_share"),
    )


def hotspot_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cells_per_degree: int = 128,
) -> DataFrame:
    """Find hotspots as connected components of dense cells, regardless of shape or area boundaries.

    A cell is dense if it has at least three incidents and at least twice the non-empty cell mean.
    """
    if not 0 < 180 * cells_per_degree < GRID_LIMIT:
        raise ValueError(f"cells_per_degree must lie between 1 and {GRID_LIMIT // 180}")
    cells = materialize(
        located(Warehouse(spark, data_dir, output_dir).read("clean_incidents"))
        .groupBy(*_cell_of_point(cells_per_degree))
        .agg(
            F.count("*").alias("count"),
            *(F.sum(axis).alias(axis) for axis in POSITION_COLUMNS),
        )
    )
    count = col("count")
    mean_count = cells.agg(avg(count)).scalar()
    dense_cells = cells.filter(
        (count >= DENSE_MIN_COUNT) & (count >= DENSE_FACTOR * mean_count)
    )
    first_cell = F.min(struct("cell_x", "cell_y"))
    clusters = label_connected_cells(dense_cells).groupBy("patch")
    return clusters.agg(
        first_cell["cell_x"].alias("cell_x"),
        first_cell["cell_y"].alias("cell_y"),
        F.count("*").alias("cell_count"),
        F.sum(count).alias("crime_count"),
        F.max(count).alias("peak_count"),
        *((F.sum(axis) / F.sum(count)).alias(axis) for axis in POSITION_COLUMNS),
    ).drop("patch")


def approx_frequent_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 20
) -> DataFrame:
    """Return the most frequent incident locations nationwide (town centres or default coordinates).

    Despite the name, the counts are exact. Map-side partial aggregation reduces the shuffle for
    hot keys, and only each partition's top rows reach the final ranking.
    """
    incidents = located(Warehouse(spark, data_dir, output_dir).read("clean_incidents"))
    location_counts = materialize(
        incidents.groupBy(*POSITION_COLUMNS).agg(F.count("*").alias("count_estimate"))
    )
    sort_cols = [desc("count_estimate"), *POSITION_COLUMNS]
    return (
        location_counts.orderBy(*sort_cols)
        .limit(top)
        .select(row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*")
        .withColumn(
            "total_count", location_counts.agg(F.sum("count_estimate")).scalar()
        )
    )


def approx_distinct_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct crime locations per police force and year. Null keys mark subtotals.

    Overwrites ``mart/location_sketches`` with one HyperLogLog sketch per force and year. Totals
    are computed by merging the stored sketches, which works for any grouping of forces or years.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    sketches = (
        located(warehouse.read("clean_incidents"), "reported_by", "year")
        .dropna()
        .groupBy(folded("reported_by"), "year")
        .agg(
            F.count("*").alias("incident_count"),
            hll_sketch_agg(xxhash64(*POSITION_COLUMNS), SKETCH_BITS).alias("sketch"),
        )
    )
    stored_sketches = warehouse.table("mart", "location_sketches").replace(sketches)
    return stored_sketches.cube("reported_by", "year").agg(
        F.sum("incident_count").alias("incident_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("location_estimate"),
    )


def _cell_of_point(cells_per_degree: int) -> list[Column]:
    return [
        floor(degrees * cells_per_degree).alias(name)
        for degrees, name in zip(point(), ("cell_x", "cell_y"))
    ]
