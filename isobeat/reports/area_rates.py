"""Crime rates per authority over time, and comparisons with neighbouring authorities.

These reports count every incident assigned to an area, even if its force, type or weather is
missing. After the initial aggregation, all tables have at most one row per area and month or year.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from isobeat.functions.months import year_of
from isobeat.geography.areas import find_shared_borders
from isobeat.operators.joins import cross_join_axis
from isobeat.operators.sequences import value_at_month_offset
from isobeat.operators.smoothing import smooth_over_links
from isobeat.storage.scratch import materialize
from isobeat.warehouse.dimensions import with_crime_type_attributes
from isobeat.warehouse.fact import AREA_MONTH_KEYS
from isobeat.warehouse.model import Warehouse

SPIKE_MIN_COUNT = 5
SPIKE_FACTOR = 2


def area_crime_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank authorities by per-capita crime rate each year, with severity and theft totals."""
    rates = compute_yearly_rates(Warehouse(spark, data_dir, output_dir))
    rate = col("rate_per_1000")
    rank = F.rank().over(Window.partitionBy("year").orderBy(rate.desc_nulls_last()))
    return rates.withColumn("rate_rank", when(rate.isNotNull(), rank))


def area_monthly_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return zero-filled monthly counts per authority, with prior-year counts and trailing means.

    A spike is a month with at least five incidents and more than twice the trailing 12-month mean.
    """
    count = col("crime_count")
    trailing_window = (
        Window.partitionBy("boundary_id").orderBy("date_id").rangeBetween(-12, -1)
    )
    trailing_mean = when(
        F.count("*").over(trailing_window) == 12, avg(count).over(trailing_window)
    )
    is_spike = (count >= SPIKE_MIN_COUNT) & (
        count > SPIKE_FACTOR * col("trailing_mean")
    )
    return (
        compute_monthly_totals(Warehouse(spark, data_dir, output_dir))
        .withColumn(
            "count_year_before",
            value_at_month_offset("crime_count", ["boundary_id"], -12),
        )
        .withColumn("trailing_mean", trailing_mean)
        .withColumn("is_spike", coalesce(is_spike, lit(False)))
    )


def crime_rate_autocorrelation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute Moran's I per year. It is positive if high-rate authorities tend to be adjacent."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    rate = col("rate_per_1000")
    deviation = rate - avg(rate).over(Window.partitionBy("year"))
    rates = materialize(_get_non_null_rates(warehouse).withColumn("z", deviation))
    yearly_stats = rates.groupBy("year").agg(
        F.count("*").alias("area_count"),
        when(F.max(rate) > F.min(rate), var_pop(rate)).alias("variance"),
    )
    neighbours = rates.selectExpr("boundary_id AS neighbour_id", "year", "z AS other_z")
    pair_stats = (
        find_shared_borders(warehouse.read("clean_boundaries"))
        .join(rates, "boundary_id")
        .join(neighbours, ["neighbour_id", "year"])
        .groupBy("year")
        .agg(
            F.count("*").alias("pairs"),
            avg(col("z") * col("other_z")).alias("covariance"),
        )
    )
    return yearly_stats.join(pair_stats, "year", "left").select(
        "year",
        "area_count",
        zeroifnull("pairs").alias("pair_count"),
        try_divide("covariance", "variance").alias("morans_i"),
    )


def smoothed_area_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    own_weight: float = 0.5,
) -> DataFrame:
    """Smooth yearly rates by weighted averaging with neighbouring areas until convergence."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    node_values = materialize(
        _get_non_null_rates(warehouse).toDF("node", "layer", "value")
    )
    borders = find_shared_borders(warehouse.read("clean_boundaries"))
    edges = borders.selectExpr("boundary_id AS node", "neighbour_id AS neighbour")
    return smooth_over_links(node_values, edges, own_weight).selectExpr(
        "node AS boundary_id",
        "layer AS year",
        "value AS rate_per_1000",
        "neighbour_count",
        "smoothed AS smoothed_rate",
    )


def compute_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the zero-filled ``crime_count`` for every area and month in the study."""
    counts = warehouse.placed_counts()
    areas = warehouse.areas.select("boundary_id")
    spine = cross_join_axis(areas, warehouse.read("dim_date"), "date_id")
    return spine.join(counts, AREA_MONTH_KEYS, "left").fillna(0, "crime_count")


def compute_yearly_rates(warehouse: Warehouse) -> DataFrame:
    """Return zero-filled counts, total severity and ``rate_per_1000`` per study area and year."""
    count = col("crime_count")
    measures = {
        "crime_count": count,
        "severity_sum": count * col("severity"),
        "stealing_count": count * col("is_stealing"),
    }
    yearly_totals = (
        with_crime_type_attributes(
            warehouse.placed_counts("crime_type"), warehouse.rules
        )
        .groupBy("boundary_id", year_of(col("date_id")).alias("year"))
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
    )
    rate = when(col("population") > 0, 1000 * count / col("population"))
    return (
        cross_join_axis(warehouse.areas, warehouse.read("dim_date"), "year")
        .join(yearly_totals, ["boundary_id", "year"], "left")
        .fillna(0, list(measures))
        .select("boundary_id", "year", *measures, rate.alias("rate_per_1000"))
    )


def _get_non_null_rates(warehouse: Warehouse) -> DataFrame:
    return (
        compute_yearly_rates(warehouse)
        .select("boundary_id", "year", "rate_per_1000")
        .dropna()
    )
