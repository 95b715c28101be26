"""Crime anomaly detection: flood effects and emerging hotspots."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    exp,
    floor,
    inline_outer,
    isnotnull,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from isobeat.functions.numbers import square
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.kernels.spans import SPAN_SCHEMA, find_significant_spans
from isobeat.models.expectation import filter_reported_months, compute_expected_counts
from isobeat.operators.proximity import join_within, flag_proximity_candidates
from isobeat.reports.floods import FLOOD_RADIUS_M, read_valid_floods
from isobeat.storage.scratch import materialize
from isobeat.warehouse.fact import AREA_MONTH_KEYS
from isobeat.warehouse.model import Warehouse

Z_95 = 1.959964

_LOCATION_COLUMNS = ["boundary_id", *POSITION_COLUMNS]


def flood_effect_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_m: float = FLOOD_RADIUS_M,
) -> DataFrame:
    """Estimate the crime rate ratio near each flood in its month, with a 95% confidence interval.

    Uses difference-in-differences: the count within ``radius_m`` is compared with the count there
    in other months, adjusted for that month's change in unflooded areas and for local temperature.
    Estimates are null for floods with no centre, no month or no nearby facts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    valid_floods = read_valid_floods(warehouse)
    counts = materialize(
        count_facts_around_floods(
            warehouse.facts("reported_by"), valid_floods, radius_m
        )
    )
    reported_months = filter_reported_months(counts, warehouse.study_weather)
    effects = estimate_effects(counts, reported_months, valid_floods, radius_m)
    floods = warehouse.read("flood_events").select(
        "flood_id", "location", "year", "month"
    )
    return floods.join(effects, "flood_id", "left")


def emerging_hotspots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cells_per_degree: int = 16,
    false_alarm_rate: float = 0.05,
) -> DataFrame:
    """Find locations and month spans with more crime than location, season and weather explain.

    A location is the intersection of a grid cell and an authority, represented by the cell's centre.
    All month spans are tested, and non-overlapping spans are selected greedily by score.
    ``expected_count`` is the span's expected count based on the location's other months.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    cell_centre = {
        axis: (floor(col(axis) * cells_per_degree) + 0.5) / cells_per_degree
        for axis in POSITION_COLUMNS
    }
    counts = warehouse.fact_counts("reported_by", **cell_centre)
    expected = compute_expected_counts(
        counts, filter_reported_months(counts, warehouse.study_weather)
    )
    return scan_spans(counts, expected, false_alarm_rate)


def count_facts_around_floods(
    facts: DataFrame, floods: DataFrame, radius_m: float
) -> DataFrame:
    """Count facts by area, month and force, keeping coordinates only for facts near a flood."""
    coordinates = (
        when(col("is_near"), col(axis)).alias(axis) for axis in POSITION_COLUMNS
    )
    flagged_facts = flag_proximity_candidates(facts, floods, radius_m, "is_near")
    groups = flagged_facts.groupBy(*AREA_MONTH_KEYS, "reported_by", *coordinates)
    return groups.agg(F.count("*").alias("crime_count"))


def estimate_effects(
    counts: DataFrame, weather: DataFrame, floods: DataFrame, radius_m: float
) -> DataFrame:
    """Compute observed and expected counts around each flood from counts by position and month."""
    flood_area_keys = ["flood_id", "flood_date_id", "boundary_id"]
    nearby_counts = materialize(
        join_within(
            counts, floods.withColumnRenamed("date_id", "flood_date_id"), radius_m
        )
        .groupBy(*flood_area_keys, "date_id")
        .agg(F.sum("crime_count").alias("count"))
    )
    affected_areas = nearby_counts.select(*flood_area_keys).distinct()
    flooded_months = affected_areas.withColumnRenamed("flood_date_id", "date_id")

    is_flood_month = col("date_id") == col("flood_date_id")
    is_baseline = ~col("is_held_out")
    count = zeroifnull("count")
    expected = col("expected")
    baseline = F.sum(when(is_baseline, count))
    baseline_share = baseline / F.sum(when(is_baseline, expected))
    area_estimates = (
        affected_areas.join(
            compute_expected_counts(counts, weather, held_out=flooded_months),
            "boundary_id",
        )
        .join(nearby_counts, [*flood_area_keys, "date_id"], "left")
        .groupBy(*flood_area_keys)
        .agg(
            F.sum(when(is_flood_month, count)).alias("observed"),
            (F.sum(when(is_flood_month, expected)) * baseline_share).alias("expected"),
            baseline.alias("baseline"),
            F.max(when(is_flood_month, col("control_areas"))).alias("control_areas"),
        )
    )

    observed = F.sum("observed")
    total_expected = F.sum("expected")
    # A continuity correction of 0.5 keeps the interval finite when the observed count is zero.
    corrected_ratio = try_divide(observed + 0.5, total_expected)
    error_factor = exp(
        Z_95 * sqrt(1 / (observed + 0.5) + 1 / (F.sum("baseline") + 0.5))
    )
    return (
        area_estimates.filter(expected.isNotNull())
        .groupBy("flood_id")
        .agg(
            observed.alias("observed_count"),
            total_expected.alias("expected_count"),
            (observed - total_expected).alias("excess_count"),
            try_divide(observed, total_expected).alias("rate_ratio"),
            (signum(observed) * corrected_ratio / error_factor).alias("ratio_lower"),
            (corrected_ratio * error_factor).alias("ratio_upper"),
            F.sum("baseline").alias("baseline_count"),
            F.max("control_areas").alias("control_areas"),
        )
    )


def scan_spans(
    counts: DataFrame, expected: DataFrame, false_alarm_rate: float
) -> DataFrame:
    """Find month spans that contain a significantly high share of a location's incidents.

    ``score`` is the log-likelihood ratio of a scan statistic (Kulldorff, 1997). For Poisson counts,
    P(score > s) < exp(-s), so the threshold keeps the family-wise error rate across all locations
    and spans below ``false_alarm_rate``. Resubmitted records make real counts overdispersed, so
    the threshold is scaled by the dispersion factor.
    """
    location_window = Window.partitionBy(*_LOCATION_COLUMNS)
    counts = counts.groupBy(*_LOCATION_COLUMNS, "date_id").agg(
        F.sum("crime_count").alias("observed")
    )
    month_share = col("expected") / F.sum("expected").over(location_window)
    month_struct = struct("date_id", "observed", "expected")
    series = materialize(
        counts.select(*_LOCATION_COLUMNS)
        .distinct()
        .join(expected, "boundary_id")
        .join(counts, [*AREA_MONTH_KEYS, *POSITION_COLUMNS], "left")
        .fillna(0, "observed")
        .withColumn("expected", F.sum("observed").over(location_window) * month_share)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            sort_array(collect_list(month_struct)).alias("months"),
            F.sum(square(col("observed") - col("expected"))).alias("squares"),
            F.sum("expected").alias("total"),
        )
    )
    span_count = size("months").cast("long") * (size("months") + 1) / 2
    num_tests, dispersion = series.agg(
        F.sum(span_count), F.sum("squares") / F.sum("total")
    ).first()
    threshold = math.log((num_tests or 1) / false_alarm_rate) * max(dispersion or 1, 1)

    @arrow_udf(SPAN_SCHEMA)
    def detect_spans(months: pa.Array) -> pa.Array:
        return find_significant_spans(months, threshold)

    spans = series.withColumn("alarms", detect_spans("months")).select(
        *_LOCATION_COLUMNS, inline_outer("alarms")
    )
    ratio = try_divide("observed_count", "expected_count")
    return spans.filter(isnotnull("score")).withColumn("rate_ratio", ratio)
