"""Expected monthly crime counts per area, based on the area's mean, the month and the weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from isobeat.operators.ranking import most_frequent
from isobeat.storage.scratch import materialize
from isobeat.warehouse.fact import AREA_MONTH_KEYS

# A force averaging this many facts per month reports zero by chance only once in 8,000 months.
MIN_USUAL_COUNT_FOR_OUTAGE = 9

# Logarithm base used to bucket areas into peer groups by mean count.
PEER_RATIO = 10.0

# Prior weight, in expected incidents, that shrinks a peer group's monthly factor to the national one.
PRIOR_INCIDENTS = 100.0


def filter_reported_months(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Drop ``weather`` rows for months in which the area's main force reported no data at all.

    ``counts`` holds fact counts by area, month and ``reported_by``. A low count in the area itself
    is not treated as an outage, because it may be the effect being measured.
    """
    force = "reported_by"
    total = F.sum("crime_count").alias("crime_count")
    counts = materialize(counts.groupBy(*AREA_MONTH_KEYS, force).agg(total))
    force_months = counts.groupBy(force, "date_id").agg(total)
    force_means = force_months.groupBy(force).agg(avg("crime_count").alias("usual"))
    main_forces = (
        counts.groupBy("boundary_id", force)
        .agg(total)
        .groupBy("boundary_id")
        .agg(most_frequent(force, "crime_count").alias(force))
        .join(
            force_means.filter(col("usual") >= MIN_USUAL_COUNT_FOR_OUTAGE),
            force,
            "left_semi",
        )
    )
    outages = weather.join(main_forces, "boundary_id").join(
        force_months, [force, "date_id"], "left_anti"
    )
    return weather.join(outages.select(*AREA_MONTH_KEYS), AREA_MONTH_KEYS, "left_anti")


def compute_expected_counts(
    counts: DataFrame, weather: DataFrame, held_out: DataFrame | None = None
) -> DataFrame:
    """Compute the ``expected`` fact count for each area and month in ``weather``.

    The estimate is the product of the area's mean, a monthly factor for similarly sized areas
    (absorbing seasonality, trend and national weather), and the effect of the local temperature
    anomaly. Area-months in ``held_out`` are estimated and flagged ``is_held_out``, but are excluded
    from all fitting. ``control_areas`` is the number of areas used to estimate the monthly factor.
    """
    totals = counts.groupBy(*AREA_MONTH_KEYS).agg(F.sum("crime_count").alias("count"))
    panel = weather.select(*AREA_MONTH_KEYS, "average_temp").join(
        totals, AREA_MONTH_KEYS, "left"
    )
    if held_out is None:
        panel = panel.withColumn("is_held_out", lit(False))
    else:
        held_out_flags = (
            held_out.select(*AREA_MONTH_KEYS)
            .distinct()
            .withColumn("is_held_out", lit(True))
        )
        panel = panel.join(held_out_flags, AREA_MONTH_KEYS, "left")
    panel = panel.fillna({"count": 0, "is_held_out": False})
    panel = materialize(_with_baseline_count(panel))

    # Poisson regression on the temperature anomaly. The effect is small, so one Newton step suffices.
    baseline = col("usual")
    temp_anomaly = col("warmth")
    gradient = F.sum((col("count") - baseline) * temp_anomaly)
    curvature = F.sum(baseline * temp_anomaly * temp_anomaly)
    coefficient = (
        panel.filter("NOT is_held_out")
        .agg(zeroifnull(gradient / (curvature + 1)))
        .scalar()
    )
    expected = (baseline * exp(coefficient * temp_anomaly)).alias("expected")
    return panel.filter(baseline > 0).select(
        *AREA_MONTH_KEYS, "is_held_out", "control_areas", expected
    )


def _mask_held_out(column: str) -> Column:
    return when(~col("is_held_out"), col(column))


def _with_baseline_count(panel: DataFrame) -> DataFrame:
    """Add ``usual`` (baseline count) and ``warmth`` (temperature demeaned by area and month)."""
    area_window = Window.partitionBy("boundary_id")
    month_window = Window.partitionBy("date_id")
    peer_window = Window.partitionBy("date_id", floor(log(PEER_RATIO, "level")))
    count_sum = F.sum(_mask_held_out("count"))
    level_sum = F.sum(_mask_held_out("level"))
    national_factor = try_divide(
        count_sum.over(month_window), level_sum.over(month_window)
    )
    peer_factor = (
        zeroifnull(count_sum.over(peer_window)) + PRIOR_INCIDENTS * national_factor
    ) / (zeroifnull(level_sum.over(peer_window)) + PRIOR_INCIDENTS)
    centred_temp = col("average_temp") - avg("average_temp").over(area_window)
    return (
        panel.withColumns(
            {
                "level": avg(_mask_held_out("count")).over(area_window),
                "warmth": centred_temp,
            }
        )
        .repartition("date_id")
        .withColumns(
            {
                "usual": col("level") * peer_factor,
                "warmth": col("warmth") - avg("warmth").over(month_window),
                "control_areas": count(_mask_held_out("count")).over(month_window),
            }
        )
    )
