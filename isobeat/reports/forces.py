"""Reports comparing police forces."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, first, lower

from isobeat.functions.numbers import sum_where
from isobeat.operators.labels import merge_case_variants
from isobeat.warehouse.model import Warehouse


def outcome_mix_by_force(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the outcome distribution per force and crime type, alongside the national shares."""
    label_columns = ("reported_by", "crime_type", "outcome")
    incidents = Warehouse(spark, data_dir, output_dir).read("clean_incidents")
    case_sensitive_counts = incidents.groupBy(*label_columns).agg(
        count("*").alias("incident_count")
    )
    counts = merge_case_variants(case_sensitive_counts, label_columns).dropna(
        subset=["reported_by", "crime_type"]
    )

    def sum_over(*keys: str) -> Column:
        return F.sum("incident_count").over(Window.partitionBy(*keys))

    shares = {
        "force_share": col("incident_count") / sum_over("crime_type", "reported_by"),
        "national_share": sum_over("crime_type", "outcome") / sum_over("crime_type"),
    }
    return counts.repartition("crime_type").withColumns(shares)


def cross_force_reporting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each authority's main force by fact count, with cross-force reporting metrics."""
    fact_counts = Warehouse(spark, data_dir, output_dir).fact_counts(
        "reported_by", "falls_within"
    )
    force_window = Window.partitionBy("boundary_id", "falls_within")
    ranking_window = Window.partitionBy("boundary_id").orderBy(
        desc("in_charge"), "falls_within"
    )
    force_pair_counts = (
        fact_counts.groupBy("boundary_id", "reported_by", "falls_within")
        .agg(F.sum("crime_count").alias("count"))
        .repartition("boundary_id")
        .withColumn("in_charge", F.sum("count").over(force_window))
        .withColumn("main_force", first("falls_within").over(ranking_window))
    )
    reporting_force = lower("reported_by")
    return force_pair_counts.groupBy("boundary_id").agg(
        F.sum("count").alias("crime_count"),
        F.min("main_force").alias("main_force"),
        (F.max("in_charge") / F.sum("count")).alias("main_share"),
        count_distinct("reported_by").alias("reporting_forces"),
        sum_where(reporting_force != lower("main_force"), "count").alias(
            "outside_reports"
        ),
        sum_where(reporting_force != lower("falls_within"), "count").alias(
            "handed_over"
        ),
    )
