"""Data quality audits of the incident records submitted by police forces."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
)

from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.functions.text import look_up, normalize_label, recode
from isobeat.operators.joins import semi_join, cross_join_axis
from isobeat.operators.labels import folded, merge_case_variants
from isobeat.operators.sequences import value_at_month_offset, consecutive_run_id
from isobeat.storage.scratch import materialize
from isobeat.warehouse.cleanse import (
    clean_crime_ref,
    cleanse_incidents,
    located,
    with_date_id,
)
from isobeat.warehouse.model import Warehouse


def force_data_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the incidents that fail each data quality check, per force and year."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    has_single_force = (isnull("reported_by") != isnull("falls_within")).alias(
        "one_force"
    )
    raw_crimes = warehouse.raw("street_crimes")
    incidents = cleanse_incidents(
        raw_crimes, warehouse.rules, clean_crime_ref(), has_single_force
    )
    failure_conditions = {
        "no_ref": isnull("crime_ref"),
        "bad_month": isnull("date_id"),
        "force_filled": col("one_force"),
        "no_point": ~col("has_point"),
        "no_lsoa": coalesce("lsoa_code", lit("")) == "",
        "unscored_type": isnull(look_up("crime_type", warehouse.rules.severities)),
        "no_outcome": isnull("outcome"),
    }
    counts = (
        with_date_id(incidents)
        .groupBy("reported_by", "year")
        .agg(
            count("*").alias("incident_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )
    return merge_case_variants(counts, ["reported_by"], "year")


def force_reporting_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find consecutive months with no data per force, with the counts before and after each gap.

    These months could otherwise be mistaken for months with zero crime.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    force_keys = ["reported_by"]
    monthly_counts = (
        with_date_id(warehouse.read("clean_incidents"))
        .groupBy(*force_keys, "date_id")
        .count()
    )
    counts = materialize(
        merge_case_variants(monthly_counts, force_keys, "date_id")
    ).filter("reported_by != ''")
    spine = cross_join_axis(
        counts.select(*force_keys).distinct(), warehouse.read("dim_date"), "date_id"
    )
    missing_months = (
        spine.join(counts, [*force_keys, "date_id"], "left")
        .withColumn("before", value_at_month_offset("count", force_keys, -1))
        .withColumn("after", value_at_month_offset("count", force_keys, 1))
        .filter(isnull("count"))
        .withColumn("run", consecutive_run_id(force_keys, "date_id"))
    )
    # Within a gap, "before" can be non-null only in the first month and "after" only in the last.
    gaps = missing_months.groupBy(*force_keys, "run").agg(
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
        count("*").cast("int").alias("month_count"),
        F.max("before").alias("count_before"),
        F.max("after").alias("count_after"),
    )
    return gaps.drop("run")


def repeated_incident_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find incidents with the same month, location, force and type, and count their distinct IDs.

    A group with fewer distinct IDs than rows may contain duplicates.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    label_columns = ("reported_by", "crime_type")
    incidents = cleanse_incidents(
        warehouse.raw("street_crimes"), warehouse.rules, clean_crime_ref()
    )
    groups = (
        located(incidents, "year", "month", *label_columns, "crime_ref")
        .groupBy("year", "month", *POSITION_COLUMNS, *map(folded, label_columns))
        .agg(
            count("*").alias("row_count"),
            count_distinct("crime_ref").alias("distinct_refs"),
            count_if(isnull("crime_ref")).alias("rows_without_ref"),
        )
    )
    return warehouse.respell(groups.filter("row_count > 1"), *label_columns)


def crime_label_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each raw crime label's date range and recoded label, to reveal taxonomy changes."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    raw_label = normalize_label("crime_type").alias("raw_label")
    incidents = cleanse_incidents(
        warehouse.raw("street_crimes"), warehouse.rules, raw_label
    )
    monthly_counts = with_date_id(incidents).groupBy("raw_label", "date_id").count()
    recoded_label = lower(recode("raw_label", warehouse.rules.crime_type_aliases))
    label_stats = (
        semi_join(monthly_counts, warehouse.read("dim_date"), "date_id")
        .groupBy("raw_label", recoded_label.alias("recoded_label"))
        .agg(
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            count("*").alias("month_count"),
            F.sum("count").alias("incident_count"),
        )
    )
    recoded_total = F.sum("incident_count").over(Window.partitionBy("recoded_label"))
    return label_stats.withColumn(
        "share_of_recoded", col("incident_count") / recoded_total
    )
