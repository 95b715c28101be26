"""Audit of the manually maintained lookup tables against the boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    isnotnull,
    isnull,
    levenshtein,
    lower,
    struct,
    transform,
    when,
)

from isobeat.functions.text import normalize_label
from isobeat.operators.joins import distinct_values_array
from isobeat.warehouse.dimensions import filter_rating_rows
from isobeat.warehouse.model import Warehouse


def area_lookup_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each authority's rows in each lookup table and suggest matches for unmatched names.

    An authority spelled differently in the population table is dropped from the study. For each,
    the table's unmatched name with the smallest edit distance is suggested.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    areas = warehouse.read("clean_boundaries").select(
        "boundary_id",
        "la_name",
        lower("la_name").alias("name"),
        lower("la_code").alias("code"),
    )
    ratings = filter_rating_rows(warehouse.raw("area_deprivation"), warehouse.rules)
    population = warehouse.raw("area_population")
    population_counts = _count_rows_per_key(
        population, "area_name", "name", "population_rows"
    )
    deprivation_counts = _count_rows_per_key(
        ratings, "feature_code", "code", "deprivation_rows"
    )
    bridge_counts = _count_rows_per_key(
        warehouse.raw("lsoa_bridge"), "la_name", "name", "bridge_rows"
    )

    unmatched_names = population_counts.filter("name != ''").join(
        areas, "name", "left_anti"
    )
    scored_candidates = transform(
        "unclaimed",
        lambda candidate: struct(
            levenshtein("name", candidate).alias("edits"), candidate.alias("name")
        ),
    )
    is_unmatched = isnull("population_rows") & isnotnull("name")
    return (
        areas.join(population_counts, "name", "left")
        .join(deprivation_counts, "code", "left")
        .join(bridge_counts, "name", "left")
        .withColumn("unclaimed", distinct_values_array(unmatched_names, "name"))
        .withColumn("closest", when(is_unmatched, array_min(scored_candidates)))
        .fillna(0, ["population_rows", "deprivation_rows", "bridge_rows"])
        .select(
            "boundary_id",
            "la_name",
            "population_rows",
            "deprivation_rows",
            "bridge_rows",
            col("closest.name").alias("suggested_name"),
            col("closest.edits").alias("edit_distance"),
        )
    )


def _count_rows_per_key(
    df: DataFrame, column: str, key: str, count_alias: str
) -> DataFrame:
    return df.groupBy(normalize_label(column).alias(key)).agg(
        count("*").alias(count_alias)
    )
