"""Cluster authorities by their distribution of crime types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from isobeat.functions.numbers import square
from isobeat.operators.joins import broadcast_if_small
from isobeat.operators.labels import key_members
from isobeat.storage.scratch import materialize
from isobeat.warehouse.model import Warehouse

MAX_ATTEMPTS = 10
MAX_ITERATIONS = 1000

# K-means results depend on partitioning, so fix the count to reproduce them on any Spark cluster.
_NUM_PARTITIONS = 4


def area_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster authorities with k-means, using each crime type's share of their facts as features.

    Clusters are numbered in order of their smallest area id. ``distance`` is the Euclidean distance
    from an area's profile to its centroid. The centroids overwrite ``model/profile_centres``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    crime_types = index_crime_types(warehouse.monthly_counts)
    profiles = materialize(build_crime_profiles(warehouse.monthly_counts, crime_types))
    shares = materialize(assign_clusters(profiles, clusters, seed)).select(
        "boundary_id", "crime_count", "cluster_no", inline("profile")
    )
    means = shares.groupBy("cluster_no", "crime_type_id").agg(
        avg("share").alias("mean_share")
    )
    labelled_means = means.join(broadcast_if_small(crime_types), "crime_type_id")
    centroids = warehouse.table("model", "profile_centres").replace(labelled_means)
    return (
        shares.join(broadcast_if_small(centroids), ["cluster_no", "crime_type_id"])
        .groupBy("boundary_id", "crime_count", "cluster_no")
        .agg(sqrt(F.sum(square(col("share") - col("mean_share")))).alias("distance"))
    )


def index_crime_types(counts: DataFrame) -> DataFrame:
    """Return the distinct crime types, with each one's index in a profile as ``crime_type_id``."""
    return materialize(
        key_members(counts.select("crime_type").distinct(), "crime_type")
    )


def build_crime_profiles(counts: DataFrame, crime_types: DataFrame) -> DataFrame:
    """Return each area's ``crime_count`` and ``profile``, an array of every type's id and share."""
    area_counts = (
        counts.join(broadcast_if_small(crime_types), "crime_type")
        .groupBy("boundary_id", "crime_type_id")
        .agg(F.sum("crime_count").alias("count"))
        .groupBy("boundary_id")
        .agg(
            F.sum("count").alias("crime_count"),
            map_from_entries(collect_list(struct("crime_type_id", "count"))).alias(
                "by_type"
            ),
        )
    )

    def build_entry(type_id: Column) -> Column:
        share = zeroifnull(try_element_at("by_type", type_id)) / col("crime_count")
        return struct(type_id.alias("crime_type_id"), share.alias("share"))

    profile = transform(sequence(lit(1), lit(crime_types.count())), build_entry)
    return area_counts.withColumn("profile", profile).drop("by_type")


def assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_no``. The cluster count is reduced only if there are too few distinct profiles."""
    clusters = min(clusters, profiles.select("profile.share").distinct().count())
    if clusters <= 1:
        return profiles.withColumn("cluster_no", lit(1))
    points = (
        profiles.withColumn("features", array_to_vector(col("profile.share")))
        .repartition(_NUM_PARTITIONS, "boundary_id")
        .sortWithinPartitions("boundary_id")
    )
    k_means = KMeans(k=clusters, tol=1e-9, maxIter=MAX_ITERATIONS)
    # K-means occasionally produces an empty cluster, so retry with a different initialization.
    for attempt in range(MAX_ATTEMPTS):
        k_means.setSeed(seed + attempt).setInitSteps(2 + attempt)
        assignments = k_means.fit(points).transform(points)
        min_area_ids = (
            assignments.groupBy("prediction")
            .agg(F.min("boundary_id").alias("first"))
            .collect()
        )
        if len(min_area_ids) == clusters:
            cluster_order = [
                row.prediction
                for row in sorted(min_area_ids, key=lambda row: row.first)
            ]
            cluster_no = array_position(lit(cluster_order), col("prediction")).cast(
                "int"
            )
            return assignments.select(*profiles.columns, cluster_no.alias("cluster_no"))
    raise ArithmeticError(
        f"k-means left a cluster empty in each of {MAX_ATTEMPTS} attempts"
    )
