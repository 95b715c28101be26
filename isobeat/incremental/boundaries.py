"""Apply revisions to the area boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    bool_or,
    col,
    concat,
    desc,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from isobeat.concurrency import run_concurrently
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.ranking import top_per_group
from isobeat.operators.upsert import upsert
from isobeat.sources.boundary_features import parse_features
from isobeat.storage.scratch import materialize
from isobeat.warehouse.cleanse import cleanse_boundaries, located
from isobeat.warehouse.model import Warehouse


def apply_boundary_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply boundary inserts, updates and deletes, and count the reassigned incidents per area.

    All accepted revisions, including those from earlier files, are applied to the clean boundaries.
    The result overwrites ``core/revised_boundaries``, and incidents whose areas change are written
    to ``audit/moved_incidents``. The clean boundaries table is left unchanged until
    ``warehouse_refresh`` updates it together with the facts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    accept_revisions(warehouse)
    versions = materialize(
        boundary_versions(warehouse, warehouse.read("clean_boundaries"))
    )
    counts, _ = run_concurrently(
        spark,
        lambda: _count_reassignments(warehouse, versions),
        lambda: warehouse.table("core", "revised_boundaries").replace(
            get_current_boundaries(versions)
        ),
    )

    action = (
        when(bool_or(col("before") & col("after")), "kept")
        .when(bool_or("before") & bool_or("after"), "updated")
        .when(bool_or("after"), "inserted")
        .otherwise("deleted")
    )
    area_actions = versions.groupBy("boundary_id").agg(
        action.alias("action"), max_by("la_name", "after").alias("la_name")
    )
    return area_actions.join(counts, "boundary_id", "left").fillna(0)


def accept_revisions(warehouse: Warehouse) -> None:
    """Upsert each area's last valid line in the revision file into ``core/accepted_revisions``."""
    features = materialize(parse_features(warehouse.raw("boundary_revisions")))
    accepted = features.filter("status != 'rejected'")
    table = warehouse.table("core", "accepted_revisions")
    latest_revisions = top_per_group(accepted, ["objectid"], 1, desc("line_no"))
    upsert(table, latest_revisions, ["objectid"], f"file-{table.edition().number + 1}")


def boundary_versions(warehouse: Warehouse, boundaries: DataFrame) -> DataFrame:
    """Union the clean boundaries with all accepted revisions.

    The ``before`` and ``after`` flags mark whether a row is in effect before or after the revisions.
    """
    revisions = warehouse.table("core", "accepted_revisions").read()
    superseded = revisions.selectExpr("objectid AS boundary_id", "false AS after")
    existing = boundaries.join(superseded, "boundary_id", "left")
    existing = existing.fillna(True, "after").withColumn("before", lit(True))
    revised = cleanse_boundaries(revisions.filter("status = 'ok'"), warehouse.rules)
    return existing.unionByName(
        revised.withColumns({"after": lit(True), "before": lit(False)})
    )


def get_current_boundaries(versions: DataFrame) -> DataFrame:
    """Return the clean boundaries in effect after the revisions."""
    return versions.filter("after").drop("before", "after")


def _count_reassignments(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    """Write the reassigned incidents to the audit table and return counts per area.

    A single spatial join matches the incidents to both the old and the new boundaries.
    """
    shapes = versions.select(
        struct("boundary_id", "before", "after").alias("version"), "shape"
    )
    incidents = located(warehouse.read_keyed("clean_incidents"), "crime_id")
    matched = warehouse.grid_of(shapes, "version").with_keys(incidents, "versions")
    # Keep row-level detail only for incidents inside a revised shape; the rest are just counted.
    is_affected = array_contains(concat("versions.before", "versions.after"), False)
    incident = when(is_affected, struct("crime_id", *POSITION_COLUMNS)).alias(
        "incident"
    )
    before = col("areas_before")
    after = col("areas_after")

    def get_area_ids(flag: str) -> Column:
        active_versions = F.filter("versions", lambda version: version[flag])
        return sort_array(active_versions["boundary_id"]).alias(f"areas_{flag}")

    counts = matched.groupBy("versions", incident).count()
    groups = materialize(
        counts.select(
            get_area_ids("before"), get_area_ids("after"), "incident", "count"
        )
    )
    moved_incidents = groups.filter(before != after).select("incident.*", before, after)
    warehouse.table("audit", "moved_incidents").replace(moved_incidents)

    was_in, is_in = (array_contains(ids, col("boundary_id")) for ids in (before, after))
    conditions = {
        "count_before": was_in,
        "count_after": is_in,
        "gained": ~was_in,
        "lost": ~is_in,
    }
    return (
        groups.withColumn("boundary_id", explode(array_union(before, after)))
        .groupBy("boundary_id")
        .agg(
            *(
                F.sum(when(cond, col("count"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
