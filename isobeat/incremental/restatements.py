"""Track restatements of previously published counts across warehouse editions."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from isobeat.incremental.refresh import CHANGES, Change, warehouse_refresh
from isobeat.operators.frames import literal_table, union_all
from isobeat.storage.history import rows_as_of
from isobeat.storage.table import Snapshot
from isobeat.warehouse.counts import COUNTS_TABLE
from isobeat.warehouse.fact import AREA_MONTH_KEYS, resolve_label_keys
from isobeat.warehouse.model import Warehouse

_RESTATEMENTS_SCHEMA = (
    "edition int, boundary_id bigint, date_id int, crime_type string, "
    "count_before bigint, count_after bigint"
)


def count_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changes: Sequence[Change] = CHANGES,
) -> DataFrame:
    """Return the counts per area, month and crime type that changed between consecutive editions.

    Late-arriving incidents or weather and new boundaries all revise figures that may have been
    cited. Only months that already had facts are included, so a new month is not a restatement. A
    count missing from either edition is reported as 0. Any pending ``changes`` are applied first
    with ``warehouse_refresh``.

    Each pair of editions is compared once, using stored counts without scanning the facts. The
    result is saved in ``audit/restatements`` and remains after the editions' files are deleted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse_refresh(spark, data_dir, warehouse.output_dir, changes)
    reports = warehouse.table("audit", "editions")
    restatements = warehouse.table("audit", "restatements")
    if not restatements.exists():
        restatements.replace(literal_table(spark, [], _RESTATEMENTS_SCHEMA))
    last_compared_version = restatements.edition().inputs.get("editions", 1)
    snapshots = map(
        reports.edition, range(last_compared_version, reports.edition().number + 1)
    )
    for before, after in pairwise(snapshots):
        restatements.append(
            _diff_counts(warehouse, before, after), inputs={"editions": after.number}
        )
    return restatements.read()


def _diff_counts(warehouse: Warehouse, before: Snapshot, after: Snapshot) -> DataFrame:
    def read_counts(snapshot: Snapshot, count_col: str, zero_col: str) -> DataFrame:
        counts = rows_as_of(warehouse.stored_counts(), snapshot.inputs[COUNTS_TABLE])
        crime_types = rows_as_of(
            warehouse.stored("dim_crime_type"), snapshot.inputs["dim_crime_type"]
        )
        labelled = resolve_label_keys(counts, {"crime_type": crime_types})
        return labelled.withColumns({count_col: col("crime_count"), zero_col: lit(0)})

    count_cols = "count_before", "count_after"
    old_counts = read_counts(before, *count_cols)
    new_counts = read_counts(after, *reversed(count_cols))
    return (
        union_all(
            [
                old_counts,
                new_counts.join(
                    old_counts.select("date_id").distinct(), "date_id", "left_semi"
                ),
            ]
        )
        .groupBy(*AREA_MONTH_KEYS, lower("crime_type").alias("crime_type"))
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("count_before != count_after")
        .select(lit(after.inputs["edition"]).alias("edition"), "*")
    )
