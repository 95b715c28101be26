"""Pre-aggregated fact counts that feed the reporting tables.

The grain is area, month, crime type and pair of forces, so the table's size is bounded by the
dimensions. It is maintained incrementally by adding counts for new facts and removing those for
replaced facts.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, lit

from isobeat.operators.frames import union_all
from isobeat.operators.joins import semi_join
from isobeat.storage.history import diff_snapshots
from isobeat.storage.table import Table, parse_partition_values
from isobeat.warehouse.fact import AREA_MONTH_KEYS, MANDATORY_KEYS
from isobeat.warehouse.layout import FACT_PARTITIONS

COUNTS_TABLE = "fact_counts"
GRAIN = [*MANDATORY_KEYS, *FACT_PARTITIONS]
_FACT_TABLE = "fact_incident"


def are_counts_current(counts: Table, facts: Table) -> bool:
    """Return whether the counts reflect the fact table's current snapshot."""
    return counts.edition().inputs.get(_FACT_TABLE) == facts.edition().number


def update_counts(counts: Table, facts: Table) -> DataFrame:
    """Update the counts to the current fact snapshot, however many versions behind they are.

    Only folders added since the last update are read. The counts include the fact partition
    columns, so a replaced partition's counts are dropped without reading its old files, which a
    retention job may have removed. If a partition was only partly replaced, its remaining folders
    are recounted.
    """
    if are_counts_current(counts, facts):
        return counts.read()
    counted_version = counts.edition().inputs.get(_FACT_TABLE, 0)
    inputs = {_FACT_TABLE: facts.edition().number}
    diff = diff_snapshots(facts, counted_version)
    if counted_version and not diff.added and not diff.removed:
        return counts.confirm(inputs)

    stale_partitions = set(map(_folder_partition_key, diff.removed))
    to_recount = [
        folder
        for folder in diff.kept
        if _folder_partition_key(folder) in stale_partitions
    ]
    partial_counts = [
        facts.scan(diff.added + to_recount).select(*GRAIN, lit(1).alias("crime_count"))
    ]
    if diff.kept:
        partial_counts.append(_exclude_partitions(counts.read(), stale_partitions))
    totals = (
        union_all(partial_counts)
        .groupBy(GRAIN)
        .agg(F.sum("crime_count").alias("crime_count"))
    )
    return counts.replace(totals, inputs=inputs)


def find_area_month_folders(
    folders: list[str], counts: DataFrame, area_months: DataFrame
) -> list[str]:
    """Use ``counts`` to prune fact folders to the partitions containing the given area-months."""
    partitions_df = (
        semi_join(counts, area_months, *AREA_MONTH_KEYS)
        .select(_row_partition_key())
        .distinct()
    )
    partition_keys = {partition for (partition,) in partitions_df.collect()}
    return [
        folder for folder in folders if _folder_partition_key(folder) in partition_keys
    ]


def _exclude_partitions(counts: DataFrame, partitions: Collection[str]) -> DataFrame:
    return counts.filter(~_row_partition_key().isin(sorted(partitions)))


def _folder_partition_key(folder: str) -> str:
    """Return a folder's partition key, such as ``2014/3``. Nulls become empty strings."""
    values = parse_partition_values(folder)
    return "/".join(values.get(column) or "" for column in FACT_PARTITIONS)


def _row_partition_key() -> Column:
    """Return the fact partition key of a counts row, in ``_folder_partition_key`` format."""
    values = array(*(col(column).cast("string") for column in FACT_PARTITIONS))
    return array_join(values, "/", null_replacement="")
