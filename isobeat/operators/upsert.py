"""Idempotent upserts into stored tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from isobeat.operators.joins import broadcast_if_small, join_null_safe
from isobeat.storage.scratch import materialize
from isobeat.storage.table import Table


def read_affected_partitions(table: Table, changes: DataFrame) -> DataFrame:
    """Read the partitions affected by ``changes``; the rest are pruned without being listed.

    Tables are partitioned by calendar year or ``filing_year``, so there are few values to collect.
    """
    if not table.partition_by:
        return table.read()
    partition_col = col(table.partition_by[0])
    values = [row[0] for row in changes.select(partition_col).distinct().collect()]
    return table.read().filter(
        partition_col.isin(values) | (partition_col.isNull() & lit(None in values))
    )


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    load_id: str,
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    inputs: Mapping[str, int] | None = None,
) -> None:
    """Insert new keys and update existing ones, unless ``load_id`` has already been applied.

    ``merge_fn`` reduces existing and incoming rows to one per key; by default, incoming rows
    overwrite existing ones. Only affected partitions are rewritten, and unchanged rows are not
    shuffled when ``changes`` is small.
    """
    if table.has_load(load_id):
        return
    if not table.exists():
        table.replace(changes, load_id, inputs=inputs)
        return
    changes = materialize(changes)
    existing = read_affected_partitions(table, changes)
    changed_keys = changes.select(*keys)
    if merge_fn:
        matched = join_null_safe(
            existing, broadcast_if_small(changed_keys), *keys, how="left_semi"
        )
        changes = merge_fn(matched.unionByName(changes))
    unchanged = join_null_safe(
        existing, broadcast_if_small(changed_keys), *keys, how="left_anti"
    )
    write = table.replace_partitions if table.partition_by else table.replace
    write(unchanged.unionByName(changes), load_id, inputs=inputs)
