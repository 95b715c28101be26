"""Time travel reads and directory-level diffs between table snapshots.

Every derived table records the snapshots it was built from. A job diffs those against the current
snapshots to find pending work, so it needs no state of its own and can be interrupted at any point.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from isobeat.storage.files import Location
from isobeat.storage.table import Table, part_of


class SnapshotDiff(NamedTuple):
    """Directories removed, kept and added between an earlier snapshot and the current one."""

    removed: list[str]
    kept: list[str]
    added: list[str]


def diff_snapshots(table: Table, since: int) -> SnapshotDiff:
    """Compare snapshot version ``since`` with the current snapshot. Version 0 is empty."""
    old_dirs = set(table.edition(since).folders)
    new_dirs = set(table.edition().folders)
    return SnapshotDiff(
        sorted(old_dirs - new_dirs),
        sorted(old_dirs & new_dirs),
        sorted(new_dirs - old_dirs),
    )


def rows_as_of(table: Table, version: int) -> DataFrame:
    """Read the table as of a snapshot version, which must satisfy ``is_retained``."""
    snapshot = table.edition(version)
    return table.scan(snapshot.folders, snapshot.schema)


def is_retained(table: Table, version: int) -> bool:
    """Return whether a snapshot was committed and no retention job has deleted its files."""
    return version > 0 and _parts_exist(
        table, map(part_of, table.edition(version).folders)
    )


def _parts_exist(table: Table, parts: Iterable[str]) -> bool:
    return set(parts) <= set(Location(table.spark, table.location).names())
