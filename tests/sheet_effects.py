"""Brute-force reference that computes a sheet's changes by diffing two full builds."""

from isobeat.incremental.sheets import ROW_KEYS

CHANGE_TYPES = ("added", "removed", "changed")


def is_same(old, new):
    if isinstance(old, float) and isinstance(new, float):
        return abs(new - old) <= 1e-4 * (1 + abs(old))
    return old == new


def index_rows_by_key(build, name):
    rows = build.table(name).to_pylist()
    return {
        tuple(map(row.get, ROW_KEYS[name])): row | {"weather_id": None} for row in rows
    }


def find_changed_keys(before, after, name):
    """Return the keys of a table's added, removed and changed rows, grouped by change type."""
    old = index_rows_by_key(before, name)
    new = index_rows_by_key(after, name)
    common_keys = old.keys() & new.keys()
    changed = {
        key
        for key in common_keys
        if not all(map(is_same, old[key].values(), new[key].values()))
    }
    return dict(
        zip(CHANGE_TYPES, (new.keys() - common_keys, old.keys() - common_keys, changed))
    )


def build_expected_sheet_report(sheet, before, after):
    """Yield the expected report rows for a sheet, one per table."""
    for name in ROW_KEYS:
        counts = map(len, find_changed_keys(before, after, name).values())
        yield sheet, name, after.table(name).num_rows, *counts
