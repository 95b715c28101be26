"""Compare all published warehouse tables with a full rebuild from the SQL definitions."""

from isobeat.concurrency import map_concurrently
from isobeat.warehouse.dimensions import LABELS
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES
from tests.support import assert_same_rows

# Natural key expression for each table that has surrogate keys.
NATURAL_KEY_EXPRS = {
    "clean_incidents": "concat_ws('|', year, month, longitude, crime_type, outcome)",
    "dim_weather": "concat_ws('|', boundary_id, date_id)",
    **{f"dim_{label}": f"lower({label})" for label in LABELS},
}


def assert_published(job, expected, key_maps):
    """Assert that all 17 tables match ``expected`` and surrogate keys in ``key_maps`` are stable."""
    warehouse = Warehouse(*job)
    expected_tables = {name: expected.table(name) for name in TABLES}

    def read_published(name):
        return warehouse.spark.table(warehouse.catalog_name(name))

    def assert_table_matches(name):
        df, surrogate_cols = read_published(name), []
        if name == "fact_incident":
            df = df.join(
                read_published("dim_weather"), ["weather_id", "boundary_id", "date_id"]
            )
            for label in LABELS:
                df = df.join(read_published(f"dim_{label}"), f"{label}_id", "left")
            surrogate_cols = ["crime_id"]
        elif name in NATURAL_KEY_EXPRS:
            surrogate_cols = [TABLES[name].key]
            current = dict(
                df.selectExpr(*surrogate_cols, NATURAL_KEY_EXPRS[name]).collect()
            )
            natural_keys = set(current.values())
            previous = key_maps.get(name, {}).items()
            assert all(
                current[key] == natural_key
                for key, natural_key in previous
                if natural_key in natural_keys
            )
            key_maps[name] = current
        expected_table = expected_tables[name].drop_columns(surrogate_cols)
        assert_same_rows(df.select(expected_table.column_names), expected_table)

    map_concurrently(warehouse.spark, assert_table_matches, TABLES)
