"""Build order for the star schema tables."""

from collections.abc import Collection, Iterable

from isobeat.concurrency import map_concurrently
from isobeat.warehouse.dimensions import LABEL_DIMENSIONS
from isobeat.warehouse.model import Warehouse

# Branches are independent, so they are built concurrently. Within a branch, each step depends on
# the previous step's tables. The fact table depends on all dimensions and is built last.
BRANCHES = (
    (["clean_incidents"], LABEL_DIMENSIONS),
    (
        ["clean_weather", "clean_boundaries", "dim_date"],
        ["dim_weather", "dim_boundary"],
    ),
    (["flood_events"],),
)


def build_star(
    warehouse: Warehouse,
    table_names: Collection[str],
    replace: Collection[str] = (),
    enforce_keys: bool = True,
) -> None:
    """Build the given tables in dependency order if they are missing, stale or in ``replace``."""

    def build_branch(steps: Iterable[list[str]]) -> None:
        for step in steps:
            warehouse.build(
                [name for name in step if name in table_names], replace, enforce_keys
            )

    map_concurrently(warehouse.spark, build_branch, BRANCHES)
    build_branch([["fact_incident"]])
