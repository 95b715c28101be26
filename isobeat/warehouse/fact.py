"""The fact table: one row per incident and study area that covers it.

An incident is included only if it has a force, a crime type and a point, and its area has weather
data for that month. All joins are lookups, so incidents are not shuffled as long as the lookup
tables are small enough to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from isobeat.functions.months import year_of
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.covering import ShapeGrid
from isobeat.operators.joins import broadcast_if_small
from isobeat.operators.labels import look_up_member
from isobeat.warehouse.cleanse import located, with_date_id

AREA_MONTH_KEYS = ["boundary_id", "date_id"]

# Maps each foreign key of the fact table to the dimension it references.
FOREIGN_KEYS = {
    "outcome_id": "dim_outcome",
    "reported_by_id": "dim_reported_by",
    "falls_within_id": "dim_falls_within",
    "crime_type_id": "dim_crime_type",
    "weather_id": "dim_weather",
    "boundary_id": "dim_boundary",
    "date_id": "dim_date",
}
MANDATORY_KEYS = [key for key in FOREIGN_KEYS if key != "outcome_id"]


def join_incidents_to_boundaries(
    incidents: DataFrame, grid: ShapeGrid, *columns: str, filled: Sequence[str] = ()
) -> DataFrame:
    """Spatially join incidents to the boundaries that cover them.

    Returns one row per match, with the coordinates, ``columns`` and ``boundary_id``. Incidents with
    a null in any of the ``filled`` columns are dropped.
    """
    return grid.join(located(with_date_id(incidents), *columns, filled=filled))


def find_fact_candidates(
    incidents: DataFrame, grid: ShapeGrid, *columns: str
) -> DataFrame:
    """Join incidents that have a force and a crime type to their boundaries.

    A candidate becomes a fact if its area is in the study and has weather data.
    """
    # The force columns are coalesced with each other, so checking one for nulls is enough.
    required_columns = ("reported_by", "crime_type")
    return join_incidents_to_boundaries(
        incidents, grid, "date_id", *columns, filled=required_columns
    )


def key_facts(
    incidents: DataFrame,
    grid: ShapeGrid,
    weather: DataFrame,
    labels: Mapping[str, DataFrame],
) -> DataFrame:
    """Build fact rows by looking up the dimension keys for incidents that have a ``crime_id``.

    ``weather`` is the weather dimension for the study areas, and ``labels`` maps each label column
    to its dimension. All of these must include their surrogate keys.
    """
    weather_keys = broadcast_if_small(weather.select(*AREA_MONTH_KEYS, "weather_id"))
    facts = find_fact_candidates(incidents, grid, "crime_id", *labels).join(
        weather_keys, AREA_MONTH_KEYS
    )
    for column, dimension in labels.items():
        facts = look_up_member(facts, dimension.select(f"{column}_id", column), column)
    year = year_of(col("date_id")).alias("year")
    return facts.select("crime_id", *FOREIGN_KEYS, *POSITION_COLUMNS, year)


def resolve_label_keys(facts: DataFrame, labels: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the foreign keys to the given label dimensions with their label values."""
    for column, dimension in labels.items():
        key = f"{column}_id"
        facts = facts.join(
            broadcast_if_small(dimension.select(key, column)), key, "left"
        ).drop(key)
    return facts
