"""Business rules for the study: which labels, areas and years are included, and how.

A ``rules.json`` file in the raw data directory overrides the defaults for every job on that data.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import SparkSession

from isobeat.storage.files import Location

RULES_FILE = "rules.json"

# Maps crime types that were renamed or split in 2013 to their canonical type.
CRIME_TYPE_ALIASES = {
    "Violent crime": "Violence and sexual offences",
    "Bicycle theft": "Other theft",
    "Theft from the person": "Other theft",
    "Possession of weapons": "Public disorder and weapons",
    "Public order": "Public disorder and weapons",
}

# Severity of each crime type, from 1 to 7. An aliased type is scored only if its alias is removed.
SEVERITIES = {
    "Anti-social behaviour": 1,
    "Burglary": 5,
    "Criminal damage and arson": 6,
    "Drugs": 3,
    "Other crime": 4,
    "Other theft": 4,
    "Possession of weapons": 5,
    "Public disorder and weapons": 3,
    "Public order": 2,
    "Robbery": 6,
    "Shoplifting": 2,
    "Vehicle crime": 5,
    "Violence and sexual offences": 7,
}

# Crime types classified as theft.
THEFT_TYPES = ("Bicycle theft", "Burglary", "Other theft", "Robbery", "Shoplifting")

# Crime types that analysts have flagged as correlated with the weather.
CORRELATED_TYPES = (
    "Anti-social behaviour",
    "Bicycle theft",
    "Public disorder and weapons",
    "Other theft",
)

# Authority names that are spelled differently in the boundary file and the lookup tables.
AREA_NAME_ALIASES = {"Vale of Glamorgan": "The Vale of Glamorgan"}

# The measurement and domain in the deprivation table that are used to score an authority.
DEPRIVATION_MEASUREMENT = "Proportion of Lower-layer Super Output Areas (LSOAs) in most deprived 10% nationally"
DEPRIVATION_DOMAIN = "b. Income Deprivation Domain"


@dataclass(frozen=True)
class Rules:
    """The effective business rules for one set of raw tables."""

    crime_type_aliases: Mapping[str, str] = field(
        default_factory=CRIME_TYPE_ALIASES.copy
    )
    severities: Mapping[str, int] = field(default_factory=SEVERITIES.copy)
    stealing_types: Sequence[str] = THEFT_TYPES
    correlated_types: Sequence[str] = CORRELATED_TYPES
    area_name_aliases: Mapping[str, str] = field(default_factory=AREA_NAME_ALIASES.copy)
    deprivation_measurement: str = DEPRIVATION_MEASUREMENT
    deprivation_domain: str = DEPRIVATION_DOMAIN
    # Inclusive range of boundary IDs excluded from the study.
    excluded_boundary_ids: Sequence[int] = (327, 391)
    first_weather_year: int = 2010
    # Trend lines use complete years only and exclude types too vague to interpret.
    first_trend_year: int = 2011
    types_without_trend: Sequence[str] = ("Other crime",)
    # Year and month of the flood map.
    flood_month: Sequence[int] = (2014, 2)

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> "Rules":
        """Load the default rules and apply any overrides found in ``data_dir``."""
        rules_file = Location(spark, f"{data_dir}/{RULES_FILE}")
        return (
            cls(**json.loads(rules_file.read_text())) if rules_file.exists() else cls()
        )

    def fingerprint(self, names: Iterable[str]) -> int:
        """Return a hash of the named rules for change detection."""
        serialized = json.dumps([getattr(self, name) for name in names], sort_keys=True)
        return int.from_bytes(sha256(serialized.encode()).digest()[:8])
