"""Access to warehouse tables and the aggregates shared across jobs.

Every job gets its inputs from a ``Warehouse``. Tables that are stored and up to date are read
from the output directory; all others are derived on demand. Reports are therefore cheap against
a built warehouse, but can also run without one.
"""

import logging
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from isobeat.concurrency import map_concurrently, run_concurrently
from isobeat.functions.sphere import POSITION_COLUMNS
from isobeat.operators.covering import ShapeGrid
from isobeat.operators.joins import estimate_size_bytes, is_broadcastable, semi_join
from isobeat.operators.keys import require_foreign_keys, require_primary_key
from isobeat.operators.labels import folded, look_up_member
from isobeat.rules import Rules
from isobeat.sources.fingerprints import fingerprint_tables
from isobeat.sources.raw import check_inputs, raw_path, read_raw
from isobeat.sources.schemas import RAW_SCHEMAS
from isobeat.storage.catalog import create_namespace, follow_table, register_table
from isobeat.storage.files import Location
from isobeat.storage.scratch import materialize, new_scratch_path
from isobeat.storage.table import Table
from isobeat.warehouse import cleanse, fact, marts, weather
from isobeat.warehouse.counts import (
    COUNTS_TABLE,
    GRAIN,
    are_counts_current,
    update_counts,
)
from isobeat.warehouse.dimensions import LABELS
from isobeat.warehouse.fact import AREA_MONTH_KEYS, FOREIGN_KEYS, MANDATORY_KEYS
from isobeat.warehouse.tables import TABLE_BY_SHEET, TABLES, sources_of

logger = logging.getLogger(__name__)

RULES = "rules"


class Warehouse:
    """Provides the raw tables in ``data_dir`` and the derived tables in ``output_dir``.

    If ``output_dir`` is omitted, outputs go to a new scratch directory that lasts until Spark
    exits. Use one instance per job. Reads are memoized, so build tables in stage order.
    ``raw_overrides`` maps raw table names to DataFrames to read in their place.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        raw_overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.output_dir = Location(
            spark, output_dir or new_scratch_path(spark, "isobeat")
        ).qualified()
        self.rules = Rules.for_inputs(spark, self.data_dir)
        self._pinned = dict(raw_overrides or {})
        self._fingerprints: dict[str, int] = {}
        self._rows: dict[str, DataFrame] = {}
        self._label_values: dict[str, DataFrame] = {}

    def reopened(self) -> "Warehouse":
        """Return a new instance with the same pinned inputs and an empty table cache."""
        warehouse = Warehouse(self.spark, self.data_dir, self.output_dir)
        warehouse._pinned, warehouse._fingerprints = self._pinned, self._fingerprints
        return warehouse

    def raw(self, name: str) -> DataFrame:
        """Read a raw table from the data directory, falling back to its imported copy."""
        if name in self._pinned:
            return self._pinned[name].select(*RAW_SCHEMAS[name].names)
        if self._is_imported(name):
            return self.table("raw", name).read().select(*RAW_SCHEMAS[name].names)
        return read_raw(self.spark, self.data_dir, name)

    def check_inputs(self, names: Iterable[str]) -> None:
        """Raise ``InputError`` on a raw schema mismatch. Imported tables always conform."""
        names_to_check = [
            name
            for name in names
            if not (name in self._pinned or self._is_imported(name))
        ]
        check_inputs(self.spark, self.data_dir, names_to_check)

    def _is_imported(self, name: str) -> bool:
        raw_location = Location(self.spark, raw_path(self.data_dir, name))
        return not raw_location.exists() and self.table("raw", name).exists()

    def fingerprints(self, ref_tables: Collection[str]) -> dict[str, int]:
        """Fingerprint raw reference tables and pin their files for the rest of the job."""
        uncached = {
            name: self.raw(name)
            for name in ref_tables
            if name not in self._fingerprints
        }
        self._pinned.update(uncached)
        self._fingerprints.update(fingerprint_tables(uncached))
        return {name: self._fingerprints[name] for name in ref_tables}

    def changed_sheets(self, ref_tables: Iterable[str] = TABLE_BY_SHEET) -> list[str]:
        """Return the reference tables that changed since their downstream tables were built."""
        versions = {
            name: self.stored(TABLE_BY_SHEET[name]).edition() for name in ref_tables
        }
        fingerprints = self.fingerprints(
            [name for name in versions if versions[name].number]
        )
        return [
            name
            for name in fingerprints
            if versions[name].inputs.get(name) != fingerprints[name]
        ]

    def table(self, layer: str, name: str, **options) -> Table:
        """Return a handle to an output table. Each write refreshes its catalog entry, if any."""
        refresh_catalog = partial(follow_table, name=f"{self.namespace(layer)}.{name}")
        return Table(
            self.spark,
            f"{self.output_dir}/{layer}/{name}",
            after_write=refresh_catalog,
            **options,
        )

    def stored(self, name: str) -> Table:
        """Return a handle to a table defined in ``TABLES``."""
        definition = TABLES[name]
        return self.table(
            definition.layer,
            name,
            partition_by=definition.partition_by,
            lay_out=definition.lay_out,
            save=definition.save,
        )

    def stored_counts(self) -> Table:
        """Return a handle to the pre-aggregated fact counts table."""
        return self.table("core", COUNTS_TABLE)

    def update_counts(self) -> DataFrame:
        """Refresh the stored counts from the fact table and return them."""
        return update_counts(self.stored_counts(), self.stored("fact_incident"))

    def create_namespace(self, layer: str) -> None:
        """Create a layer's database if it does not exist."""
        create_namespace(
            self.spark, self.namespace(layer), f"{self.output_dir}/{layer}"
        )

    def publish(self, table: Table, as_view: bool = True) -> str:
        """Register a stored table in its layer's database and return its qualified name."""
        layer, name = table.location.rsplit("/", 2)[1:]
        register_table(table, f"{self.namespace(layer)}.{name}", as_view)
        return f"{self.namespace(layer)}.{name}"

    def source_editions(self, name: str) -> dict[str, int]:
        """Return the current version of each upstream table, or 0 if it is not stored."""
        return {
            source: self.stored(source).edition().number for source in sources_of(name)
        }

    def provenance(self, name: str) -> dict[str, int]:
        """Return a full rebuild's lineage: source versions, and reference and rule fingerprints."""
        rules = {RULES: self.rules.fingerprint(TABLES[name].rules)}
        return (
            self.source_editions(name) | self.fingerprints(TABLES[name].sheets) | rules
        )

    def rules_changed(self, name: str) -> bool:
        """Return whether a table's recorded rules fingerprint differs from the current one."""
        fingerprint = self.rules.fingerprint(TABLES[name].rules)
        return self.stored(name).edition().inputs.get(RULES, fingerprint) != fingerprint

    def edited_tables(self, names: Collection[str]) -> set[str]:
        """Return the stored tables whose own reference tables or rules changed since the build."""
        changed_refs = self.changed_sheets(
            ref_table for name in names for ref_table in TABLES[name].sheets
        )
        return {
            *map(TABLE_BY_SHEET.get, changed_refs),
            *filter(self.rules_changed, names),
        }

    def is_current(self, name: str) -> bool:
        """Return whether a table is stored and was built from the current upstream versions."""
        version = self.stored(name).edition()
        return (
            version.number > 0
            and self.source_editions(name).items() <= version.inputs.items()
        )

    def keys_hold(self, name: str, sources: Iterable[str]) -> bool:
        """Return True if none of ``sources`` was fully rebuilt since the table's last write."""
        input_versions = self.stored(name).edition().inputs
        return all(
            self.stored(source).edition().origin <= input_versions.get(source, 0)
            for source in sources
        )

    def catalog_name(self, name: str) -> str:
        """Return the qualified catalog name of a table defined in ``TABLES``."""
        return f"{self.namespace(TABLES[name].layer)}.{name}"

    def namespace(self, layer: str) -> str:
        """Return a layer's catalog database name, derived from the output directory name."""
        dir_name = self.output_dir.rsplit("/", 1)[-1]
        return re.sub(r"[^a-z0-9]+", "_", f"{dir_name}_{layer}".lower())

    def read(self, name: str) -> DataFrame:
        """Read a table from storage if current, otherwise derive it without its surrogate key."""
        if name not in self._rows:
            is_current = self.is_current(name)
            self._rows[name] = (
                self.stored(name).read() if is_current else TABLES[name].derive(self)
            )
        return self._rows[name]

    def read_keyed(self, name: str) -> DataFrame:
        """Read a table as ``read`` does, adding its key column if missing."""
        df, definition = self.read(name), TABLES[name]
        return df if definition.key in df.columns else definition.add_key(df)

    def rebuild(self, name: str, enforce_keys: bool = True) -> DataFrame:
        """Recompute a table defined in ``TABLES`` and overwrite the stored version.

        With ``enforce_keys``, a key violation raises and the previous version stays current.
        """
        definition = TABLES[name]
        inputs = self.provenance(name)
        df = definition.add_key(definition.derive(self))
        validate_keys = partial(self.enforce_keys, name) if enforce_keys else None
        self._rows[name] = self.stored(name).replace(
            df, check=validate_keys, inputs=inputs
        )
        logger.info("stored %s", name)
        return self._rows[name]

    def build(
        self,
        names: Iterable[str],
        replace: Collection[str] = (),
        enforce_keys: bool = True,
    ) -> None:
        """Concurrently build independent tables that are missing, stale or in ``replace``."""
        pending = [
            name for name in names if name in replace or not self.is_current(name)
        ]
        self.gather_labels([label for label in LABELS if f"dim_{label}" in pending])
        map_concurrently(
            self.spark, partial(self.rebuild, enforce_keys=enforce_keys), pending
        )

    def enforce_keys(self, name: str, df: DataFrame) -> None:
        """Raise ``KeyViolation`` if ``df`` violates the table's primary or foreign keys."""
        if TABLES[name].key:
            require_primary_key(df, TABLES[name].key)
        if TABLES[name].stage == "fact":
            require_foreign_keys(df, self.dimensions, MANDATORY_KEYS)

    def label_values(self, *labels: str) -> DataFrame:
        """Return rows covering every distinct value of ``labels`` in the clean incidents."""
        if all(label in self._label_values for label in labels):
            return self._label_values[labels[0]]
        if self.stored("clean_incidents").exists():
            return self.read("clean_incidents").select(*labels).distinct()
        return cleanse.cleanse_labels(self.raw("street_crimes"), self.rules, labels)

    def gather_labels(self, labels: Collection[str]) -> None:
        """Materialize ``label_values`` for multiple labels in a single scan of the incidents."""
        if len(labels) > 1:
            self._label_values = dict.fromkeys(
                labels, materialize(self.label_values(*labels))
            )

    def grid_of(self, shapes: DataFrame, key: str) -> ShapeGrid:
        """Build a spatial grid index over ``shapes`` at a resolution suited to incident volume."""
        incidents_table = self.stored("clean_incidents")
        incidents = (
            incidents_table.read()
            if incidents_table.exists()
            else self.raw("street_crimes")
        )
        return ShapeGrid.of(shapes, key, point_bytes=estimate_size_bytes(incidents))

    @cached_property
    def grid(self) -> ShapeGrid:
        """The point-in-polygon index of all boundaries, including those outside the study."""
        return self.grid_of(self.read("clean_boundaries"), "boundary_id")

    @cached_property
    def dimensions(self) -> dict[str, DataFrame]:
        """The keyed dimension referenced by each foreign key of the fact table."""

        def load_dimension(name: str) -> DataFrame:
            return self._computed(name, self.read_keyed(name).drop("shape"))

        self.gather_labels(
            [label for label in LABELS if not self.is_current(f"dim_{label}")]
        )
        return dict(
            zip(
                FOREIGN_KEYS,
                map_concurrently(self.spark, load_dimension, FOREIGN_KEYS.values()),
            )
        )

    @cached_property
    def areas(self) -> DataFrame:
        """The study areas, without the ``shape`` column."""
        return self._computed("dim_boundary", self.read("dim_boundary").drop("shape"))

    @cached_property
    def site_months(self) -> DataFrame:
        """Clean weather readings aggregated by site and month."""
        return materialize(weather.aggregate_by_site_month(self.read("clean_weather")))

    @cached_property
    def area_sites(self) -> DataFrame:
        """The weather sites assigned to each area."""
        sites = weather.get_distinct_sites(self.read("clean_weather"))
        return weather.choose_sites(self.read("clean_boundaries"), sites)

    @cached_property
    def study_weather(self) -> DataFrame:
        """Monthly weather for the study areas. Facts exist only for these areas and months."""
        monthly_weather, areas = run_concurrently(
            self.spark, lambda: self.read("dim_weather"), lambda: self.areas
        )
        study_weather = semi_join(monthly_weather, areas, "boundary_id").drop(
            "weather_id"
        )
        return self._computed("dim_weather", study_weather)

    @cached_property
    def monthly_counts(self) -> DataFrame:
        """The ``crime_count`` of the facts per area, month and crime type."""
        return self.fact_counts("crime_type")

    @cached_property
    def trend_counts(self) -> DataFrame:
        """Monthly counts for the years and crime types included in trend analysis."""
        return marts.trend_counts(self.monthly_counts, self.rules)

    @cached_property
    def trend_weather(self) -> DataFrame:
        """Study area weather for the years included in trend analysis."""
        return marts.filter_trend_years(self.study_weather, self.rules)

    def respell(self, df: DataFrame, *labels: str) -> DataFrame:
        """Replace label values with the canonical values from their dimensions."""
        columns = df.columns
        for label in labels:
            df = look_up_member(df, self.read(f"dim_{label}").select(label), label)
        return df.select(*columns)

    def in_study(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``boundary_id`` and ``date_id`` are both in the study."""
        date_filtered = semi_join(df, self.read("dim_date"), "date_id")
        return semi_join(date_filtered, self.areas, "boundary_id")

    def placed_counts(self, *columns: str) -> DataFrame:
        """Count incidents in the study by area, month and ``columns``, as ``crime_count``.

        Unlike the facts, this includes incidents without a force, a crime type or weather data.
        """
        grid, _ = run_concurrently(self.spark, lambda: self.grid, lambda: self.areas)
        area_incidents = fact.join_incidents_to_boundaries(
            self.read("clean_incidents"), grid, "date_id", *columns
        )
        counts = area_incidents.groupBy(*AREA_MONTH_KEYS, *columns).agg(
            count("*").alias("crime_count")
        )
        return self.in_study(counts)

    def facts(self, *labels: str, period: Column | None = None) -> DataFrame:
        """Return each fact's area, month, coordinates and canonical values for ``labels``.

        ``period`` is a predicate on ``year`` and ``date_id``, applied before any join.
        """
        period_filter = lit(True) if period is None else period
        columns = [*AREA_MONTH_KEYS, *POSITION_COLUMNS, *labels]
        if self.is_current("fact_incident"):
            stored_facts = self.read("fact_incident").filter(period_filter)
            return fact.resolve_label_keys(
                stored_facts, self._label_dimensions(labels)
            ).select(*columns)

        def build_candidates() -> DataFrame:
            incidents = cleanse.with_date_id(self.read("clean_incidents")).filter(
                period_filter
            )
            return fact.find_fact_candidates(incidents, self.grid, *labels)

        return self._confirm_facts(build_candidates, labels).select(*columns)

    def fact_counts(self, *columns: str, **derived_keys: Column) -> DataFrame:
        """Count facts by area, month and ``columns`` (labels or coordinates), as ``crime_count``.

        ``derived_keys`` adds grouping keys computed from the coordinates. Uses the stored counts
        where possible; otherwise scans the incidents once. The result is materialized for reuse.
        """
        grain = [
            *AREA_MONTH_KEYS,
            *(key.alias(name) for name, key in derived_keys.items()),
        ]
        labels = [column for column in columns if column in LABELS]
        count_expr = count("*").alias("crime_count")
        if self.is_current("fact_incident"):
            keys = [
                f"{column}_id" if column in labels else column for column in columns
            ]
            counts_table = self.stored_counts()
            can_roll_up = not derived_keys and set(keys) <= set(GRAIN)
            if can_roll_up and are_counts_current(
                counts_table, self.stored("fact_incident")
            ):
                df, count_expr = counts_table.read(), F.sum("crime_count").alias(
                    "crime_count"
                )
            else:
                df = self.read("fact_incident")
            counts = df.groupBy(*grain, *keys).agg(count_expr)
            return materialize(
                fact.resolve_label_keys(counts, self._label_dimensions(labels))
            )

        def build_candidates() -> DataFrame:
            candidates = fact.find_fact_candidates(
                self.read("clean_incidents"), self.grid, *labels
            )
            keys = [
                folded(column) if column in labels else column for column in columns
            ]
            return materialize(candidates.groupBy(*grain, *keys).agg(count_expr))

        return self._confirm_facts(build_candidates, labels)

    def _confirm_facts(
        self, build_candidates: Callable[[], DataFrame], labels: Iterable[str]
    ) -> DataFrame:
        """Load inputs concurrently, keep candidates with weather data and canonicalize labels."""
        df, area_months, label_dimensions = run_concurrently(
            self.spark,
            build_candidates,
            lambda: self.study_weather,
            lambda: self._label_dimensions(labels),
        )
        df = semi_join(df, area_months, *AREA_MONTH_KEYS)
        for label, dimension in label_dimensions.items():
            df = look_up_member(df, dimension.select(label), label)
        return df

    def _label_dimensions(self, labels: Iterable[str]) -> dict[str, DataFrame]:
        names = {label: f"dim_{label}" for label in labels}
        return {
            label: self._computed(name, self.read(name))
            for label, name in names.items()
        }

    def _computed(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a dimension unless current and broadcastable, so joins know its size."""
        return df if self.is_current(name) and is_broadcastable(df) else materialize(df)
