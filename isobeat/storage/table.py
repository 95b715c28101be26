"""A snapshot-based Parquet table with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, and its append mode
duplicates rows when a job is rerun. To avoid both, each write goes to a new folder (a *part*), and
a small versioned manifest then lists the folders that make up the table::

    fact_incident/part=3f9c.../year=2014/area_bucket=3/*.parquet
    fact_incident/_editions/00000002.json

If a job fails before writing the manifest, the previous snapshot remains current. This module never
deletes data; ``unused_folders`` lists what a retention job can remove. Concurrent writers to the
same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from isobeat.storage.files import Location

PART = "part"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTS_PER_COMPACTION = 8

# Load ID prefix for micro-batches. Spark replays only the last batch, so only its ID is retained.
BATCH_PREFIX = "batch-"

CheckFn = Callable[[DataFrame], object]
SaveFn = Callable[[DataFrame, str, Sequence[str]], None]


def save_plainly(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet files using the session's settings."""
    rows.write.parquet(path, partitionBy=partition_by)


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version: its schema, its folders, and the part containing each load.

    ``origin`` is the version at which the table was last rebuilt, when its keys may have changed.
    ``inputs`` records lineage, such as the version of each source table and the fingerprint of each
    sheet. ``resolve`` is the query that selects the current version of each row.
    """

    number: int = 0
    origin: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, str] = field(default_factory=dict)
    inputs: dict[str, int] = field(default_factory=dict)
    resolve: str | None = None


@dataclass
class Table:
    """A stored Parquet table, optionally partitioned.

    A *load ID* identifies a delivery or a micro-batch. It is committed with its rows, and a load
    that is already committed is skipped, making the write idempotent. A ``check`` validates the
    written rows before the commit and can reject them by raising. All rows pass through ``lay_out``
    before ``save`` writes them to files, and the ``after_write`` hook runs after each write.

    For merge-on-read, a writer appends row versions and supplies ``resolve``, a query over
    ``{versions}``. The query is stored with the table, so every reader gets the current rows.
    """

    spark: SparkSession
    location: str
    partition_by: str | Sequence[str] | None = None
    after_write: Callable[["Table"], object] = lambda table: None
    lay_out: Callable[[DataFrame], DataFrame] = lambda rows: rows
    resolve: str | None = None
    save: SaveFn = save_plainly

    def __post_init__(self):
        columns = self.partition_by or ()
        self.partition_by = [columns] if isinstance(columns, str) else list(columns)

    def edition(self, version: int | None = None) -> Snapshot:
        """Return a snapshot, by default the current one (version 0 if never written)."""
        if version is None:
            manifests = [
                name for name in self._at("_editions").names() if name.endswith(".json")
            ]
            version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        if version == 0:
            return Snapshot()
        metadata = json.loads(self._at(f"_editions/{version:08d}.json").read_text())
        field_names = {entry.name for entry in fields(Snapshot)}
        return Snapshot(
            **{name: value for name, value in metadata.items() if name in field_names}
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.edition().number > 0

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has already been committed."""
        return load_id in self.edition().loads

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read the table's current rows, or all rows in the part containing ``load_id``."""
        snapshot = self.edition()
        if snapshot.number == 0:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        if load_id is None:
            return self._current_rows(snapshot)
        folders = [
            folder
            for folder in snapshot.folders
            if part_of(folder) == snapshot.loads[load_id]
        ]
        return self.scan(folders, snapshot.schema)

    def scan(self, folders: Sequence[str], schema: dict | None = None) -> DataFrame:
        """Read all rows in ``folders``, by default with the current snapshot's schema."""
        table_schema = StructType.fromJson(schema or self.edition().schema)
        reader = self.spark.read.schema(
            StructType(list(table_schema)).add(PART, StringType())
        )
        paths = [f"{self.location}/{folder}" for folder in folders]
        df = reader.load(paths, "parquet", basePath=self.location).drop(PART)
        return (
            df if df.columns == table_schema.names else df.select(*table_schema.names)
        )

    def replace(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        check: CheckFn | None = None,
        inputs: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        Without a ``load_id`` this is a full rebuild, which clears the table's load history.
        """
        previous = self.edition() if load_id else Snapshot(self.edition().number)
        return self._write(previous, rows, load_id, lambda old, new: new, check, inputs)

    def append(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        check: CheckFn | None = None,
        inputs: Mapping[str, int] | None = None,
        instead_of: Collection[str] = (),
    ) -> DataFrame:
        """Append rows, replacing any folders in ``instead_of``, and return the whole table."""
        replaced_folders = set(instead_of)

        def append_folders(old: list[str], new: list[str]) -> list[str]:
            return [folder for folder in old if folder not in replaced_folders] + new

        return self._write(self.edition(), rows, load_id, append_folders, check, inputs)

    def confirm(self, inputs: Mapping[str, int]) -> DataFrame:
        """Record newer inputs in a metadata-only commit and return the unchanged rows."""
        previous = self.edition()
        snapshot = replace(
            previous, number=previous.number + 1, inputs={**previous.inputs, **inputs}
        )
        return self._commit(snapshot)

    def replace_partitions(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        inputs: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return the whole table."""
        if not self.partition_by:
            raise ValueError(f"{self.location} is not partitioned")

        def replace_folders(old: list[str], new: list[str]) -> list[str]:
            replaced = {folder.split("/", 1)[1] for folder in new}
            return [
                folder for folder in old if folder.split("/", 1)[1] not in replaced
            ] + new

        return self._write(
            self.edition(), rows, load_id, replace_folders, inputs=inputs
        )

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the newest parts into one, applying ``transform``, once enough have accumulated.

        Compaction starts at a part only if it is no larger than all later parts combined. Small
        appends therefore never rewrite a large table, and both the part count and the write
        amplification stay logarithmic in the table's size.
        """
        snapshot = self.edition()
        parts = list(dict.fromkeys(map(part_of, snapshot.folders)))
        sizes = [self._at(part).size() for part in parts]
        for start in range(len(parts) - PARTS_PER_COMPACTION + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                to_compact = [
                    folder
                    for folder in snapshot.folders
                    if part_of(folder) in parts[start:]
                ]
                self.append(transform(self.scan(to_compact)), instead_of=to_compact)
                return

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by old snapshots and by interrupted or rejected writes."""
        active_parts = set(map(part_of, self.edition().folders))
        parts = [name for name in self._at("").names() if name.startswith(f"{PART}=")]
        return [f"{self.location}/{part}" for part in parts if part not in active_parts]

    def _write(
        self,
        previous: Snapshot,
        rows: DataFrame,
        load_id: str | None,
        select_folders: Callable[[list[str], list[str]], list[str]],
        check: CheckFn | None = None,
        inputs: Mapping[str, int] | None = None,
    ) -> DataFrame:
        if load_id in previous.loads:
            self.after_write(self)
            return self.read()
        part = f"{PART}={uuid.uuid4().hex}"
        rows = self.lay_out(rows)
        self.save(rows, f"{self.location}/{part}", self.partition_by)
        new_folders = [part]
        for _ in self.partition_by:
            entries = (
                (folder, name)
                for folder in new_folders
                for name in self._at(folder).names()
            )
            new_folders = [
                f"{folder}/{name}" for folder, name in entries if "=" in name
            ]
        if check:
            check(self.scan(new_folders, rows.schema.jsonValue()))
        folders = select_folders(previous.folders, new_folders)
        if folders != new_folders and set(rows.columns) != set(self.scan([]).columns):
            raise ValueError(
                f"{self.location} has other columns, and must be built anew"
            )
        replaced_parts = set(map(part_of, previous.folders)) - set(
            map(part_of, folders)
        )
        loads = {
            name: part if load_part in replaced_parts else load_part
            for name, load_part in previous.loads.items()
            if not (load_id and name.startswith(BATCH_PREFIX))
        }
        snapshot = Snapshot(
            number=previous.number + 1,
            origin=previous.origin or previous.number + 1,
            schema=rows.schema.jsonValue(),
            folders=folders,
            loads=loads | ({load_id: part} if load_id else {}),
            inputs=previous.inputs | dict(inputs or {}),
            resolve=self.resolve or previous.resolve,
        )
        return self._commit(snapshot)

    def _commit(self, snapshot: Snapshot) -> DataFrame:
        self._at(f"_editions/{snapshot.number:08d}.json").create_text(
            json.dumps(asdict(snapshot))
        )
        self.after_write(self)
        return self._current_rows(snapshot)

    def _current_rows(self, snapshot: Snapshot) -> DataFrame:
        df = self.scan(snapshot.folders, snapshot.schema)
        return self.spark.sql(snapshot.resolve, versions=df) if snapshot.resolve else df

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.location}/{relative_path}")


def part_of(folder: str) -> str:
    """Return the top-level part folder of the write that produced ``folder``."""
    return folder.split("/")[0]


def parse_partition_values(folder: str) -> dict[str, str | None]:
    """Parse a folder path into a mapping of partition columns to string values."""
    segments = (segment.split("=") for segment in folder.split("/"))
    return {
        column: None if value == NULL_PARTITION else value for column, value in segments
    }
