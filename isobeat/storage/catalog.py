"""Register stored tables in the catalog so that SQL clients and dashboards can query them.

An entry is repointed to a new snapshot with a single ``ALTER`` rather than dropped and recreated,
so readers see either the old or the new snapshot even if a job is interrupted.
"""

from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from isobeat.storage.files import Location
from isobeat.storage.table import PART, Snapshot, Table, parse_partition_values

PUBLISHED_MARKER = "Published by isobeat"
_STAGING_SUFFIX = "__next"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_literal(location)}")


def register_table(table: Table, name: str, as_view: bool = True) -> None:
    """Register the table's current snapshot in the catalog under ``name``.

    By default the entry is a view over the snapshot's directories, exposing only the latest version
    of each row. Tables that always have one directory can use ``as_view=False`` for an external table.
    """
    entry = _describe_entry(table.spark, name)
    if (
        entry
        and entry.get("Comment") != PUBLISHED_MARKER
        and not _references_table(table, name, entry)
    ):
        raise ValueError(
            f"{name} is taken by something that this warehouse did not publish"
        )
    register = _register_view if as_view else _register_external_table
    register(table, table.edition(), name, entry)


def follow_table(table: Table, name: str) -> None:
    """Repoint a catalog entry to the current snapshot if it already references this table."""
    entry = _describe_entry(table.spark, name) or _describe_entry(
        table.spark, name + _STAGING_SUFFIX
    )
    if _references_table(table, name, entry):
        is_single_dir = not table.partition_by and len(table.edition().folders) == 1
        register_table(
            table, name, as_view=entry["Type"] == "VIEW" or not is_single_dir
        )


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a view. Avoids ``OR REPLACE``, which would briefly drop it."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {query}")


def _register_external_table(
    table: Table, edition: Snapshot, name: str, entry: dict
) -> None:
    """Create or update an external table for the snapshot.

    Columns appended by an upgrade are added first and read as null until the location is updated.
    """
    spark, (directory,) = table.spark, edition.folders
    schema = _snapshot_schema(edition)
    location = f"{table.location}/{directory}"
    catalog_cols = entry.get("columns", {})
    leading_cols = {
        field.name: field.dataType.simpleString()
        for field in schema[: len(catalog_cols)]
    }
    if entry.get("Type") != "EXTERNAL" or leading_cols != catalog_cols:
        definition = f"({schema.toDDL()}) USING parquet COMMENT '{PUBLISHED_MARKER}' LOCATION {_sql_literal(location)}"
        _create_entry(spark, "TABLE", name, definition, entry)
        return
    if len(schema) > len(catalog_cols):
        spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({schema[len(catalog_cols) :].toDDL()})"
        )
    if entry["Location"] != location:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_literal(location)}")


def _register_view(table: Table, edition: Snapshot, name: str, entry: dict) -> None:
    """Register the snapshot's partitions in an external backing table and point the view at it."""
    spark = table.spark
    backing_table = _listing_prefix(table, name) + _digest(
        edition.folders, edition.schema
    )
    query = f"SELECT * EXCEPT ({PART}) FROM {backing_table}"
    if edition.resolve:
        query = edition.resolve.format(versions=f"({query})").strip()
    if entry.get("View Text") == query:
        return

    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {backing_table} ({_snapshot_schema(edition).add(PART, StringType()).toDDL()})"
        f" USING parquet PARTITIONED BY ({', '.join([PART, *table.partition_by])})"
        f" LOCATION {_sql_literal(table.location)}"
    )
    if edition.folders:
        partitions = " ".join(
            _partition_clause(table, directory) for directory in edition.folders
        )
        spark.sql(f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {partitions}")
    if entry.get("Type") == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        _create_entry(
            spark, "VIEW", name, f"COMMENT '{PUBLISHED_MARKER}' AS {query}", entry
        )

    namespace, prefix = _listing_prefix(table, name).rsplit(".", 1)
    for row in spark.sql(f"SHOW TABLES IN {namespace} LIKE '{prefix}*'").collect():
        if not backing_table.lower().endswith(row.tableName):
            spark.sql(f"DROP TABLE {namespace}.{row.tableName}")


def _create_entry(
    spark: SparkSession, object_type: str, name: str, definition: str, entry: dict
) -> None:
    """Create a table or view, replacing any ``entry`` whose schema or type ``ALTER`` cannot migrate.

    Replacement is only needed after a library upgrade. A staging entry is created first, so that
    the next write to the table restores the entry if the job stops between the drop and the create.
    """
    staging_name = name + _STAGING_SUFFIX
    if entry:
        spark.sql(f"CREATE {object_type} IF NOT EXISTS {staging_name} {definition}")
        _drop_entry(spark, name, entry)
    spark.sql(f"CREATE {object_type} {name} {definition}")
    _drop_entry(spark, staging_name, _describe_entry(spark, staging_name))


def _drop_entry(spark: SparkSession, name: str, entry: dict) -> None:
    """Drop the entry only if it is a view or an external table, so no data is deleted."""
    object_type = {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(entry.get("Type"))
    if object_type:
        spark.sql(f"DROP {object_type} {name}")


def _describe_entry(spark: SparkSession, name: str) -> dict:
    """Return an entry's catalog metadata and ``columns``, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    rows = [row[:2] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()]
    separator_index = rows.index(("", ""))
    entry = dict(rows[separator_index:], columns=dict(rows[:separator_index]))
    if "Location" in entry:
        entry["Location"] = Location(spark, entry["Location"]).qualified()
    return entry


def _references_table(table: Table, name: str, entry: dict) -> bool:
    if entry.get("Type") == "EXTERNAL":
        return f"{entry['Location']}/".startswith(f"{table.location}/")
    return _listing_prefix(table, name) in entry.get("View Text", "")


def _listing_prefix(table: Table, name: str) -> str:
    return f"{name}__{_digest(table.location)}_"


def _digest(*values: object) -> str:
    return sha256(repr(values).encode()).hexdigest()[:12]


def _snapshot_schema(edition: Snapshot) -> StructType:
    return StructType.fromJson(edition.schema).toNullable()


def _partition_clause(table: Table, directory: str) -> str:
    partition_spec = (
        f"{column} = {'NULL' if value is None else _sql_literal(value)}"
        for column, value in parse_partition_values(directory).items()
    )
    return f"PARTITION ({', '.join(partition_spec)}) LOCATION {_sql_literal(f'{table.location}/{directory}')}"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
