"""Content fingerprints for detecting changes to the small raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json, xxhash64

from isobeat.operators.frames import union_with_source


def fingerprint_tables(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the sum of row hashes for each table (0 if empty), computed in a single job.

    The fingerprint is sensitive to changed values and duplicate rows, but not to row order or file
    layout, so re-exporting the same data does not count as a change.
    """
    if not tables:
        return {}
    # Serialize to JSON first: hashing values directly ignores null positions and array boundaries.
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28, 0)").alias("hash")
    hashes = union_with_source(
        {name: df.select(row_hash) for name, df in tables.items()}
    )
    hash_sums = dict(hashes.groupBy("table_name").sum("hash").collect())
    return {name: int(hash_sums.get(name, 0)) for name in tables}
