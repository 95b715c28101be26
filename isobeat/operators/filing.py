"""Hash bucketing for growing tables, so that key lookups scan only a few small partitions.

Each write is hash-partitioned by key, with a bucket count based on its size. A key therefore
falls in one bounded-size bucket per write, regardless of the total table size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, pmod

from isobeat.operators.joins import semi_join
from isobeat.storage.table import Table, parse_partition_values

BUCKET_COLUMN = "key_bucket"
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 250_000
# Caps the partition directories created per write. Beyond this limit, buckets grow instead.
MAX_BUCKETS = 2**16


def file_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Add ``key_bucket`` and rebalance on it, for writing to a table partitioned by that column."""
    required_buckets = max(MIN_BUCKETS, -(-rows.count() // ROWS_PER_BUCKET))
    num_buckets = min(1 << (required_buckets - 1).bit_length(), MAX_BUCKETS)
    return rows.withColumn(BUCKET_COLUMN, _bucket_id(key, num_buckets)).hint(
        "rebalance", BUCKET_COLUMN
    )


def look_up_bucketed_rows(table: Table, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows matching ``keys_df``, pruning partitions that cannot contain those keys."""
    bucket_by_folder = {
        folder: int(parse_partition_values(folder)[BUCKET_COLUMN])
        for folder in table.edition().folders
    }
    bucket_counts = {
        1 << bucket.bit_length() - 1 for bucket in bucket_by_folder.values()
    }
    buckets_df = keys_df.select(
        explode(array(*(_bucket_id(key, num_buckets) for num_buckets in bucket_counts)))
    )
    target_buckets = {row[0] for row in buckets_df.distinct().collect()}
    folders = [
        folder
        for folder, bucket in bucket_by_folder.items()
        if bucket in target_buckets
    ]
    return semi_join(table.scan(folders), keys_df, key)


def _bucket_id(key: str, num_buckets: int) -> Column:
    """Return the key's bucket ID, whose highest set bit encodes the write's bucket count."""
    return pmod(F.hash(key), lit(num_buckets)) + num_buckets
