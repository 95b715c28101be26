"""Helpers for working on a narrow row index and packing wide rows to avoid name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    first,
    least,
    lit,
    lpad,
    sequence,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from isobeat.llm.distributed import flag_with_bloom_filter
from isobeat.operators.joins import is_broadcastable, repartition_if_small
from isobeat.storage.scratch import materialize

COPIES_PER_ARRAY = 100_000


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct, alongside the given derived columns."""
    derived_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("row"), *derived_columns)


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def row_hash(docs: DataFrame) -> Column:
    """Return a deterministic 128-bit hash of all columns. Duplicate rows get the same hash."""
    values = []
    for name, dtype in docs.dtypes:
        column = col("`" + name.replace("`", "``") + "`")
        hashable = "map<" not in dtype and "variant" not in dtype
        values += [column.isNull(), column if hashable else column.cast("string")]
    halves = (lpad(F.hex(xxhash64(lit(salt), *values)), 16, "0") for salt in range(2))
    return unhex(concat(*halves))


def build_row_index(docs: DataFrame, **expressions: Column) -> DataFrame:
    """Scan the documents once and materialize a narrow index with one row per document.

    The index has the given ``expressions``, the row hash as ``key``, and a zero-based ``repeat``
    number for duplicate rows. ``(key, repeat)`` is unique even when ids are null or duplicated.
    """
    columns = (expression.alias(name) for name, expression in expressions.items())
    return number_duplicates(
        repartition_if_small(docs).select(row_hash(docs).alias("key"), *columns)
    )


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows with a zero-based ``repeat`` number that distinguishes duplicates."""
    counts = rows.groupBy(rows.columns).count()
    return materialize(repeat_rows(counts, col("count"), "repeat").drop("count"))


def join_decisions_to_docs(
    docs: DataFrame, index: DataFrame, decisions: DataFrame
) -> DataFrame:
    """For each decision, the document that its ``key`` names, with the decision's other columns.

    The documents are read again, so they must not have changed since ``index_rows``. Each distinct
    row is shuffled once, under a key that no other row has. If the decisions are few enough to be
    broadcast, only the rows that the ``index`` shows to be repeated are.
    """
    decisions, rows = materialize(decisions), pack_rows(docs, key=row_hash(docs))
    result_cols = [name for name in decisions.columns if name != "key"]
    if not is_broadcastable(decisions):
        return unpack_rows(
            rows.dropDuplicates(["key"]).join(decisions.hint("merge"), "key"),
            *result_cols,
        )
    rows = flag_with_bloom_filter(rows, index.filter("repeat = 1"), "may_repeat")
    deduped = (
        rows.filter("may_repeat")
        .dropDuplicates(["key"])
        .union(rows.filter("NOT may_repeat"))
    )
    return unpack_rows(deduped.join(broadcast(decisions), "key"), *result_cols)


def replicate_docs(docs: DataFrame, decisions: DataFrame, copies: Column) -> DataFrame:
    """Return each document ``copies`` times, evaluating ``copies`` against its decision.

    ``decisions`` must contain the ``key`` of every row. Rows with exactly one copy bypass the
    shuffle; only rows flagged by a Bloom filter of the other keys are joined to their decision.
    """
    totals = decisions.groupBy("key").agg(F.sum(copies - 1).alias("extra"))
    changed = materialize(totals.filter("extra != 0"))
    rows = flag_with_bloom_filter(
        pack_rows(docs, key=row_hash(docs)), changed, "may_change"
    )
    deduped = rows.filter("may_change").groupBy("key")
    deduped = deduped.agg(first("row").alias("row"), count("*").alias("present"))
    joined = deduped.join(changed.hint("merge"), "key", "left")
    replicated = repeat_rows(joined, col("present") + zeroifnull("extra"), "copy")
    return unpack_rows(
        replicated.select("row").union(rows.filter("NOT may_change").select("row"))
    )


def repeat_rows(rows: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Emit ``times`` copies of each row, numbered from 0, in chunks that bound the array size."""
    chunk_starts = sequence(lit(0), times - 1, lit(COPIES_PER_ARRAY))
    indices = sequence(
        col(index_col), least(col(index_col) + COPIES_PER_ARRAY, times) - 1
    )
    chunks = rows.filter(times > 0).withColumn(index_col, explode(chunk_starts))
    return chunks.withColumn(index_col, explode(indices))
