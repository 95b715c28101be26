"""Detects n-gram overlap between documents and benchmarks, to keep test data out of training."""

from collections.abc import Callable
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from isobeat.llm.distributed import look_up, cache_per_worker, running_totals
from isobeat.llm.kernels.wu_manber import Matcher
from isobeat.llm.rows import pack_rows, row_hash, unpack_rows
from isobeat.llm.text import text_or_empty
from isobeat.operators.frames import union_all
from isobeat.operators.joins import select_with_pushdown_barrier, repartition_if_small
from isobeat.storage.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# Each worker holds about five bytes of lookup tables per byte of benchmark text.
PASS_BYTES = 48 * 2**20
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
OVERLAP_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids")


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_pct: float = CONTAMINATED_PERCENT,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of digits, letters (with A-Z lower-cased) and non-ASCII characters. An n-gram is
    ``ngram_size`` consecutive words of an item, or all words of a shorter item. A document word is
    a hit if it lies within any n-gram match. Adds ``n_words``, ``n_hit``, ``hit_spans`` (0-based,
    end-exclusive word ranges), ``item_ids`` (distinct, sorted strings) and ``contaminated``, which
    is true if there is a hit and hits make up at least ``threshold_pct`` percent of the words.

    Null or empty text has no words, in a document or an item. Items with a null id still match but
    are not listed. Duplicate rows are each evaluated, texts are never truncated, other columns pass
    through, and empty input gives empty output.

    Patterns are broadcast in batches of up to ``pass_bytes`` plus one item. A benchmark that fits
    in one batch takes one scan and no shuffle; a larger one takes one scan per batch.
    """
    return unpack_rows(
        _search(docs, benchmark, ngram_size, threshold_pct, pass_bytes),
        *OVERLAP_COLUMNS,
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_pct: float = CONTAMINATED_PERCENT,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_overlap`` flags as contaminated, leaving the rest unchanged."""
    flagged = _search(docs, benchmark, ngram_size, threshold_pct, pass_bytes)
    return unpack_rows(flagged.filter(~col("contaminated")))


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    threshold_pct: float,
    pass_bytes: int,
) -> DataFrame:
    *other_batches, last_batch = _split_benchmark(benchmark, pass_bytes)
    rows = pack_rows(
        repartition_if_small(docs), key=row_hash(docs), text=text_or_empty()
    )
    results = rows.select(
        "row", "key", _build_search_udf(last_batch, ngram_size)("text").alias("found")
    )
    results = results.select("row", "key", "found.*")
    if other_batches:
        results = _merge_hits(
            results,
            union_all(
                _scan_for_hits(rows, _build_search_udf(batch, ngram_size))
                for batch in other_batches
            ),
        )
    n_hit = col("n_hit")
    return results.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))
    )


def _split_benchmark(benchmark: DataFrame, pass_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= pass_bytes:
        return [items]
    with_offsets = materialize(
        running_totals(items, [], ["item_id", xxhash64("text")], before=item_bytes)
    )
    batch_col = expr(f"before div {pass_bytes}")
    batch_ids = [row[0] for row in with_offsets.select(batch_col).distinct().collect()]
    return [
        with_offsets.filter(batch_col == batch_id).drop("before")
        for batch_id in batch_ids
    ]


def _build_search_udf(items: DataFrame, ngram_size: int) -> Callable[[str], Column]:
    columns = (column.combine_chunks() for column in items.toArrow().columns)
    get_matcher = cache_per_worker(items.sparkSession, Matcher, *columns, ngram_size)

    def search(texts: pa.Array) -> pa.Array:
        return get_matcher()(texts)

    result_schema = (
        f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
    )
    return arrow_udf(search, result_schema)


def _scan_for_hits(rows: DataFrame, search_udf: Callable[[str], Column]) -> DataFrame:
    """Scan the documents once and materialize the results of only those with hits."""
    results = rows.select("key", search_udf("text").alias("found"))
    hits = select_with_pushdown_barrier(results, col("found.n_hit") > 0, "key", "found")
    return materialize(hits.dropDuplicates(["key"]))


def _merge_hits(results: DataFrame, other_hits: DataFrame) -> DataFrame:
    """Merge the hits from the other scans into the results of the last scan."""
    hits_by_key = other_hits.groupBy("key").agg(
        flatten(collect_list("found.hit_spans")).alias("more_spans"),
        flatten(collect_list("found.item_ids")).alias("more_ids"),
    )

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last["end"], span["end"]))
        merged_spans = concat(F.slice(acc, 1, size(acc) - 1), array(extended))
        return when(span["start"] <= last["end"], merged_spans).otherwise(
            array_append(acc, span)
        )

    all_spans = sort_array(concat("hit_spans", coalesce("more_spans", array())))
    all_ids = sort_array(array_union("item_ids", coalesce("more_ids", array())))
    merged = look_up(
        results, materialize(hits_by_key), "key", how="left", salt=col("key")
    ).withColumns(
        {
            "hit_spans": aggregate(all_spans, array().cast(SPANS_SCHEMA), merge_span),
            "item_ids": all_ids,
        }
    )
    span_lengths = transform("hit_spans", lambda span: span["end"] - span["start"])
    return merged.withColumn("n_hit", aggregate(span_lengths, lit(0).cast("long"), add))
