"""Maps rare spelling variants to frequent words at edit distance 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from isobeat.llm.distributed import look_up
from isobeat.llm.kernels.near_words import count_neighbours
from isobeat.llm.text import lowercase_ascii
from isobeat.operators.frames import union_all
from isobeat.operators.joins import repartition_if_small
from isobeat.storage.scratch import materialize

LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10
ROWS_PER_INDEX = 50_000


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z is lowercased. Texts are never truncated, null texts have no words, and duplicate rows
    are counted separately.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    texts = repartition_if_small(docs.select("doc_id", "text"))
    words = texts.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", lowercase_ascii("word"))


def count_vocabulary(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by ``min_length`` and ``min_count``."""
    words = occurrences.groupBy("word").agg(count("*").alias("n"))
    return words.filter((F.length("word") >= min_length) & (col("n") >= min_count))


def group_variants(
    vocabulary: DataFrame,
    dominance: float = DOMINANCE_RATIO,
    rows_per_index: int = ROWS_PER_INDEX,
) -> DataFrame:
    """Map each ``word`` with count ``n`` to the more frequent spelling that it is a variant of.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution;
    ``n_near`` is the neighbour count. ``form`` is the most frequent neighbour (the smallest by code
    point on a tie), provided its count ``form_n`` is at least ``dominance * n``; otherwise both are
    null. ``root`` is the end of the ``form`` chain, or the word itself if it has no form.

    Counts for the same word are summed. Rows without a word or a positive count are ignored, as are
    other columns. Words may have any length. Empty input produces empty output.

    The vocabulary is partitioned into FM-indexes of about ``rows_per_index`` rows, so that each
    pair of neighbours shares an index. Pairs are counted locally and never shuffled.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    valid_rows = vocabulary.filter((col("word") != "") & (col("n") > 0))
    words = materialize(
        valid_rows.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )
    keyed_words, row_count = _build_blocking_keys(words, rows_per_index)
    shard = pmod("key", lit(row_count // rows_per_index + 1))
    neighbour_stats = (
        keyed_words.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(
            count_neighbours, "word string, n_near long, best string, best_n long"
        )
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(struct(-col("best_n"), "best"))["best"].alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )
    is_variant = col("best_n") >= dominance * col("n")
    variants = words.join(neighbour_stats, "word", "left").select(
        "word",
        when(is_variant, col("best")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(is_variant, col("best_n")).alias("form_n"),
    )
    variants = materialize(variants)
    root = coalesce("root", "word").alias("root")
    with_roots = variants.join(_resolve_roots(variants), "word", "left")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _build_blocking_keys(
    words: DataFrame, max_rows_per_key: int
) -> tuple[DataFrame, int]:
    """Generate blocking keys that co-locate neighbours, and return the keyed rows and their count.

    Each row represents an edit in the span ``[low, high)`` of a word of ``length`` letters: either
    the word itself or one a letter longer. ``key`` hashes the prefix and suffix around the span,
    which both words share. Spans start as half the word and are bisected again for hot keys. In the
    worst case a key's words differ in just one letter, so the alphabet size bounds their number.
    """
    low = col("low")
    high = col("high")
    length = col("length")

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("low"), end.alias("high"))

    def bisect(rows: DataFrame) -> DataFrame:
        middle = shiftright(low + high, 1)
        halves = inline(array(make_span(low, middle), make_span(middle, high)))
        key = xxhash64(left("word", low), right("word", length - high))
        return (
            rows.select("word", "n", length, halves)
            .filter(low < high)
            .withColumn("key", key)
        )

    lengths = explode(array(F.length("word"), F.length("word") + 1))
    rows = bisect(
        words.withColumn("length", lengths).withColumns({"low": lit(0), "high": length})
    )
    finalized, row_count = [], 4 * words.count()
    while True:
        key_counts = rows.filter(high - low > 1).groupBy("key").count()
        hot_keys = materialize(key_counts.filter(col("count") > max_rows_per_key))
        extra_rows = hot_keys.agg(F.sum("count")).first()[0]
        if not extra_rows:
            return union_all([*finalized, rows]), row_count
        flagged = look_up(rows, hot_keys, "key", how="left")
        must_split = isnotnull("count") & (high - low > 1)
        finalized.append(flagged.filter(~must_split).drop("count"))
        rows, row_count = (
            materialize(bisect(flagged.filter(must_split))),
            row_count + extra_rows,
        )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer doubling."""
    edges = variants.filter(isnotnull("form")).selectExpr("word", "form AS root")
    while True:
        next_hops = edges.selectExpr("word AS root", "root AS onward")
        joined = materialize(look_up(edges, next_hops, "root", how="left"))
        edges = joined.select("word", coalesce("onward", "root").alias("root"))
        if joined.filter(isnotnull("onward")).isEmpty():
            return edges
