"""Detects and collapses periodic runs: word sequences that repeat consecutively in a text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, when

from isobeat.llm.kernels.repetitions import RunRules, describe_texts
from isobeat.llm.text import text_or_empty
from isobeat.operators.joins import repartition_if_small

RESULT_COLUMN_TYPES = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed": "string",
}


def find_periodic_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Add the ``n_words``, ``runs`` and ``collapsed`` columns to each row.

    Words are case-sensitive and split on ASCII whitespace. A run is a span of words with minimal
    period ``period`` that meets the length thresholds in ``rules`` and cannot be extended in either
    direction. Runs may nest and overlap; they are sorted by ``start`` (a zero-based word offset),
    then by period. ``collapsed`` drops every word that lies in a run after that run's first period,
    and joins the remaining words with single spaces.

    Each text is grammar-compressed and searched in full in the task that reads it, using memory
    linear in its length and no large shuffle. Null or empty texts have no words and no runs.
    Duplicate rows get identical results, and empty input produces empty output. Other columns pass
    through unless they share a name with a result column.
    """

    def describe(texts: pa.Array) -> pa.Array:
        return describe_texts(texts, rules)

    schema = ", ".join(f"{name} {dtype}" for name, dtype in RESULT_COLUMN_TYPES.items())
    result = arrow_udf(describe, schema)(text_or_empty())
    return repartition_if_small(docs).withColumns(
        {name: result[name] for name in RESULT_COLUMN_TYPES}
    )


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the first run with the highest length / period ratio, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
