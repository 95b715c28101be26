"""Test documents covering edge cases. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, create_map, lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that collide with the operators' own columns or need quoting.
CONFLICTING_COLUMNS = (
    "row key repeat count size Shard slot score predicted digest fingerprint hashes found n_hit "
    "contaminated part start token_ids label training weight copies _parts _range a.b c`d"
).split()


def generate_text(seed, n_words, vocabulary=500):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


LONG_TEXT = generate_text(0, 60_000, 50_000)
EDGE_CASE_ROWS = [
    (1, "The same\ttext", "a"),
    (2, "the SAME\ttext", "a"),
    (3, "ÉCOLE Straße 😀\u00a0x", "é"),
    (4, "école straße 😀\u00a0x", None),
    (5, None, "a"),
    (6, "", "b"),
    (7, " \n ", None),
    (8, LONG_TEXT, "b"),
    (9, LONG_TEXT + " and an ending", "b"),
    (10, "x" * 300_000, "a"),
    (11, "a repeated row", "a"),
    (11, "a repeated row", "a"),
    (11, "another text under a repeated id", "b"),
    (None, "a text without an id", "b"),
    (None, "a repeated row", None),
    (None, None, None),
    (-5, "one", "B"),
]


def documents(spark, rows):
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_documents(spark):
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    tags = create_map(lit("id"), col("doc_id")).alias("tags")
    return documents(spark, EDGE_CASE_ROWS).select("*", *extra_columns, tags)


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def tally(docs):
    """Count the occurrences of each (doc_id, text, source) tuple."""
    return Counter(map(tuple, docs.select("doc_id", "text", "source").collect()))


def assert_extra_columns_preserved(docs, replaced=()):
    row = docs.first().asDict()
    assert len(set(map(str.lower, docs.columns))) == len(docs.columns)
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced
    )
    assert row["tags"] == {"id": row["doc_id"]}
