"""Column expressions for words and shingles. All of them treat null as an empty string."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(column, lit(""))


def lowercase_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def shingle_hashes(text: Column | str, size: int) -> Column:
    """Return the XXH64 (seed 42) of each shingle of ``size`` ASCII-lowercased, space-joined words.

    Duplicates are kept. A text with fewer words yields one shingle, or none if it has no words.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                concat_ws(" ", *(get(words, start + k) for k in range(size)))
            )

        starts = sequence(lit(0), greatest(F.size(words) - size, lit(0)))
        return when(F.size(words) > 0, transform(starts, hash_shingle)).otherwise(
            array()
        )

    # Bind the words as a lambda argument so the text is tokenized once, not once per shingle.
    words = regexp_extract_all(lowercase_ascii(text), lit(WORD_PATTERN), 0)
    return transform(array(words), hash_shingles)[0]
