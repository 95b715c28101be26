"""Label normalization and matching.

Trimming removes spaces only; tabs and no-break spaces are preserved. Matching is case-insensitive.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    replace,
    trim,
    try_element_at,
    when,
)


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label for comparison."""
    return lower(trim(text))


def blank_to_null(text: Column | str) -> Column:
    """Trim text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def coalesce_trimmed(text: Column | str, fallback: Column | str) -> Column:
    """Coalesce ``text`` with ``fallback`` and trim the result. Blanks are not treated as null."""
    return trim(coalesce(text, fallback))


def strip_marker(text: Column | str, marker: str) -> Column:
    """Remove every occurrence of the literal ``marker``."""
    return replace(text, lit(marker), lit(""))


def look_up(text: Column | str, mapping: Mapping[str, str | int]) -> Column:
    """Look up a label in ``mapping``; null if there is no match."""
    if not mapping:
        return lit(None)
    entries = [
        lit(item)
        for label, value in mapping.items()
        for item in (_normalize_literal(label), value)
    ]
    return try_element_at(create_map(*entries), normalize_label(text))


def recode(text: Column | str, aliases: Mapping[str, str]) -> Column:
    """Map a label through ``aliases``; unmapped labels are only trimmed."""
    return coalesce(look_up(text, aliases), trim(text))


def is_one_of(text: Column | str, labels: Iterable[str]) -> Column:
    """Return whether a label is in ``labels``."""
    return normalize_label(text).isin([_normalize_literal(label) for label in labels])


def membership_flag(text: Column | str, labels: Iterable[str]) -> Column:
    """Return 1 if a label is in ``labels`` and 0 otherwise, including for null."""
    return when(is_one_of(text, labels), 1).otherwise(0)


def _normalize_literal(label: str) -> str:
    return label.strip(" ").lower()
