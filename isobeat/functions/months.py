"""Calendar arithmetic. The warehouse has a monthly grain."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    date_sub,
    floor,
    instr,
    lit,
    pmod,
    substr,
    substring,
    trim,
    unix_seconds,
    weekday,
    when,
)

from isobeat.functions.numbers import parse_integer

# January of this year has date_id 1.
BASE_YEAR = 2011

PLAUSIBLE_YEARS = (1850, 2149)

# The months of each meteorological season.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}

# Maximum number of days in a month.
MAX_DAYS = 31

_SECONDS_PER_DAY = 86_400


def split_year_month(text: Column | str) -> tuple[Column, Column]:
    """Parse ``YYYY-MM`` text into year and month, each null if it is not an integer.

    The year is the first four characters. The month is everything after the first dash, or the
    whole string if there is no dash. Neither value is range-checked.
    """
    trimmed = trim(text)
    fallback_year = parse_integer(substring(trimmed, 1, 4))
    fallback_month = parse_integer(substr(trimmed, instr(trimmed, "-") + 1))
    # Fast path: one regex match, which Spark reuses for both columns, handles nearly all rows.
    is_canonical = trimmed.rlike(r"\A[0-9]{4}-[0-9]{2}\z")
    return (
        when(is_canonical, substring(trimmed, 1, 4).try_cast("int")).otherwise(
            fallback_year
        ),
        when(is_canonical, substring(trimmed, 6, 2).try_cast("int")).otherwise(
            fallback_month
        ),
    )


def date_id(year: Column, month: Column) -> Column:
    """Return the sequential month key; null unless the year is set and the month is 1 to 12."""
    month_index = (year.cast("long") - BASE_YEAR) * 12 + month
    return when(month.between(1, 12), month_index.try_cast("int"))


def year_of(date_key: Column) -> Column:
    """Return the calendar year of a ``date_id``."""
    return (floor((date_key - 1) / 12) + BASE_YEAR).cast("int")


def filing_year(year: Column) -> Column:
    """Return the partition year. Implausible years map to null to avoid spurious partitions."""
    return when(year.between(*PLAUSIBLE_YEARS), year)


def month_of(date_key: Column) -> Column:
    """Return the month of a ``date_id``, from 1 to 12."""
    return pmod(date_key - 1, lit(12)) + 1


def season_of(month: Column) -> Column:
    """Return the season of a month; null for values outside 1 to 12."""
    return coalesce(
        *(when(month.isin(*months), name) for name, months in SEASONS.items())
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))
