"""Strict numeric parsing, and arithmetic that returns null instead of raising errors.

Spark's built-in casts accept ``NaN``, ``1d`` and tab-padded text, and catch an exception for
every invalid value. Validating with a regex first is stricter, and faster on dirty data.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_SHORT_DECIMAL = r"-?[0-9]{1,18}+(?:\.[0-9]*+)?"
_INTEGER = r"[+-]?[0-9]++"

EPSILON = 1e-7


def parse_integer(text: Column) -> Column:
    """Parse a plain 32-bit integer with optional space padding; null if invalid."""
    return when(text.rlike(_anchor_with_padding(_INTEGER)), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional space padding, sign and exponent; null if invalid."""
    number = text.try_cast("double")
    # Fast path: nearly all values are too short to overflow, so they are cast only once.
    is_short = text.rlike(_anchor_with_padding(_SHORT_DECIMAL))
    is_finite = text.rlike(_anchor_with_padding(DECIMAL)) & (F.abs(number) < math.inf)
    return when(is_short | is_finite, number)


def square(value: Column) -> Column:
    """Square a value by multiplication, which is much faster than the JVM's ``pow``."""
    return value * value


def snap_to_zero(value: Column) -> Column:
    """Replace values smaller in magnitude than ``EPSILON`` with 0 to drop floating-point noise."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``; null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, value_col: str) -> Column:
    """Aggregate: sum a column over rows matching ``condition``; 0 if none match."""
    return sum_or_zero(when(condition, col(value_col)))


def uniform_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudo-random number in the open interval (0, 1).

    Unlike ``rand``, it is deterministic across task retries and independent of partitioning.
    """
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(2**52)


def _anchor_with_padding(pattern: str) -> str:
    return rf"\A *+{pattern} *+\z"
