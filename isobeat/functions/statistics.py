"""Linear regression aggregates that return null for insufficient or degenerate data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from isobeat.functions.numbers import snap_to_zero

# A column whose range (max - min) is below this threshold is treated as constant.
MIN_SPAN = 1e-6


def is_non_constant(x: Column) -> Column:
    """Aggregate: return whether ``x`` varies; null if there are no values."""
    return F.max(x) - F.min(x) >= MIN_SPAN


def gradient(y: Column, x: Column) -> Column:
    """Aggregate: compute the slope published by the warehouse, (E[xy] - E[x]E[y]) / var(x).

    Each mean skips only its own nulls, so E[y] includes rows where ``x`` is null. The result is
    the least-squares slope plus a bias, which is zero if ``x`` is never null. Computing it in
    that form avoids catastrophic cancellation between nearly equal sums of squares.
    """
    paired_y_mean = avg(when(x.isNotNull(), y))
    covariance = covar_pop(y, x) + avg(x) * (paired_y_mean - avg(y))
    return when(is_non_constant(x), snap_to_zero(try_divide(covariance, var_pop(x))))


def least_squares_line(y: Column, x: Column) -> list[Column]:
    """Aggregate: compute ``slope``, ``intercept`` and ``r_squared`` where ``x`` is not null."""
    y_varies = is_non_constant(when(x.isNotNull(), y))
    return [
        when(is_non_constant(x), snap_to_zero(regr_slope(y, x))).alias("slope"),
        when(is_non_constant(x), snap_to_zero(regr_intercept(y, x))).alias("intercept"),
        when(is_non_constant(x) & y_varies, snap_to_zero(regr_r2(y, x))).alias(
            "r_squared"
        ),
    ]


def correlation(y: Column, x: Column) -> Column:
    """Aggregate: compute Pearson's r over rows where ``x`` is not null.

    Returns null if there are fewer than three such rows or either variable is constant.
    """
    paired_y = when(x.isNotNull(), y)
    r = try_divide(covar_pop(y, x), stddev_pop(paired_y) * stddev_pop(x))
    return when(
        (count(x) >= 3) & is_non_constant(x) & is_non_constant(paired_y),
        snap_to_zero(r),
    )


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate: compute the mean of ``value_col`` with ``weight_col`` as frequency weights."""
    x, w = col(value_col), col(weight_col)
    return try_divide(F.sum(x * w), F.sum(when(x.isNotNull(), w)))
