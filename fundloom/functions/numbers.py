"""Safe arithmetic: missing or undefined results are null, never NaN, infinity or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.functions.columns import ColumnOrName, as_column

TRADING_DAYS_PER_YEAR = 252

# Relative tolerance: values that differ by at most this fraction of the larger one are equal.
RELATIVE_EPSILON = 1e-12


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor``, or null on division by zero or overflow."""
    return finite_or_null(F.try_divide(dividend, divisor))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1``."""
    return ratio(new, old) - 1


def annualise_volatility(daily_stddev: ColumnOrName) -> Column:
    """Annualise the standard deviation of daily returns."""
    return as_column(daily_stddev) * math.sqrt(TRADING_DAYS_PER_YEAR)


def as_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("bigint")


def exceeds_with_tolerance(
    left: ColumnOrName, right: ColumnOrName, tolerance: float = RELATIVE_EPSILON
) -> Column:
    """Check ``left > right`` with a relative tolerance, to ignore floating-point error."""
    left, right = as_column(left), as_column(right)
    return left - right > tolerance * F.greatest(F.abs(left), F.abs(right))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def safe_corr(x: ColumnOrName, y: ColumnOrName, min_deviation: float = 0.0) -> Column:
    """Aggregate complete pairs to a Pearson correlation, or null if a column is nearly constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    x_stddev = F.stddev_samp(x)
    y_stddev = F.stddev_samp(y)
    correlation = clamp(ratio(F.covar_samp(x, y), x_stddev * y_stddev), -1.0, 1.0)
    return F.when(F.least(x_stddev, y_stddev) >= min_deviation, correlation)
