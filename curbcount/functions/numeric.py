"""Ratios, logarithms, bins and aggregates that give the same result with ANSI mode on or off."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcount.functions import ColumnOrName, to_column

LOG_OFFSET = 0.01

# Keeps values on a bin's lower edge in that bin: 0.15 / 0.05 is just below 3 in floating point.
_BIN_EDGE_EPSILON = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), to_column(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null and NaN map to ``high``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    divisor = to_column(denominator).cast("double")
    return F.when(divisor > 0, F.try_divide(numerator, divisor))


def truncate_to_count(value: ColumnOrName) -> Column:
    """Truncate a positive number to an integer, saturating at the maximum bigint."""
    return F.coalesce(to_column(value).try_cast("long"), F.lit(2**63 - 1))


def log_rate(rate: ColumnOrName, offset: float = LOG_OFFSET) -> Column:
    """Return ``log10(rate + offset)``. The offset keeps the result defined for a rate of 0."""
    return F.log10(to_column(rate) + offset)


def bin_index(
    value: ColumnOrName, width: Column | float, origin: float = 0.0
) -> Column:
    """Return the index of the value's fixed-width bin. Bins include their lower edge."""
    return F.floor((to_column(value) - origin) / width + _BIN_EDGE_EPSILON)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether a group has more than one distinct non-null value."""
    return F.min(value) < F.max(value)


def stable_mean(col_name: str, weight: str | None = None) -> Column:
    """Compute a group's mean, returning the exact value when all values are equal.

    A tract's census values repeat on each of its rows. Summing and dividing can introduce a
    rounding error of one ULP, which is enough to break a tie or cross an inclusive range bound.
    ``weight`` must be 0 where the value is null.
    """
    mean_sql = f"avg(double({col_name}))"
    if weight:
        mean_sql = f"try_divide(sum({col_name} * {weight}), sum({weight}))"
    return F.expr(f"if(min({col_name}) < max({col_name}), {mean_sql}, min({col_name}))")


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum the value over a group's rows that match the condition, returning 0 if none do."""
    return F.coalesce(F.sum(F.when(condition, to_column(value))), F.lit(0))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation of complete pairs, or null unless both columns vary."""
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y) & is_finite(corr),
        clamp(corr, -1.0, 1.0),
    )


def weighted_sum(values: Iterable[ColumnOrName], weights: Iterable[float]) -> Column:
    """Return the row-wise weighted sum of the columns, using constant weights."""
    pairs = zip(values, weights, strict=True)
    return sum(to_column(value) * float(weight) for value, weight in pairs)
