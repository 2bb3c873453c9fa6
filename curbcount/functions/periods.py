"""Column expressions for calendar periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcount.functions import ColumnOrName, to_column

MONTHS = range(1, 13)


def in_period(timestamp: ColumnOrName, start: date, end: date) -> Column:
    """Return whether ``start <= timestamp < end``.

    Spark casts the bounds to the column's type, which avoids time zone shifts. Unlike a filter on
    ``year()``, this predicate is pushed down to the file scan.
    """
    timestamp = to_column(timestamp)
    return (timestamp >= str(start)) & (timestamp < str(end))


def in_year(timestamp: ColumnOrName, year: int) -> Column:
    """Return whether the timestamp falls in the given calendar year."""
    return in_period(timestamp, date(year, 1, 1), date(year + 1, 1, 1))


def explode_months() -> Column:
    """Generate one row per month number, 1 to 12."""
    return F.explode(F.sequence(F.lit(MONTHS[0]), F.lit(MONTHS[-1])))


def year_month(timestamp: ColumnOrName) -> Column:
    """Return the year and month as a YYYYMM integer, such as 201703."""
    return F.year(timestamp) * 100 + F.month(timestamp)
