"""Least-squares trend lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import has_multiple_values
from curbcount.operators.joins import with_aggregates


def line_fit(x: str, y: str) -> Column:
    """Aggregate the non-null (x, y) pairs into a struct of points, slope, intercept and r_squared.

    The last three are null with fewer than two distinct x values. Constant columns are detected by
    comparing min and max, because merging partial aggregates can give them a tiny nonzero variance.
    """
    both_non_null = F.col(x).isNotNull() & F.col(y).isNotNull()
    paired_y = F.when(both_non_null, F.col(y))
    x_varies = has_multiple_values(F.when(both_non_null, F.col(x)))
    y_varies = has_multiple_values(paired_y)

    def guard_zero_variance(
        estimate: Column, constant_y_fallback: Column | float
    ) -> Column:
        return F.when(x_varies & y_varies, estimate).when(x_varies, constant_y_fallback)

    return F.struct(
        F.regr_count(y, x).alias("points"),
        guard_zero_variance(F.regr_slope(y, x), 0.0).alias("slope"),
        guard_zero_variance(F.regr_intercept(y, x), F.min(paired_y)).alias("intercept"),
        guard_zero_variance(F.regr_r2(y, x), 1.0).alias("r_squared"),
    )


def fit_linear_trend(
    points: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit an unweighted linear regression of y on x, returning one row per group."""
    return points.groupBy(*by).agg(line_fit(x, y).alias("_line")).select(*by, "_line.*")


def with_trends(
    points: DataFrame, trends: Mapping[str, tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Add a column of per-group fitted values for each name and (x, y) pair in ``trends``.

    ``points`` is read twice, so materialise it first.
    """
    fitted = with_aggregates(
        points, by, **{name: line_fit(*xy_cols) for name, xy_cols in trends.items()}
    )
    return fitted.withColumns(
        {
            name: F.col(f"{name}.intercept") + F.col(f"{name}.slope") * F.col(x)
            for name, (x, _) in trends.items()
        }
    )
