"""Exact quantiles and box plots (Tukey, Exploratory Data Analysis, 1977).

The p-quantile of n sorted values is interpolated linearly at position 1 + p(n - 1).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcount.functions.numeric import sum_if
from curbcount.operators.joins import join_null_safe
from curbcount.operators.ranking import value_distribution

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = (
    1.5  # Distance from the quartiles to the outlier fences, in interquartile ranges.
)


def exact_quantiles(
    rows: DataFrame, value: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the named quantiles of non-null values, one row per group. Groups may be any size."""

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("count_before") <= index, F.col(value)))

    def interpolate_quantile(probability: float) -> Column:
        index = (F.col("count_total") - 1) * probability
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(index % 1)
        )

    distribution = value_distribution(rows, value, by)
    return distribution.groupBy(*by).agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )


def with_quartiles(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add the quartiles of each row's group. ``rows`` is read twice, so materialise it first."""
    return join_null_safe(rows, exact_quantiles(rows, value, QUARTILES, by), by, "left")


def is_outlier(value: str) -> Column:
    """Return whether the value is outside Tukey's fences. Requires ``q1`` and ``q3`` columns."""
    fence_offset = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    return (
        F.col(value)
        .between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
        .eqNullSafe(False)
    )


def _compute_box_plot_stats(
    rows: DataFrame, value: str, by: Sequence[str], frequency: Column
) -> DataFrame:
    outlier_flag = is_outlier(value)
    inlier_value = F.when(~outlier_flag, F.col(value))
    return (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(
            F.sum(frequency).alias("points"),
            (F.sum(F.col(value).cast("double") * frequency) / F.sum(frequency)).alias(
                "mean_value"
            ),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            sum_if(outlier_flag, frequency).alias("outliers"),
        )
    )


def box_stats(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, quartiles, whiskers and outlier count for each group.

    Groups with only null values are omitted. ``rows`` is read twice, so materialise it first.
    """
    return _compute_box_plot_stats(with_quartiles(rows, value, by), value, by, F.lit(1))


def discrete_box_stats(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute ``box_stats`` in a single pass for a low-cardinality column.

    Rows are pre-aggregated by value, so a task holds only a group's distinct values.
    """
    quartiles = F.percentile(value, list(QUARTILES.values()), F.col("count"))
    counts = (
        rows.groupBy(*by, value)
        .count()
        .withColumn("quartiles", quartiles.over(Window.partitionBy(*by)))
        .withColumns(
            {name: F.get("quartiles", index) for index, name in enumerate(QUARTILES)}
        )
    )
    return _compute_box_plot_stats(counts, value, by, F.col("count"))
