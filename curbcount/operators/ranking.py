"""Running totals and ranks over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
rows evenly, apply the window within each partition, and add the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbcount.functions import ColumnOrName
from curbcount.operators.joins import join_null_safe
from curbcount.sources.workspace import checkpoint


def _sum_before(value_col: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value_col).over(preceding_rows), F.lit(0))


def running_totals_from_slices(
    df: DataFrame,
    group_col: str,
    partition_col: str,
    order_by: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute ``running_totals`` for rows already split into ordered ranges by ``partition_col``."""
    group_window = Window.partitionBy(
        group_col
    )  # One row per range, so this window is small.
    offsets = (
        df.groupBy(group_col, partition_col)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            group_col,
            partition_col,
            *(
                _sum_before(name, group_window.orderBy(partition_col)).alias(
                    f"{name}_before"
                )
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    partition_window = Window.partitionBy(group_col, partition_col).orderBy(*order_by)
    return df.join(offsets, [group_col, partition_col]).withColumns(
        {
            f"{name}_before": F.col(f"{name}_before")
            + _sum_before(name, partition_window)
            for name in sum_cols
        }
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_before``, the sum over the group's preceding rows, and ``<col>_total``.

    ``order_by`` must be unique within a group, since tied rows can't be split across partitions.
    """
    # A struct makes the join key null-safe, and the constant puts ungrouped data in a single group.
    helper_cols = {"_group": F.struct(F.lit(0), *by), "_slice": F.spark_partition_id()}
    # Range boundaries are sampled. Checkpoint so both reads and any retries see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumns(helper_cols)
    )
    return running_totals_from_slices(
        partitioned, "_group", "_slice", order_by, sum_cols
    ).drop(*helper_cols)


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``."""
    running_counts = running_totals(
        df.withColumn("_rows", F.lit(1)), order_by, ["_rows"], by
    )
    return running_counts.drop("_rows").withColumnsRenamed(
        {"_rows_before": "position", "_rows_total": "group_size"}
    )


def value_distribution(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``count``, ``count_before`` and ``count_total`` for each distinct non-null value."""
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    return running_totals(counts, [value_col], ["count"], by)


def with_mean_rank(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a one-based ``rank``, giving ties their mean rank, and drop rows with a null value.

    ``df`` is read twice, so materialise it first.
    """
    rank = F.col("count_before") + (F.col("count") + 1) / 2
    ranks = value_distribution(df, value_col, by).select(
        *by, value_col, rank.alias("rank")
    )
    return join_null_safe(df, ranks, [*by, value_col])
