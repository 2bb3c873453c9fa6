"""Size-checked broadcasts, null-safe joins, and group aggregates joined back to their rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_of

# About a 100 MB broadcast, assuming a short key and a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count``, a measured upper bound, is within the limit.

    Broadcasting avoids shuffling the other side. Larger inputs use a sort-merge join, where Spark
    can split skewed keys.
    """
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats null keys as equal."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def flag_matching_rows(df: DataFrame, lookup_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking rows that match a ``lookup_df`` row on all lookup columns."""
    flagged_keys = lookup_df.distinct().withColumn(flag_col, F.lit(True))
    return join_null_safe(df, flagged_keys, lookup_df.columns, "left").fillna(
        {flag_col: False}
    )


def with_aggregates(
    df: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates as columns, or global aggregates if ``by`` is empty.

    A window would send a whole group to one task. Here groups are partially aggregated before the
    shuffle, and Spark can broadcast the result or split a skewed group in the join. ``df`` is read
    twice, so it should be materialized.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if by:
        return join_null_safe(df, df.groupBy(*by).agg(*agg_exprs), by)
    global_aggs = df.agg(F.struct(*agg_exprs)).scalar()
    return df.withColumn("_overall", global_aggs).select(*df.columns, "_overall.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def pad_groups(df: DataFrame, **key_values: Iterable[object]) -> DataFrame:
    """Add an otherwise null row for each combination of the given key values.

    Aggregates skip nulls, so grouping by those keys then reports empty groups too, without a join.
    """
    padding = df.sparkSession.range(1, numPartitions=1)
    for name, values in key_values.items():
        padding = padding.withColumn(name, F.explode(F.lit(list(values))))
    return union_all([df, padding.select(*key_values)])
