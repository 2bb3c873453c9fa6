"""Build a corrected snapshot of the raw trips and diff it against the previous one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_failures
from curbcount.operators.versions import deduplicate_by_key


def apply_corrections(raw_trips: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Replace all rows of each corrected trip with its latest correction. Other trips keep duplicates."""
    return raw_trips.join(latest_corrections, "trip_id", "left_anti").unionByName(
        latest_corrections.select(raw_trips.columns)
    )


def compare_versions(
    before: DataFrame, after: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Return each trip's row counts in both snapshots, its ``change`` type and its changed columns.

    Only corrected trips can differ, so just the IDs are read for all other trips.
    """
    tagged_ids = [
        before.selectExpr("trip_id", "true AS earlier"),
        after.selectExpr("trip_id", "false AS earlier"),
    ]
    count_exprs = map(
        F.expr, ["count_if(earlier) AS rows_before", "count_if(!earlier) AS rows_after"]
    )
    old_trips, new_trips = (
        deduplicate_by_key(
            snapshot.join(latest_corrections, "trip_id", "left_semi"), ["trip_id"]
        ).select("trip_id", F.struct("*").alias(alias))
        for snapshot, alias in ((before, "old"), (after, "new"))
    )
    changed_columns = all_failures(
        {name: f"old.{name} <=> new.{name}" for name in sorted(before.columns)}
    )
    column_diffs = old_trips.join(new_trips, "trip_id").select(
        "trip_id", changed_columns.alias("differing")
    )
    change_type = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .when(F.array_size("differing") > 0, "changed")
        .otherwise("same")
    )
    row_counts = tagged_ids[0].union(tagged_ids[1]).groupBy("trip_id").agg(*count_exprs)
    return row_counts.join(column_diffs, "trip_id", "left").select(
        "trip_id",
        change_type.alias("change"),
        "rows_before",
        "rows_after",
        F.coalesce("differing", F.array()).alias("changed_columns"),
    )
