"""Resumable month-by-month backfill of demand for the full trip history.

Months are YYYYMM integers, such as 201703. The table is partitioned by month, and a month is
complete once its partition is registered, which happens atomically with committing its rows.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbcount.functions.periods import year_month
from curbcount.plans.batch.demand import join_census, aggregate_monthly_demand
from curbcount.plans.batch.trips import (
    START,
    TripRules,
    prepare_trips,
    cast_start_timestamp,
)
from curbcount.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the demand history table, which has ``year`` and the 23 demand columns."""
    return VersionedTable(spark, path, F.col("year") * 100 + F.col("month"))


def _list_trip_months(raw_trips: DataFrame) -> list[Row]:
    """List the calendar months that have raw trips, in order. Reads only the start column."""
    dated_trips = cast_start_timestamp(raw_trips).filter(F.isnotnull(START))
    trips_by_month = dated_trips.groupBy(year_month(START).alias("month"))
    return sorted(
        trips_by_month.agg(
            F.min(START).cast("string").alias("first"),
            F.max(START).cast("string").alias("last"),
        ).collect()
    )


def backfill(
    raw_trips: DataFrame,
    census: DataFrame,
    table: VersionedTable,
    redo: Collection[int] = (),
    months_per_step: int = 1,
    rules: TripRules = TripRules(year=None),
) -> list[int]:
    """Backfill missing months, reprocess those in ``redo``, and return the months built.

    ``census`` is the clean layer and is used for all years. An interruption loses at most one batch
    of ``months_per_step`` months. Larger batches save scans when raw trips aren't sorted by time.
    """
    if months_per_step < 1:
        raise ValueError("a step must have at least one month")
    trips = prepare_trips(raw_trips, rules).withColumn("year", F.year(START))

    def compute_demand(trips_df: DataFrame) -> DataFrame:
        return join_census(
            aggregate_monthly_demand(trips_df, ["year"]), census, ["year"]
        )

    table.create_empty(compute_demand(trips).schema)
    completed_months = {int(month) for month in table.partitions()} - set(redo)
    pending = [
        row for row in _list_trip_months(raw_trips) if row.month not in completed_months
    ]
    for offset in range(0, len(pending), months_per_step):
        batch = pending[offset : offset + months_per_step]
        months = [row.month for row in batch]
        # The range filter enables data skipping; isin excludes completed months within the range.
        in_batch_range = F.col(START).between(batch[0].first, batch[-1].last)
        demand = compute_demand(
            trips.filter(in_batch_range & year_month(START).isin(months))
        )
        table.replace_partitions(demand, [str(month) for month in months])
        logger.info("demand is complete for %s", months)

    built_months = [row.month for row in pending]
    if (
        stale_partitions := {str(month) for month in set(redo) - set(built_months)}
        & table.partitions()
    ):
        table.replace_partitions(table.read(()), stale_partitions)
    return built_months
