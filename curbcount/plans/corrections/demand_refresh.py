"""Incrementally refresh a stored demand table from trip corrections."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.functions.numeric import sum_if
from curbcount.plans.batch.demand import join_census
from curbcount.plans.batch.trips import TripRules
from curbcount.plans.corrections.ledger import (
    AMOUNT_COLUMNS,
    LEDGER_KEY,
    CorrectionLedger,
    sum_columns,
)
from curbcount.schemas import DEMAND_KEY
from curbcount.sources.files import join_path
from curbcount.sources.versioned import VersionedTable
from curbcount.sources.workspace import stage, staging_scope


def _build_demand(totals: DataFrame, census: DataFrame) -> DataFrame:
    trip_count = F.sum("trips")
    tip_scale = F.col("tip_scale")
    tip_rate_sum = F.sum(
        F.when(tip_scale >= math.inf, tip_scale).otherwise(F.col("tip_rates"))
    )
    monthly_demand = totals.groupBy(DEMAND_KEY).agg(
        trip_count.alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("miles") / trip_count).alias("avg_trip_miles"),
        (F.sum("seconds") / trip_count / 60).alias("avg_trip_minutes"),
        (F.sum("revenue") / trip_count).alias("avg_trip_total"),
        F.try_divide(tip_rate_sum, sum_if(tip_scale.isNotNull(), "trips")).alias(
            "avg_tip_rate"
        ),
    )
    return join_census(monthly_demand, census)


class IncrementalDemandTable:
    """A demand ``table`` stored with its running totals, so corrections can be applied as deltas.

    Every ``census`` argument must be the clean census layer.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: TripRules = TripRules()
    ) -> None:
        self.ledger = CorrectionLedger(spark, path, rules)
        self.table = VersionedTable(
            spark, join_path(path, "current_demand"), F.col("month")
        )
        self._totals = VersionedTable(
            spark, join_path(path, "demand_sums"), F.col("month")
        )

    def create(self, raw_trips: DataFrame, census: DataFrame) -> None:
        """Create the uncorrected demand table if it doesn't exist. Only this step reads raw trips."""
        self.ledger.create(raw_trips)
        originals = self.ledger.originals.read().select("original.*")
        self._totals.create(originals.groupBy(LEDGER_KEY).agg(*sum_columns()))
        self.table.create(_build_demand(self._totals.read(), census))

    def apply(self, corrections: DataFrame, census: DataFrame) -> None:
        """Upsert or delete the tract-months affected by a batch of corrections.

        Batches may arrive out of order, overlap or repeat. An interrupted batch is safe to retry.
        """
        self.ledger.record(corrections)
        applied_batch_id = self._totals.last_batch()
        latest_batch_id = self.ledger.log.last_batch()
        if applied_batch_id == latest_batch_id:
            return
        sign = F.when(F.col("side") == "current", 1).otherwise(-1)
        signed_amounts = ((sign * F.col(name)).alias(name) for name in AMOUNT_COLUMNS)
        with staging_scope(census.sparkSession):
            deltas = self.ledger.changes_after(applied_batch_id).select(
                *LEDGER_KEY, *signed_amounts
            )
            deltas = stage(deltas.groupBy(LEDGER_KEY).agg(*sum_columns()))
            months = self._totals.partitions_of(deltas)
            totals = (
                self._totals.read(months)
                .unionByName(deltas)
                .groupBy(LEDGER_KEY)
                .agg(*sum_columns())
            )
            totals = stage(totals.filter("trips > 0"))
            updated_demand = _build_demand(
                totals.join(deltas, DEMAND_KEY, "left_semi"), census
            )
            self.table.upsert(updated_demand, DEMAND_KEY, stale=deltas)
            self._totals.replace_partitions(totals, months, latest_batch_id)
