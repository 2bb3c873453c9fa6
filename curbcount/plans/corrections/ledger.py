"""Track each trip's contribution to demand and how corrections change it.

Raw trips are read once into a narrow table bucketed by trip ID. Each batch of corrections is looked
up in that table and appends one ledger row per changed trip. Totals are updated from those rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.functions.numeric import finite_or_null, is_finite
from curbcount.plans.batch.trips import REQUIRED_COLUMNS, TripRules, accepted_trips
from curbcount.plans.corrections.trip_store import (
    PRECEDENCE_COLUMNS,
    filter_newer_corrections,
    get_latest_corrections,
)
from curbcount.schemas import CORRECTIONS_SCHEMA, DEMAND_KEY
from curbcount.sources.bucketed import BucketedTable
from curbcount.sources.files import join_path
from curbcount.sources.versioned import ChangeLog
from curbcount.sources.workspace import stage, staging_scope

LEDGER_KEY = [*DEMAND_KEY, "tip_scale"]
AMOUNT_COLUMNS = ["trips", "revenue", "miles", "seconds", "tip_rates"]

# A change retracts "original" (raw rows) or "superseded" (an earlier correction) and adds "current".
VERSION_TYPES = ["original", "superseded", "current"]


def sum_columns(column_names: Sequence[str] = tuple(AMOUNT_COLUMNS)) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]


def _tip_scale() -> Column:
    """Return the tip rate's order of magnitude, or the rate itself if null, NaN or infinite.

    Rates are summed separately per scale, so retracting a huge or NaN rate doesn't corrupt the rest.
    """
    rate = F.col("tip_rate")
    magnitude = F.coalesce(F.floor(F.log10(rate) / 3).cast("double"), F.lit(-math.inf))
    return F.when(is_finite(rate), magnitude).otherwise(rate)


class CorrectionLedger:
    """Trip contributions and their change log, stored under ``path``. Not safe for concurrent writers."""

    def __init__(
        self, spark: SparkSession, path: str, rules: TripRules = TripRules()
    ) -> None:
        self.rules = rules
        self.originals = BucketedTable(
            spark, join_path(path, "contributions"), "trip_id"
        )
        self.log = ChangeLog(spark, join_path(path, "correction_ledger"))

    def create(self, raw_trips: DataFrame) -> None:
        """Store the raw trips' contributions if they aren't already stored."""
        originals = self._contributions(raw_trips, "original")
        self.originals.create(originals)
        precedence_columns = (
            F.lit(None).cast(CORRECTIONS_SCHEMA[name].dataType).alias(name)
            for name in PRECEDENCE_COLUMNS
        )
        version_columns = (
            F.col("original").alias(version_type) for version_type in VERSION_TYPES
        )
        self.log.create_empty(
            originals.select("trip_id", *precedence_columns, *version_columns).schema
        )

    def record(self, corrections: DataFrame) -> None:
        """Append each trip's latest correction if it is newer than any already logged. Idempotent."""
        with staging_scope(corrections.sparkSession):
            projected = corrections.select(
                "trip_id", *PRECEDENCE_COLUMNS, *REQUIRED_COLUMNS
            )
            latest_corrections = stage(get_latest_corrections(projected))
            self.log.append(
                filter_newer_corrections(
                    latest_corrections,
                    self.log.read().join(latest_corrections, "trip_id", "left_semi"),
                )
                .join(self.originals.matching(latest_corrections), "trip_id", "left")
                .join(
                    self._contributions(latest_corrections, "current"),
                    "trip_id",
                    "left",
                )
                .withColumn("original", F.when(F.isnull("old"), F.col("original")))
                .withColumn("superseded", F.col("old.current"))
            )

    def changes_after(self, batch_id: int) -> DataFrame:
        """Return the ``side``, key and amounts of contributions added or retracted after ``batch_id``."""
        entries = self.log.after(batch_id).unpivot([], VERSION_TYPES, "side", "entry")
        return entries.filter("entry IS NOT NULL").select("side", "entry.*")

    def _contributions(self, raw_trips: DataFrame, version_type: str) -> DataFrame:
        """Return one row per valid trip. Duplicates are partially aggregated before the shuffle."""
        source_columns = (
            F.lit(1),
            "trip_total",
            "trip_miles",
            "trip_seconds",
            finite_or_null("tip_rate"),
        )
        return (
            accepted_trips(raw_trips, self.rules)
            .groupBy("trip_id", *DEMAND_KEY, _tip_scale().alias("tip_scale"))
            .agg(
                *(
                    F.sum(column).alias(name)
                    for column, name in zip(source_columns, AMOUNT_COLUMNS)
                )
            )
            .select(
                "trip_id", F.struct(*LEDGER_KEY, *AMOUNT_COLUMNS).alias(version_type)
            )
        )
