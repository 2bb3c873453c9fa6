"""A stored trip table with one current version per trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.operators.columns import require_columns
from curbcount.operators.versions import deduplicate_by_key, latest_per_key
from curbcount.schemas import CORRECTIONS_SCHEMA
from curbcount.sources.bucketed import BucketedTable
from curbcount.sources.files import join_path
from curbcount.sources.versioned import ChangeLog
from curbcount.sources.workspace import stage, staging_scope

# The latest published_at takes precedence (null is earliest); the highest correction_id breaks ties.
PRECEDENCE_COLUMNS = ["published_at", "correction_id"]


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each trip."""
    require_columns(corrections, ["trip_id", *PRECEDENCE_COLUMNS], "trip correction")
    return latest_per_key(corrections, ["trip_id"], PRECEDENCE_COLUMNS)


def filter_newer_corrections(
    latest_corrections: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Keep corrections newer than their trip's latest stored version, which is attached as ``old``."""
    latest_stored = get_latest_corrections(stored_versions).select(
        "trip_id", F.struct("*").alias("old")
    )
    stored_precedence = F.struct(
        *(F.col("old")[name].alias(name) for name in PRECEDENCE_COLUMNS)
    )
    return latest_corrections.join(latest_stored, "trip_id", "left").filter(
        F.struct(*PRECEDENCE_COLUMNS) > stored_precedence
    )


class TripStore:
    """A merge-on-read trip table: a base bucketed by trip ID plus an overlay of applied corrections.

    Merges only append to the overlay, so write volume scales with batch size rather than table size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.base = BucketedTable(spark, join_path(path, "base"), "trip_id")
        self.overlay = ChangeLog(spark, join_path(path, "overlay"))

    def create(self, raw_trips: DataFrame) -> None:
        """Create the table if it doesn't exist, with all source columns, deduplicated by trip ID."""
        null_precedence = {
            name: F.lit(None).cast(CORRECTIONS_SCHEMA[name].dataType)
            for name in PRECEDENCE_COLUMNS
        }
        trips = deduplicate_by_key(raw_trips, ["trip_id"])
        trips = trips.withColumns({"status": F.lit("original"), **null_precedence})
        self.base.create(trips)
        self.overlay.create_empty(trips.schema)

    def merge(self, corrections: DataFrame) -> None:
        """Upsert corrections by trip ID, setting ``status`` to "corrected" or "added".

        A correction applies only if it is newer than the stored version, so merges are idempotent
        and independent of ordering and batching.
        """
        with staging_scope(corrections.sparkSession):
            latest_corrections = stage(get_latest_corrections(corrections))
            prior_corrections = self.overlay.read().join(
                latest_corrections, "trip_id", "left_semi"
            )
            changes = filter_newer_corrections(
                latest_corrections,
                self.base.matching(latest_corrections).unionByName(prior_corrections),
            )
            status = F.when(F.col("old.status") != "added", "corrected").otherwise(
                "added"
            )
            self.overlay.append(changes.withColumn("status", status))

    def read(self) -> DataFrame:
        """Return the current version of every trip."""
        latest_corrections = get_latest_corrections(self.overlay.read())
        return (
            self.base.read()
            .join(latest_corrections, "trip_id", "left_anti")
            .unionByName(latest_corrections)
        )

    def compact(self) -> None:
        """Compact the overlay into the base. This rewrites the table but speeds up later reads."""
        self.base.replace(self.read())
        self.overlay.replace_partitions(
            self.overlay.read(()), self.overlay.partitions()
        )
