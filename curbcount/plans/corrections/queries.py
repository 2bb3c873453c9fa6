"""Queries that apply the trip corrections in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbcount.plans.batch.queries import get_staging_target
from curbcount.plans.batch.staging import stage_snapshot, filter_trips_by_period
from curbcount.plans.batch.trips import REQUIRED_COLUMNS
from curbcount.plans.corrections.demand_refresh import IncrementalDemandTable
from curbcount.plans.corrections.restaging import compare_versions, apply_corrections
from curbcount.plans.corrections.trip_store import TripStore, get_latest_corrections
from curbcount.plans.study import Scope, StudyTables
from curbcount.sources.dataset import TRIPS_TABLE, Dataset
from curbcount.sources.files import join_path
from curbcount.sources.workspace import new_staging_path, stage


def upsert_trip_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the trips, upsert their corrections, and return each trip's current version."""
    data = Dataset(spark, data_dir)
    trip_store = TripStore(
        spark, join_path(output or new_staging_path(spark), "current_trips")
    )
    trip_store.create(data.trips())
    trip_store.merge(data.corrections())
    return trip_store.read().select(
        "trip_id", "status", "correction_id", "published_at", *REQUIRED_COLUMNS
    )


def refresh_demand_from_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Store the demand table, refresh the tract-months affected by corrections, and return it."""
    data = StudyTables(spark, data_dir, scope)
    demand = IncrementalDemandTable(
        spark, output or new_staging_path(spark), scope.rules
    )
    demand.create(data.trips(), data.clean_census())
    demand.apply(data.corrections(), data.clean_census())
    return demand.table.read()


def replace_staged_trips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Atomically replace the year's staged trips with the corrected snapshot and return the diff."""
    data = Dataset(spark, data_dir)
    year = scope.rules.year
    table, export = get_staging_target(data, TRIPS_TABLE, output)
    period = date(year, 1, 1), date(year + 1, 1, 1)
    uncorrected = filter_trips_by_period(data.trips(), *period)
    if not spark.catalog.tableExists(table.name):
        table.replace(uncorrected)
    latest_corrections = stage(get_latest_corrections(data.corrections()))
    corrected = filter_trips_by_period(
        apply_corrections(data.trips(), latest_corrections), *period
    )
    return compare_versions(
        uncorrected, stage_snapshot(corrected, table, export), latest_corrections
    )
