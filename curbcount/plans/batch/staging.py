"""Copy source tables to private staging tables and export them as the batch job's Parquet input."""

from datetime import date

from pyspark.sql import DataFrame

from curbcount.functions.periods import in_period
from curbcount.plans.batch.trips import START, cast_start_timestamp
from curbcount.sources.catalog import CatalogTable
from curbcount.sources.parquet import overwrite_parquet


def stage_snapshot(
    source: DataFrame, table: CatalogTable, export_path: str
) -> DataFrame:
    """Overwrite the staging table and its export with a full snapshot, and return the export."""
    return overwrite_parquet(table.replace(source), export_path)


def filter_trips_by_period(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Return the uncleaned trips with a start time in ``[start, end)``."""
    return cast_start_timestamp(trips).filter(in_period(START, start, end))


def stage_trip_period(
    trips: DataFrame, start: date, end: date, table: CatalogTable, export_path: str
) -> DataFrame:
    """Stage the trips selected by ``filter_trips_by_period`` and return their export."""
    return stage_snapshot(filter_trips_by_period(trips, start, end), table, export_path)
