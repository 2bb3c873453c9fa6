"""Entry points that run the streaming jobs over the files currently in a data folder.

Each processes all available input and returns its persisted result. Calling it again with the same
``output`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from curbcount import schemas
from curbcount.plans.batch.trips import REQUIRED_COLUMNS
from curbcount.plans.corrections.trip_store import PRECEDENCE_COLUMNS
from curbcount.plans.study import Scope, StudyTables
from curbcount.sources.dataset import (
    CORRECTIONS_TABLE,
    TRIPS_TABLE,
    Dataset,
    get_table_path,
)
from curbcount.sources.workspace import new_staging_path
from curbcount.streaming import trips
from curbcount.streaming.adjustments import track_adjustments
from curbcount.streaming.runtime import StreamOutput, read_parquet_stream


def _read_trip_stream(data: Dataset, *extra_required: str) -> DataFrame:
    path = get_table_path(data.folder, TRIPS_TABLE)
    return read_parquet_stream(
        data.spark, path, schemas.TRIPS_SCHEMA, [*REQUIRED_COLUMNS, *extra_required]
    )


def _build_stream_output(spark: SparkSession, folder: str | None) -> StreamOutput:
    return StreamOutput(spark, folder or new_staging_path(spark))


def stream_clean_trips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Append incoming trips to the clean trip layer exactly once, and return the layer."""
    raw_trips = _read_trip_stream(Dataset(spark, data_dir))
    return trips.append_clean_trips(
        raw_trips, _build_stream_output(spark, output), scope.rules
    ).wait()


def stream_tract_month_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Update the 23-column demand table with incoming trips, however late, and return it."""
    data = StudyTables(spark, data_dir, scope)
    raw_trips = _read_trip_stream(data)
    census = data.clean_census()
    return trips.maintain_demand(
        raw_trips, census, _build_stream_output(spark, output), scope.rules
    ).wait()


def stream_daily_unique_trips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Deduplicate the trip feed and return daily trip counts and revenue per tract."""
    raw_trips = _read_trip_stream(Dataset(spark, data_dir), "trip_id")
    return trips.count_unique_trips(
        raw_trips, _build_stream_output(spark, output), scope.rules
    ).wait()


def stream_peak_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Return each tract's busiest hour, using one-hour windows that slide every 15 minutes."""
    raw_trips = _read_trip_stream(Dataset(spark, data_dir))
    return trips.track_peak_hours(
        raw_trips, _build_stream_output(spark, output), scope.rules
    ).wait()


def stream_rejection_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Return row counts by day and validation outcome, and quarantine rejected rows."""
    raw_trips = _read_trip_stream(Dataset(spark, data_dir))
    return trips.monitor_rejections(
        raw_trips, _build_stream_output(spark, output), scope.rules
    ).wait()


def stream_demand_adjustments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Return the trips and revenue removed and added by incoming corrections, per tract-month."""
    required_columns = ["trip_id", *PRECEDENCE_COLUMNS, *REQUIRED_COLUMNS]
    path = get_table_path(data_dir, CORRECTIONS_TABLE)
    corrections = read_parquet_stream(
        spark, path, schemas.CORRECTIONS_SCHEMA, required_columns
    )
    static_trips = Dataset(spark, data_dir).trips()
    return track_adjustments(
        corrections, static_trips, _build_stream_output(spark, output), scope.rules
    ).wait()
