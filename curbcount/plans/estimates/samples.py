"""Stratified trip sampling for drill-down."""

from pyspark.sql import DataFrame

from curbcount.operators.sampling import stratified_sample
from curbcount.sources.workspace import stage

TRIPS_PER_TRACT = 50


def sample_stratified_by_tract(
    accepted_trips: DataFrame, sample_size: int = TRIPS_PER_TRACT, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct trips per tract, weighted to represent all its trips."""
    trips = accepted_trips.select(
        "trip_id", "tract_id", "month", "trip_miles", "trip_total"
    ).distinct()
    sample = stratified_sample(stage(trips), "trip_id", ["tract_id"], sample_size, seed)
    return sample.withColumnRenamed("stratum_size", "tract_trips")
