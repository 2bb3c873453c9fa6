"""Entry points for running approximate queries and sampling on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbcount.plans.estimates import sketches
from curbcount.plans.estimates.samples import sample_stratified_by_tract
from curbcount.plans.study import Scope, StudyTables


def approx_trip_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Estimate monthly percentiles (1st to 99th) of duration, distance, total and tip rate."""
    return sketches.estimate_monthly_quantiles(
        StudyTables(spark, data_dir, scope).clean_trips()
    )


def approx_taxis_per_tract(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Estimate the distinct taxi count per tract and month. Month 0 covers the whole year."""
    return sketches.estimate_distinct_taxis(
        StudyTables(spark, data_dir, scope).accepted_trips()
    )


def approx_busiest_flows(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the tract pairs that account for at least 0.1% of all trips, with estimated counts."""
    return sketches.find_frequent_flows(
        StudyTables(spark, data_dir, scope).accepted_trips()
    )


def sample_trips_by_tract(
    spark: SparkSession, data_dir: str, seed: int = 0, scope: Scope = Scope()
) -> DataFrame:
    """Draw a weighted sample of up to 50 trips per tract, so low-volume tracts are covered too."""
    return sample_stratified_by_tract(
        StudyTables(spark, data_dir, scope).accepted_trips(), seed=seed
    )
