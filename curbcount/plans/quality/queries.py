"""Entry points that run the data quality reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbcount.plans.batch.trips import PICKUP, START
from curbcount.plans.quality import accounting, profiles, rejects
from curbcount.plans.study import Scope, StudyTables
from curbcount.sources.dataset import Dataset
from curbcount.sources.files import join_path
from curbcount.sources.parquet import overwrite_parquet
from curbcount.sources.workspace import new_staging_path


def profile_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw trips' numeric columns by month to detect missing data and drift."""
    return profiles.profile_columns(Dataset(spark, data_dir).trips())


def trip_measure_histograms(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Build duration, distance, total and speed histograms showing the effect of the outlier limits."""
    return profiles.build_measure_histograms(
        Dataset(spark, data_dir).trips(), scope.rules
    )


def outlier_limit_sensitivity(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute monthly demand with the outlier limits scaled to 25, 50, 100 and 200 percent."""
    return profiles.compute_limit_sensitivity(
        Dataset(spark, data_dir).trips(), scope.rules
    )


def trip_rule_funnel(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count the trips each of the seven cleaning rules rejects, both in sequence and independently."""
    return rejects.build_rule_funnel(Dataset(spark, data_dir).trips(), scope.rules)


def quarantine_rejected_trips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Overwrite the trip quarantine table and return the rejected trips with their failed rules."""
    quarantine_path = join_path(output or new_staging_path(spark), "rejected_trips")
    rejected = rejects.rejected_trips(Dataset(spark, data_dir).trips(), scope.rules)
    quarantined = overwrite_parquet(rejected, quarantine_path)
    return quarantined.select("trip_id", START, PICKUP, "first_rule", "failed_rules")


def quarantine_rejected_census(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Overwrite the census quarantine table and return its rows with their rejection reasons."""
    quarantine_path = join_path(output or new_staging_path(spark), "rejected_census")
    rejected = rejects.get_rejected_census(
        Dataset(spark, data_dir).census(), scope.county
    )
    quarantined = overwrite_parquet(rejected, quarantine_path)
    return quarantined.select("geo_id", "tract_id", "reason", "failed_columns")


def census_key_conflicts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Find tracts with multiple census rows and report how much they inflate the demand table."""
    data = StudyTables(spark, data_dir, scope)
    return accounting.find_census_key_conflicts(data.clean_trips(), data.clean_census())


def tract_coverage(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Report whether each tract has trips, census data and a boundary, to explain missing tracts."""
    data = StudyTables(spark, data_dir, scope)
    trips = data.clean_trips()
    census = data.clean_census()
    return accounting.compute_tract_coverage(trips, census, data.boundaries())


def reconcile_demand_totals(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Reconcile raw monthly trips and revenue with the demand table, counting dropped trips by reason."""
    data = StudyTables(spark, data_dir, scope)
    return accounting.reconcile_trip_counts(
        data.trips(), data.clean_census(), scope.rules, scope.county
    )


def demand_without_repeats(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return monthly demand before and after deduplicating by trip ID and by natural key."""
    return accounting.count_deduplicated_trips(
        StudyTables(spark, data_dir, scope).accepted_trips()
    )
