"""Query entry points that run the demand reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbcount.plans.reports import inequality, shifts, trip_patterns
from curbcount.plans.reports.tracts import (
    aggregate_annual_demand,
    roll_up_by_area,
    monthly_grid,
    build_monthly_series,
)
from curbcount.plans.study import Scope, StudyTables
from curbcount.sources.dataset import Dataset


def annual_tract_demand(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return annual demand and trip-weighted means per census tract, including tracts with no trips."""
    return aggregate_annual_demand(*StudyTables(spark, data_dir, scope).clean_layers())


def dense_monthly_demand(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return 12 monthly counts per tract, with change, moving average, running total and seasonal index."""
    return build_monthly_series(
        monthly_grid(*StudyTables(spark, data_dir, scope).clean_layers())
    )


def area_demand_rollup(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Roll up monthly and annual demand to the community area and county levels."""
    tables = StudyTables(spark, data_dir, scope)
    return roll_up_by_area(monthly_grid(*tables.clean_layers()), tables.boundaries())


def top_tracts_by_month(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each month's top ten tracts by trips per capita, with their previous month's rank."""
    return inequality.rank_top_tracts(
        monthly_grid(*StudyTables(spark, data_dir, scope).clean_layers())
    )


def demand_concentration(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the monthly Gini coefficient, top tract share and tract count covering half of all pickups."""
    return inequality.compute_demand_concentration(
        monthly_grid(*StudyTables(spark, data_dir, scope).clean_layers())
    )


def demand_by_income_quintile(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return taxi demand by tract income quintile, including tracts with no trips."""
    return inequality.aggregate_by_income_quintile(
        annual_tract_demand(spark, data_dir, scope)
    )


def census_demand_correlations(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the Pearson and Spearman correlations of the ten census features with tract demand."""
    return inequality.compute_feature_correlations(
        annual_tract_demand(spark, data_dir, scope)
    )


def weekly_demand_profile(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each tract's trip count, revenue and speed by weekday and hour."""
    return trip_patterns.build_weekly_profile(
        StudyTables(spark, data_dir, scope).clean_trips()
    )


def tip_rate_by_payment_type(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each tract's tip rate by payment type, since unrecorded cash tips lower the overall mean."""
    return trip_patterns.aggregate_tips_by_payment(
        StudyTables(spark, data_dir, scope).accepted_trips()
    )


def trip_duration_boxes(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return exact quartiles, whiskers and outliers of trip duration for each pickup tract."""
    return trip_patterns.compute_duration_box_plots(
        Dataset(spark, data_dir).trips(), scope.rules
    )


def taxi_shifts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each taxi's shifts, with their trip count, revenue and occupied time."""
    return shifts.sessionise_shifts(
        StudyTables(spark, data_dir, scope).accepted_trips()
    )
