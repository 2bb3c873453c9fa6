"""The models, fitted to a data folder."""

from pyspark.sql import DataFrame, SparkSession

from curbcount.plans.dashboard.trend_lines import build_default_trend_points
from curbcount.plans.models import (
    fares,
    residents,
    segments,
    tract_demand,
    trend_checks,
)
from curbcount.plans.models.anomalies import score_anomalies
from curbcount.plans.models.forecast import forecast_december
from curbcount.plans.reports.tracts import aggregate_annual_demand, monthly_grid
from curbcount.plans.study import Scope, StudyTables
from curbcount.sources.files import join_path
from curbcount.sources.parquet import overwrite_parquet
from curbcount.sources.workspace import new_staging_path


def _load_trend_points(data: StudyTables) -> DataFrame:
    return build_default_trend_points(data.demand(), data.boundaries())


def bootstrap_trend_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0, scope: Scope = Scope()
) -> DataFrame:
    """The slopes of the views' six trend lines, with 95% bootstrap intervals."""
    return trend_checks.bootstrap_slope_intervals(
        _load_trend_points(StudyTables(spark, data_dir, scope)), seed=seed
    )


def robust_trend_lines(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """The six trend lines refitted so that a few tracts with extreme demand don't decide them."""
    return trend_checks.fit_robust_lines(
        _load_trend_points(StudyTables(spark, data_dir, scope))
    )


def demand_regression(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """The joint effects of income, car ownership, commuting and education on tract demand."""
    return tract_demand.regress_demand(
        aggregate_annual_demand(*StudyTables(spark, data_dir, scope).clean_layers())
    )


def expected_tract_trips(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """The trips that each tract's residents suggest, and how its true count compares."""
    return tract_demand.expected_trips(
        aggregate_annual_demand(*StudyTables(spark, data_dir, scope).clean_layers())
    )


def forecast_tract_demand(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Each tract's December trips as forecast from its earlier months, beside what happened."""
    grid = monthly_grid(*StudyTables(spark, data_dir, scope).clean_layers())
    return forecast_december(grid, scope.rules.year)


def tract_segment_features(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Eight standardised measures of demand, timing and residents for each served tract."""
    return segments.build_segment_features(
        *StudyTables(spark, data_dir, scope).clean_layers()
    )


def segment_tracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = 0,
    scope: Scope = Scope(),
) -> DataFrame:
    """The served tracts in five segments. Their mean positions go to ``segment_centres``."""
    found = segments.cluster_tracts(
        tract_segment_features(spark, data_dir, scope), seed=seed
    )
    overwrite_parquet(
        found.centres, join_path(output or new_staging_path(spark), "segment_centres")
    )
    return found.members


def census_principal_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Three indices per tract that condense the eight shares. Loadings go to ``index_axes``."""
    found = residents.compute_neighbourhood_indices(
        StudyTables(spark, data_dir, scope).clean_census()
    )
    overwrite_parquet(
        found.axes, join_path(output or new_staging_path(spark), "index_axes")
    )
    return found.tracts


def impute_median_income(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Estimates for the missing incomes, which would otherwise drop their tracts from the views."""
    return residents.impute_income(StudyTables(spark, data_dir, scope).clean_census())


def predict_trip_fare(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """November's and December's fares against the usual ones, to expose zero and inflated fares."""
    return fares.score_fares(
        StudyTables(spark, data_dir, scope).accepted_trips(), scope.rules.year
    )


def tipping_model(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """How the odds of a recorded tip depend on trip length and the pickup tract's residents."""
    return fares.fit_tip_model(*StudyTables(spark, data_dir, scope).clean_layers())


def score_trip_anomalies(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """How unusual each clean trip is for its route and hour, to catch what fixed limits miss."""
    return score_anomalies(StudyTables(spark, data_dir, scope).accepted_trips())
