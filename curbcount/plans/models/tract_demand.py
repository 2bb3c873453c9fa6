"""Regress annual tract demand on demographics. Input comes from ``aggregate_annual_demand``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import log_rate, weighted_sum
from curbcount.operators.columns import create_literal_df
from curbcount.operators.linear_models import fit_linear_model, poisson_loss
from curbcount.operators.moments import fit_least_squares
from curbcount.sources.workspace import checkpoint

FEATURES = (
    "log_income",
    "no_car_share",
    "transit_share",
    "walk_share",
    "bachelors_rate",
)

_COEFFICIENTS_SCHEMA = (
    "term string, coefficient double, std_error double, tracts bigint, r_squared double"
)


def _build_tract_features(annual_demand: DataFrame) -> DataFrame:
    complete_cases = annual_demand.dropna(subset=["median_income", "trips_per_capita"])
    tracts = complete_cases.withColumn("log_income", F.log10("median_income"))
    log_demand = log_rate("trips_per_capita").alias("log_demand")
    return checkpoint(
        tracts.select("tract_id", "trip_count", "total_pop", log_demand, *FEATURES)
    )


def regress_demand(annual_demand: DataFrame) -> DataFrame:
    """Fit an OLS regression of log trips per capita on all features; empty if there is no fit."""
    rows = []
    if fit := fit_least_squares(
        _build_tract_features(annual_demand), FEATURES, "log_demand"
    ):
        fit_stats = {"tracts": fit.count, "r_squared": fit.r_squared}
        for term, coefficient, std_error in zip(
            ("intercept", *FEATURES), fit.coefficients, fit.std_errors
        ):
            rows.append(
                {
                    "term": term,
                    "coefficient": coefficient,
                    "std_error": std_error,
                    **fit_stats,
                }
            )
    return create_literal_df(annual_demand.sparkSession, rows, _COEFFICIENTS_SCHEMA)


def compute_demand_residuals(annual_demand: DataFrame) -> DataFrame:
    """Return the ``residual`` of each tract in the ``regress_demand`` model; null if there is no fit."""
    tracts = _build_tract_features(annual_demand)
    prediction = F.lit(None)
    if fit := fit_least_squares(tracts, FEATURES, "log_demand"):
        prediction = weighted_sum([F.lit(1.0), *FEATURES], fit.coefficients)
    return tracts.select(
        "tract_id", (F.col("log_demand") - prediction).alias("residual")
    )


def expected_trips(annual_demand: DataFrame) -> DataFrame:
    """Return actual and expected trips per tract, using a Poisson regression on demographics.

    The result is empty if the likelihood has no maximum, e.g. when no tract has any trips.
    """
    tracts = _build_tract_features(annual_demand)

    def compare_with_actuals(prediction: Column) -> DataFrame:
        # Keep the prediction positive even if the exponential underflows.
        clamped = F.greatest(prediction, F.lit(math.ulp(0.0))).alias("expected_trips")
        scored = tracts.select("tract_id", "trip_count", clamped)
        return scored.withColumn(
            "service_ratio", F.col("trip_count") / F.col("expected_trips")
        )

    total_trips, total_population = tracts.agg(
        F.sum("trip_count"), F.sum("total_pop")
    ).first()
    if total_trips:
        loss = poisson_loss("trip_count", "total_pop")
        model = fit_linear_model(
            tracts,
            FEATURES,
            loss,
            math.log(total_trips / total_population),
            1e-12 * total_trips,
        )
        if model.has_minimum:
            return compare_with_actuals(F.col("total_pop") * F.exp(model.score()))
    return compare_with_actuals(F.lit(0.0)).limit(0)
