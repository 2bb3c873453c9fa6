"""Trip-level fare and tip models. Trips are pre-aggregated so each iteration scans few rows."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.operators.columns import create_literal_df
from curbcount.operators.linear_models import (
    absolute_loss,
    fit_linear_model,
    logistic_loss,
)
from curbcount.plans.batch.census import build_tract_profiles
from curbcount.plans.batch.trips import START, TripRules
from curbcount.sources.workspace import stage

FIRST_SCORED_MONTH = 11
FARE_FEATURES = ("trip_miles", "trip_seconds")
TIP_FEATURES = ("trip_miles", "log_income", "no_car_share")

_TIP_MODEL_SCHEMA = "term string, coefficient double, log_loss double, trips bigint, tipped_trips bigint"


def score_fares(accepted: DataFrame, year: int = TripRules.year) -> DataFrame:
    """Predict the fare of each distinct trip from November onward, training on earlier trips.

    A metered fare is a base charge plus distance and time charges. These rates are fitted with
    absolute loss so that the inflated fares we want to detect don't bias the expected fare upward.
    """
    trips = accepted.select(
        "trip_id", "tract_id", START, "fare", *FARE_FEATURES
    ).distinct()
    cutoff_date = date(year, FIRST_SCORED_MONTH, 1)
    is_training = F.col(START) < str(
        cutoff_date
    )  # Pushed down, so each split scans only its own data.
    training_df = stage(
        trips.filter(is_training & (F.col("fare") > 0))
        .groupBy("fare", *FARE_FEATURES)
        .count()
    )
    trip_count, total_fare = training_df.agg(
        F.sum("count"), F.expr("sum(fare * count)")
    ).first()
    expected_fare = F.lit(0.0)
    if trip_count:
        loss = absolute_loss("fare", "count", smoothing=0.5)
        model = fit_linear_model(
            training_df,
            FARE_FEATURES,
            loss,
            total_fare / trip_count,
            tolerance=1e-4 * total_fare,
        )
        expected_fare = F.greatest(model.score(), expected_fare)
    scored = trips.filter(~is_training).withColumn("expected_fare", expected_fare)
    excess_expr = "fare - expected_fare AS excess"
    return scored.selectExpr(
        "trip_id", "tract_id", "fare", "expected_fare", excess_expr
    )


def fit_tip_model(trips: DataFrame, census: DataFrame) -> DataFrame:
    """Fit a logistic regression for whether a tip is recorded; empty unless both classes occur."""
    tracts = build_tract_profiles(census).filter(F.isnotnull("median_income"))
    training_df = stage(
        trips.filter(~F.isnan("tips"))
        .groupBy("tract_id", "trip_miles")
        .agg(F.count("*").alias("trips"), F.count_if(F.col("tips") > 0).alias("tipped"))
        .join(tracts.withColumn("log_income", F.log10("median_income")), "tract_id")
        .select("trips", "tipped", *TIP_FEATURES)
    )
    trip_count, tipped_count = training_df.agg(F.sum("trips"), F.sum("tipped")).first()
    rows = []
    if trip_count and 0 < tipped_count < trip_count:
        loss = logistic_loss("tipped", "trips")
        odds = tipped_count / (trip_count - tipped_count)
        model = fit_linear_model(
            training_df, TIP_FEATURES, loss, math.log(odds), 1e-12 * trip_count
        )
        fit_stats = {
            "log_loss": model.loss / trip_count,
            "trips": trip_count,
            "tipped_trips": tipped_count,
        }
        for term, coefficient in zip(
            ("intercept", *TIP_FEATURES), (model.intercept, *model.slopes)
        ):
            rows.append({"term": term, "coefficient": coefficient, **fit_stats})
    return create_literal_df(trips.sparkSession, rows, _TIP_MODEL_SCHEMA)
