"""Compute an anomaly score for each trip relative to its route and hour.

A trip's measures are compared, on a log scale, with those of the other trips on the same route and
hour of day. Most routes have few trips, so hourly baselines are shrunk towards the route baseline,
and route baselines towards the citywide one, with more shrinkage for smaller samples. Baselines are
stored as sums, which allows partial aggregation before the shuffle and leave-one-out statistics.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbcount.plans.batch.trips import START
from curbcount.plans.network.flows import ROUTE_KEY, with_route
from curbcount.sources.workspace import stage

# The signals to score. The two ratios detect a faulty meter even on a route with no other trips.
SIGNAL_EXPRESSIONS = {
    "duration": "ln(trip_seconds)",
    "distance": "ln(trip_miles)",
    "total": "ln(trip_total)",
    "speed": "ln(trip_miles) - ln(trip_seconds)",
    "price_per_mile": "ln(trip_total) - ln(trip_miles)",
}
ANOMALY_THRESHOLD = 4.0

# Prior weight (a pseudo-count of trips) used to shrink a baseline towards the coarser one.
_PRIOR_TRIPS = 8

# Floor the standard deviation at 5%, or a route of identical trips would flag any deviation.
_MIN_VARIANCE = 0.05**2

_ROUTE_HOUR_KEY = [*ROUTE_KEY, "hour"]
_SUM_EXPRESSIONS = {"trips": "1"} | {f"{name}_sum": name for name in SIGNAL_EXPRESSIONS}
_SQUARE_EXPRESSIONS = {
    f"{name}_squares": f"{name} * {name}" for name in SIGNAL_EXPRESSIONS
}


def _compute_city_baselines(route_stats: DataFrame) -> Row:
    """Compute each signal's overall mean, overall variance and pooled within-route variance."""

    def build_baseline(signal: str) -> Column:
        total = F.col(f"route.{signal}_sum")
        sum_squares = F.col(f"route.{signal}_squares")
        trip_count = F.col("route.trips")
        mean = F.sum(total) / F.sum(trip_count)
        return F.struct(
            mean.alias("mean"),
            (F.sum(sum_squares) / F.sum(trip_count) - mean * mean).alias("variance"),
            F.try_divide(
                F.sum(sum_squares - total * total / trip_count), F.sum(trip_count - 1)
            ).alias("within"),
        ).alias(signal)

    return route_stats.agg(*map(build_baseline, SIGNAL_EXPRESSIONS)).first()


def _compute_shrunk_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Compute a mean shrunk towards ``prior`` by ``prior_weight`` pseudo-observations."""
    return (total + prior * prior_weight) / (count + prior_weight)


def _compute_z_score(signal: str, city_stats: Row) -> Column:
    """Compute a trip's z-score against its leave-one-out baseline."""
    overall_var = max(city_stats.variance or 0.0, _MIN_VARIANCE)
    within_var = (
        overall_var
        if city_stats.within is None
        else max(city_stats.within, _MIN_VARIANCE)
    )
    # The lower the between-route variance, the more informative the citywide mean is for a route.
    city_weight = within_var / max(overall_var - within_var, within_var / _PRIOR_TRIPS)

    value = F.col(signal)
    route_peer_count = F.col("route.trips") - 1
    route_peer_sum = F.col(f"route.{signal}_sum") - value
    hour_peer_count = F.col("cell.trips") - 1
    hour_peer_sum = F.col(f"cell.{signal}_sum") - value
    route_mean = _compute_shrunk_mean(
        route_peer_sum, route_peer_count, city_stats.mean or 0.0, city_weight
    )
    expected = _compute_shrunk_mean(
        hour_peer_sum, hour_peer_count, route_mean, _PRIOR_TRIPS
    )

    divisor = F.greatest(route_peer_count, F.lit(1))
    sum_sq_deviations = (
        F.col(f"route.{signal}_squares") - value**2 - route_peer_sum**2 / divisor
    )
    variance = _compute_shrunk_mean(
        F.greatest(sum_sq_deviations, F.lit(0)), divisor - 1, within_var, _PRIOR_TRIPS
    )
    baseline_variance = variance / (route_peer_count + city_weight)
    return (value - expected) / F.sqrt(variance + baseline_variance)


def score_anomalies(
    accepted_trips: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each distinct trip and report the ``signal`` with the largest absolute z-score.

    ``deviation`` is the signed z-score, ``anomaly_score`` is its absolute value, and
    ``route_trips`` is the sample size of the route baseline. Drop-offs without a valid tract code
    are grouped under the destination "unknown".
    """
    output_columns = [
        "trip_id",
        *_ROUTE_HOUR_KEY,
        "trip_seconds",
        "trip_miles",
        "trip_total",
    ]
    routed_trips = with_route(accepted_trips).fillna({"destination": "unknown"})
    trips = stage(
        routed_trips.withColumn("hour", F.hour(START)).select(output_columns).distinct()
    )
    trips = trips.withColumns(
        {name: F.expr(formula) for name, formula in SIGNAL_EXPRESSIONS.items()}
    )

    terms = _SUM_EXPRESSIONS | _SQUARE_EXPRESSIONS
    hourly_sums = [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]
    hourly_stats = stage(trips.groupBy(_ROUTE_HOUR_KEY).agg(*hourly_sums))
    route_sums = F.struct(*(F.sum(name).alias(name) for name in terms))
    route_stats = stage(hourly_stats.groupBy(ROUTE_KEY).agg(route_sums.alias("route")))
    baselines = hourly_stats.join(route_stats, ROUTE_KEY).select(
        *_ROUTE_HOUR_KEY, F.struct(*_SUM_EXPRESSIONS).alias("cell"), "route"
    )

    city_baselines = _compute_city_baselines(route_stats)
    signal_scores = (
        F.expr(
            f"struct(abs({name}) AS anomaly_score, '{name}' AS signal, {name} AS deviation)"
        )
        for name in SIGNAL_EXPRESSIONS
    )
    return (
        trips.join(baselines, _ROUTE_HOUR_KEY)
        .withColumns(
            {
                name: _compute_z_score(name, city_baselines[name])
                for name in SIGNAL_EXPRESSIONS
            }
        )
        .withColumn("worst", F.greatest(*signal_scores))
        .selectExpr(*output_columns, "route.trips AS route_trips", "worst.*")
        .withColumn("is_anomaly", F.col("anomaly_score") >= threshold)
    )
