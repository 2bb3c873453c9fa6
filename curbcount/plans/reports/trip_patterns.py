"""Per-tract timing, tipping and duration distributions not captured by the demand table's averages."""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from curbcount.functions.numeric import is_finite, sum_if
from curbcount.operators.joins import with_aggregates
from curbcount.operators.quantiles import box_stats, discrete_box_stats
from curbcount.plans.batch.demand import trip_measures
from curbcount.plans.batch.trips import START, TripRules, prepare_trips
from curbcount.sources.workspace import checkpoint, stage


def build_weekly_profile(trips: DataFrame) -> DataFrame:
    """Aggregate clean trips by tract, weekday (1 is Monday) and hour, and flag each tract's peak hour."""
    weekday = (F.weekday(START) + 1).alias("weekday")
    hour = F.hour(START).alias("hour")
    hourly_stats = trips.groupBy("tract_id", weekday, hour).agg(
        *trip_measures("trip_count", "total_revenue"),
        F.expr("sum(trip_miles) / (sum(trip_seconds) / 3600)").alias("speed_mph"),
    )
    tract_window = Window.partitionBy("tract_id")  # At most 168 rows per partition.
    rank_window = tract_window.orderBy(F.desc("trip_count"), "weekday", "hour")
    return hourly_stats.withColumns(
        {
            "tract_share": F.col("trip_count") / F.sum("trip_count").over(tract_window),
            "is_peak": F.row_number().over(rank_window) == 1,
        }
    )


def aggregate_tips_by_payment(accepted_trips: DataFrame) -> DataFrame:
    """Aggregate tips by tract and payment type, trimming the type and lowercasing its ASCII letters."""
    has_tip_rate = (F.col("fare") > 0) & is_finite("tips")
    aggregates = {
        "trip_count": F.count("*"),
        "rated_trips": F.count_if(has_tip_rate),
        "tipped_trips": F.count_if(has_tip_rate & (F.col("tips") > 0)),
        **{name: sum_if(has_tip_rate, name) for name in ("tips", "fare", "tip_rate")},
    }
    normalised_type = F.translate(
        F.trim("payment_type"), string.ascii_uppercase, string.ascii_lowercase
    )
    payment = F.when(F.trim("payment_type") != "", normalised_type).otherwise("unknown")
    # Pre-aggregate by the raw payment type so it is normalised once per group instead of once per trip.
    payment_totals = (
        accepted_trips.groupBy("tract_id", "payment_type")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .groupBy("tract_id", payment.alias("payment"))
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    # Avoid a window here: payment type is free text, so its cardinality per tract is unbounded.
    with_tract_totals = with_aggregates(
        checkpoint(payment_totals), ["tract_id"], all_trips=F.sum("trip_count")
    )
    return with_tract_totals.selectExpr(
        "tract_id",
        "payment",
        "trip_count",
        "rated_trips",
        "tipped_trips",
        "trip_count / all_trips AS tract_share",
        "try_divide(tip_rate, rated_trips) AS avg_tip_rate",
        "try_divide(tips, fare) AS pooled_tip_rate",
    )


def compute_duration_box_plots(
    raw_trips: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """Compute exact box plot statistics of clean trip durations for each pickup tract.

    Meters report whole seconds and the cleaning rules bound their range, so even the busiest tract
    has few distinct durations. Feeds with fractional seconds fall back to the general ``box_stats``.
    """
    durations = prepare_trips(raw_trips, rules).select("tract_id", "trip_seconds")
    if isinstance(raw_trips.schema["trip_seconds"].dataType, IntegralType):
        duration_stats = discrete_box_stats(durations, "trip_seconds", ["tract_id"])
    else:
        duration_stats = box_stats(stage(durations), "trip_seconds", ["tract_id"])
    return duration_stats.withColumnsRenamed(
        {"points": "trips", "mean_value": "mean_seconds"}
    )
