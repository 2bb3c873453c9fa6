"""Sessionisation of each taxi's trips into shifts, split at long idle gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcount.plans.batch.trips import START
from curbcount.sources.workspace import stage

_TAXI_DAY_KEY = ["taxi_id", "day"]
_PRECEDING_ROWS = Window.unboundedPreceding, -1


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(20, 6)").cast("double")


def sessionise_shifts(
    accepted_trips: DataFrame, max_gap: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Return one row per shift. A shift ends when the taxi is idle for longer than ``max_gap``.

    Trips are deduplicated and overlapping trip time is counted once. Trips are sessionised within
    each day, and only the few resulting segments are merged across days. This avoids skew from a
    placeholder taxi ID.
    """
    start = F.col(START)
    end = start + F.make_dt_interval(secs=F.col("trip_seconds").cast("decimal(18, 6)"))
    trips_with_taxi_id = accepted_trips.dropna(subset="taxi_id").withColumns(
        {"day": F.to_date(start), "end": end}
    )
    trips = stage(
        trips_with_taxi_id.select(
            "trip_id", *_TAXI_DAY_KEY, START, "end", "tract_id", "trip_total"
        ).distinct()
    )

    prior_days_window = (
        Window.partitionBy("taxi_id").orderBy("day").rowsBetween(*_PRECEDING_ROWS)
    )
    prior_end_times = trips.groupBy(_TAXI_DAY_KEY).agg(
        F.max(F.max("end")).over(prior_days_window).alias("carried")
    )
    day_window = Window.partitionBy(_TAXI_DAY_KEY).orderBy(START, "trip_id")
    busy_until = F.greatest(
        "carried", F.max("end").over(day_window.rowsBetween(*_PRECEDING_ROWS))
    )
    is_shift_start = F.isnull("busy_until") | (
        start > F.col("busy_until") + F.lit(max_gap)
    )
    non_overlapping_time = F.greatest("end", "busy_until") - F.greatest(
        START, "busy_until"
    )
    segments = (
        trips.join(prior_end_times, _TAXI_DAY_KEY)
        .withColumn("busy_until", busy_until)
        .withColumn("opened", F.max(F.when(is_shift_start, start)).over(day_window))
        .groupBy(*_TAXI_DAY_KEY, "opened")
        .agg(
            F.max("end").alias("end"),
            F.count("*").alias("trips"),
            F.collect_set("tract_id").alias("tracts"),
            F.sum("trip_total").alias("revenue"),
            F.sum(non_overlapping_time).alias("occupied"),
        )
    )
    shift_start = F.max("opened").over(
        Window.partitionBy("taxi_id").orderBy("day", "opened")
    )
    occupied_seconds = _interval_to_seconds(F.sum("occupied"))
    shift_seconds = _interval_to_seconds(F.max("end") - F.col("shift_start"))
    return (
        segments.withColumn("shift_start", shift_start)
        .groupBy("taxi_id", "shift_start")
        .agg(
            F.max("end").alias("shift_end"),
            F.sum("trips").alias("trips"),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_list(tracts))))) AS pickup_tracts"
            ),
            F.sum("revenue").alias("revenue"),
            occupied_seconds.alias("occupied_seconds"),
            F.try_divide(occupied_seconds, shift_seconds).alias("occupied_share"),
        )
    )
