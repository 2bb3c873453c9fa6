"""Streaming jobs over raw trips, reusing the batch job's cleaning logic and measures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcount.functions.logic import first_failure
from curbcount.functions.periods import year_month
from curbcount.plans.batch.demand import (
    join_census,
    aggregate_monthly_demand,
    trip_measures,
)
from curbcount.plans.batch.layers import TRIP_LAYER
from curbcount.plans.batch.trips import (
    START,
    TripRules,
    accepted_trips,
    prepare_trips,
    build_rule_conditions,
    cast_trip_columns,
)
from curbcount.schemas import DEMAND_KEY
from curbcount.streaming.runtime import (
    RunningJob,
    StreamOutput,
    use_rocksdb_state_store,
)

ACCEPTED = "accepted"

_NUM_SALT_BUCKETS = 1024
_TOTAL_AGGREGATES = {"trip_count": F.sum, "total_revenue": F.sum}


def append_clean_trips(
    raw_trips: DataFrame, output: StreamOutput, rules: TripRules = TripRules()
) -> RunningJob:
    """Append the trips that pass validation to the clean trip layer."""
    trips = prepare_trips(raw_trips, rules)
    query = output.append(trips, TRIP_LAYER)
    return RunningJob([query], lambda: output.read_appended(TRIP_LAYER, trips.schema))


def maintain_demand(
    raw_trips: DataFrame,
    census: DataFrame,
    output: StreamOutput,
    rules: TripRules = TripRules(),
) -> RunningJob:
    """Incrementally update the demand table. ``census`` is the static clean census layer.

    The state is one row of sums and counts per tract and month, so means cover all trips.
    """
    table = output.table("live_demand", F.col("month"))
    monthly_demand = aggregate_monthly_demand(prepare_trips(raw_trips, rules))
    query = output.upsert(
        monthly_demand, table, DEMAND_KEY, lambda df: join_census(df, census)
    )
    return RunningJob([query], table.read)


def _deduplicate_stream(trips: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first arrives.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, so a salted pass runs
    first to limit skew. Streaming state alone determines whether a row is new.
    """
    salted_df = trips.withColumn(
        "lane", F.spark_partition_id() % _NUM_SALT_BUCKETS
    ).dropDuplicates()
    return salted_df.drop("lane").dropDuplicates()


def count_unique_trips(
    raw_trips: DataFrame, output: StreamOutput, rules: TripRules = TripRules()
) -> RunningJob:
    """Maintain daily trip counts and revenue per tract, counting each ``trip_id`` once."""

    def aggregate_by_day(trips: DataFrame) -> DataFrame:
        return trips.groupBy("tract_id", F.to_date(START).alias("trip_date")).agg(
            *trip_measures(*_TOTAL_AGGREGATES),
            F.min(START).alias("first_start"),
            F.max(START).alias("last_start"),
        )

    table = output.table("daily_unique_trips", year_month("trip_date"))
    valid_trips = accepted_trips(raw_trips, rules).select(
        "trip_id", "tract_id", START, "trip_total"
    )
    merge_functions = {**_TOTAL_AGGREGATES, "first_start": F.min, "last_start": F.max}
    with use_rocksdb_state_store(output.spark):
        query = output.accumulate(
            _deduplicate_stream(valid_trips), table, aggregate_by_day, merge_functions
        )
    return RunningJob([query], table.read)


def get_peak_windows(windows: DataFrame) -> DataFrame:
    """Return each tract's busiest window, breaking ties by earliest start."""
    peak = F.min(
        F.struct((-F.col("trip_count")).alias("order"), "window_start", "total_revenue")
    )
    return windows.groupBy("tract_id").agg(
        F.count("*").alias("active_windows"),
        F.max("trip_count").alias("peak_trips"),
        peak["window_start"].alias("peak_start"),
        peak["total_revenue"].alias("peak_revenue"),
    )


def track_peak_hours(
    raw_trips: DataFrame, output: StreamOutput, rules: TripRules = TripRules()
) -> RunningJob:
    """Maintain trip totals per tract and sliding one-hour window, and report each tract's peak.

    The table is partitioned by day, so a late trip rewrites one partition, or two around midnight.
    """

    def aggregate_by_quarter_hour(trips: DataFrame) -> DataFrame:
        quarter_hour = F.window(START, "15 minutes")["start"].alias("quarter")
        return trips.groupBy("tract_id", quarter_hour).agg(
            *trip_measures(*_TOTAL_AGGREGATES)
        )

    def expand_to_sliding_windows(quarter_hour_totals: DataFrame) -> DataFrame:
        """Expand 15-minute totals, rather than individual trips, to their four one-hour windows."""
        window_start = F.window("quarter", "60 minutes", "15 minutes")["start"].alias(
            "window_start"
        )
        return quarter_hour_totals.select("tract_id", window_start, *_TOTAL_AGGREGATES)

    table = output.table("rolling_hours", F.to_date("window_start"))
    query = output.accumulate(
        prepare_trips(raw_trips, rules),
        table,
        aggregate_by_quarter_hour,
        _TOTAL_AGGREGATES,
        expand_to_sliding_windows,
    )
    return RunningJob([query], lambda: get_peak_windows(table.read()))


def monitor_rejections(
    raw_trips: DataFrame, output: StreamOutput, rules: TripRules = TripRules()
) -> RunningJob:
    """Count rows by day and first failed validation rule, and quarantine rejected rows."""
    trips = cast_trip_columns(raw_trips)
    outcome = F.coalesce(
        first_failure(build_rule_conditions(trips, rules)), F.lit(ACCEPTED)
    )
    classified_trips = trips.withColumn("outcome", outcome)
    trip_date = F.to_date(START).alias("trip_date")
    counts = classified_trips.groupBy(trip_date, "outcome").agg(
        F.count("*").alias("row_count")
    )
    table = output.table("daily_outcomes", F.year("trip_date"))

    def read_with_day_share() -> DataFrame:
        day_total = F.sum("row_count").over(
            Window.partitionBy("trip_date")
        )  # At most 8 rows per day.
        return table.read().withColumn("day_share", F.col("row_count") / day_total)

    queries = [
        output.upsert(counts, table, ["trip_date", "outcome"]),
        output.append(
            classified_trips.filter(F.col("outcome") != ACCEPTED), "rejected_arrivals"
        ),
    ]
    return RunningJob(queries, read_with_day_share)
