"""Profile the raw trips and the effect of the outlier limits. Each profile needs a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_of
from curbcount.functions.numeric import bin_index, is_finite
from curbcount.operators.columns import explode_variants
from curbcount.plans.batch.trips import (
    DROPOFF,
    MEASURES,
    PICKUP,
    SPEED_MPH_EXPR,
    START,
    TripRules,
    accepted_trips,
    build_rule_conditions,
    cast_trip_columns,
)

HISTOGRAM_WIDTHS = {
    "trip_seconds": 300.0,
    "trip_miles": 0.5,
    "trip_total": 5.0,
    "speed_mph": 5.0,
}
LAST_BIN = 1000  # Overflow bin: also counts all larger values.
LIMIT_PERCENTS = (25, 50, 100, 200)


def profile_columns(raw_trips: DataFrame) -> DataFrame:
    """Profile required numeric columns by start month: null and suspect value counts, min, max, mean."""

    def build_column_stats(name: str) -> Column:
        value = F.col(name).try_cast("double")
        finite_value = F.when(is_finite(value), value)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(~is_finite(value)).alias("non_finite_count"),
            F.count_if(finite_value < 0).alias("negative_count"),
            F.count_if(finite_value == 0).alias("zero_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
        )

    column_stats = F.array(
        *(build_column_stats(name) for name in (PICKUP, DROPOFF, *MEASURES))
    )
    by_month = cast_trip_columns(raw_trips).groupBy(
        F.trunc(START, "month").alias("start_month")
    )
    return by_month.agg(column_stats.alias("columns")).select(
        "start_month", F.inline("columns")
    )


def build_measure_histograms(
    raw_trips: DataFrame,
    rules: TripRules = TripRules(),
    bin_widths: Mapping[str, float] = HISTOGRAM_WIDTHS,
) -> DataFrame:
    """Build histograms of valid trips, with bin counts before and after outlier filtering."""
    trips = cast_trip_columns(raw_trips).withColumn("speed_mph", F.expr(SPEED_MPH_EXPR))
    conditions = build_rule_conditions(trips, rules)
    valid_trips = trips.filter(
        all_of(conditions[name] for name in ("tracts", "year", "positive", "money"))
    )
    exploded_measures = explode_variants(
        {"measure": name, "value": F.col(name).cast("double"), "width": float(width)}
        for name, width in bin_widths.items()
    )
    width = F.col("width")
    index = bin_index(F.least("value", width * LAST_BIN), width).cast("int")
    return (
        valid_trips.select(all_of(conditions.values()).alias("kept"), exploded_measures)
        .filter(is_finite("value"))
        .groupBy(
            "measure", index.alias("bin_index"), (index * width).alias("bin_lower")
        )
        .agg(F.count("*").alias("trips"), F.count_if("kept").alias("kept_trips"))
    )


def compute_limit_sensitivity(
    raw_trips: DataFrame,
    rules: TripRules = TripRules(),
    percents: Sequence[int] = LIMIT_PERCENTS,
) -> DataFrame:
    """Compute monthly totals with the upper outlier limits scaled to each given percentage.

    A trip that passes strict limits also passes looser ones. Trips are therefore pre-aggregated by
    the strictest limits they pass, and only the aggregates are exploded across the looser limits.
    """
    candidate_trips = accepted_trips(raw_trips, rules.with_limits_at(max(percents)))

    def get_percent_if_passing(percent: int) -> Column:
        conditions = build_rule_conditions(
            candidate_trips, rules.with_limits_at(percent)
        )
        return F.when(conditions["limits"] & conditions["speed"], percent)

    min_passing_percent = F.coalesce(
        *(get_percent_if_passing(percent) for percent in sorted(percents))
    )
    subtotals = candidate_trips.groupBy(
        "tract_id", "month", min_passing_percent.alias("tightest")
    ).agg(
        F.count("*").alias("trips"),
        F.sum("trip_total").alias("revenue"),
        F.sum("trip_miles").alias("miles"),
        F.sum("trip_seconds").alias("seconds"),
    )
    return (
        subtotals.withColumn("limit_percent", F.explode(F.lit(list(percents))))
        .filter("limit_percent >= tightest")
        .groupBy("limit_percent", "month")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.count_distinct("tract_id").alias("tract_count"),
            F.sum("revenue").alias("total_revenue"),
            F.expr("sum(miles) / sum(trips)").alias("avg_trip_miles"),
            F.expr("sum(seconds) / sum(trips) / 60").alias("avg_trip_minutes"),
        )
    )
