"""Reconcile trips with the demand table to find dropped and double-counted records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.geometry import is_drawable
from curbcount.functions.logic import all_of, first_failure
from curbcount.functions.numeric import sum_if
from curbcount.functions.periods import MONTHS
from curbcount.operators.joins import pad_groups, union_all
from curbcount.plans.batch.census import COUNTY_FIPS, count_rows_per_tract
from curbcount.plans.batch.demand import count_active_months, trip_measures
from curbcount.plans.batch.trips import (
    DROPOFF,
    PICKUP,
    START,
    TripRules,
    build_rule_conditions,
    parse_tract_id,
    cast_trip_columns,
)
from curbcount.schemas import DEMAND_KEY

# Rows that match on these columns are the same trip, even if their trip IDs differ.
TRIP_NATURAL_KEY = (
    "taxi_id",
    START,
    PICKUP,
    DROPOFF,
    "trip_seconds",
    "trip_miles",
    "trip_total",
)


def _aggregate_tract_activity(trips: DataFrame) -> DataFrame:
    return trips.groupBy("tract_id").agg(
        *trip_measures("trip_count"), count_active_months()
    )


def find_census_key_conflicts(trips: DataFrame, census: DataFrame) -> DataFrame:
    """Find duplicate clean census keys and count the demand rows and trips added by join fan-out."""
    versions = census.groupBy(census.columns).count()
    duplicate_keys = (
        versions.groupBy("tract_id")
        .agg(
            F.sum("count").alias("census_rows"),
            F.count("*").alias("versions"),
            F.min("total_pop").alias("min_total_pop"),
            F.max("total_pop").alias("max_total_pop"),
        )
        .filter("census_rows > 1")
    )
    return duplicate_keys.join(
        _aggregate_tract_activity(trips), "tract_id", "left"
    ).selectExpr(
        *duplicate_keys.columns,
        "(census_rows - 1) * coalesce(active_months, 0) AS extra_demand_rows",
        "(census_rows - 1) * coalesce(trip_count, 0) AS extra_trips",
    )


def compute_tract_coverage(
    trips: DataFrame, census: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Report coverage for each tract in any input, with the first failed mappability check, if any."""
    boundary_flags = boundaries.select(
        F.col("geoid10").alias("tract_id"),
        F.lit(True).alias("has_boundary"),
        is_drawable("geometry").alias("has_geometry"),
    )
    # Each input has one row per tract, so union + groupBy gives a full outer join in one shuffle.
    unioned = union_all(
        [_aggregate_tract_activity(trips), count_rows_per_tract(census), boundary_flags]
    )
    tracts = unioned.groupBy("tract_id").agg(
        *(F.max(name).alias(name) for name in unioned.columns[1:])
    )
    failure_reason = first_failure(
        {
            "no_trips": F.col("trip_count") > 0,
            "no_census": F.col("census_rows") > 0,
            "no_boundary": F.col("has_boundary"),
            "no_geometry": F.col("has_geometry"),
        }
    )
    return (
        tracts.fillna(0)
        .fillna(False)
        .withColumn("status", F.coalesce(failure_reason, F.lit("mappable")))
    )


def reconcile_trip_counts(
    raw_trips: DataFrame,
    census: DataFrame,
    rules: TripRules = TripRules(),
    county: str = COUNTY_FIPS,
) -> DataFrame:
    """Count the year's raw trips by month and outcome, alongside the demand table totals.

    The demand table repeats each tract-month once per clean census row for that tract, so its
    totals can be derived from the same scan.
    """
    trips = cast_trip_columns(raw_trips)
    conditions = build_rule_conditions(trips, rules)
    accepted_tract_id = F.when(
        all_of(conditions.values()), parse_tract_id(trips, PICKUP)
    )
    tract_month_totals = (
        trips.filter(conditions["year"])
        .groupBy(F.month(START).alias("month"), accepted_tract_id.alias("tract_id"))
        .agg(F.count("*").alias("trips"), F.sum("trip_total").alias("revenue"))
        .join(count_rows_per_tract(census), "tract_id", "left")
    )
    fan_out = F.col("census_rows")
    is_in_county = F.col("tract_id").startswith(county)
    is_matched = fan_out.isNotNull()
    return (
        pad_groups(tract_month_totals, month=MONTHS)
        .groupBy("month")
        .agg(
            F.coalesce(F.sum("trips"), F.lit(0)).alias("raw_trips"),
            sum_if(F.isnull("tract_id"), "trips").alias("rejected_trips"),
            sum_if(~is_in_county, "trips").alias("outside_trips"),
            sum_if(is_in_county & ~is_matched, "trips").alias("unmatched_trips"),
            sum_if(is_matched, "trips").alias("matched_trips"),
            sum_if(is_matched, fan_out * F.col("trips")).alias("table_trips"),
            sum_if(is_matched, "revenue").alias("matched_revenue"),
            sum_if(is_matched, fan_out * F.col("revenue")).alias("table_revenue"),
        )
    )


def count_deduplicated_trips(accepted: DataFrame) -> DataFrame:
    """Count accepted rows, distinct trip IDs and distinct natural keys per tract and month.

    Rows sharing an ID are exact duplicates, so ``distinct_trips <= distinct_ids <= trip_count``.
    """
    deduplicated = accepted.groupBy(*DEMAND_KEY, *TRIP_NATURAL_KEY).agg(
        F.count("*").alias("deliveries"), F.count_distinct("trip_id").alias("ids")
    )
    return deduplicated.groupBy(DEMAND_KEY).agg(
        F.sum("deliveries").alias("trip_count"),
        F.sum("ids").alias("distinct_ids"),
        F.count("*").alias("distinct_trips"),
        F.expr("sum(trip_total * deliveries)").alias("total_revenue"),
        F.sum("trip_total").alias("distinct_revenue"),
    )
