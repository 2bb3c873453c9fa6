"""Data quality reports on the rows rejected during cleaning and their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import (
    all_failures,
    all_of,
    is_false_or_null,
    first_failure,
)
from curbcount.functions.numeric import sum_if
from curbcount.operators.columns import explode_variants
from curbcount.operators.joins import pad_groups
from curbcount.plans.batch import census
from curbcount.plans.batch.trips import (
    TripRules,
    build_rule_conditions,
    cast_trip_columns,
)


def rejected_trips(raw_trips: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Return rejected trips with all source columns, plus ``first_rule`` and ``failed_rules``."""
    trips = cast_trip_columns(raw_trips)
    checks = build_rule_conditions(trips, rules)
    rejected = trips.filter(is_false_or_null(all_of(checks.values())))
    return rejected.withColumn("failed_rules", all_failures(checks)).withColumn(
        "first_rule", F.get("failed_rules", 0)
    )


def get_rejected_census(
    raw_census: DataFrame, county: str = census.COUNTY_FIPS
) -> DataFrame:
    """Return rejected census rows with all source columns, plus ``reason`` and ``failed_columns``."""
    census_with_shares = census.with_shares(raw_census)
    reason = F.col("reason")
    failed_columns = (
        F.when(reason == "denominator", all_failures(census.denominator_checks()))
        .when(reason == "share", all_failures(census.share_checks()))
        .otherwise(F.array())
    )
    return (
        census_with_shares.withColumn(
            "reason", first_failure(census.census_checks(county))
        )
        .filter(reason.isNotNull())
        .withColumn("failed_columns", failed_columns)
        .drop(*census.SHARE_DEFINITIONS)
    )


def build_rule_funnel(
    raw_trips: DataFrame, rules: TripRules = TripRules()
) -> DataFrame:
    """For each rule, count the trips that fail it first, fail it at all, and fail only that rule.

    Trips are grouped by a bitmask of their failed rules. This takes a single scan and produces at
    most 128 rows, from which every funnel step is derived.
    """
    trips = cast_trip_columns(raw_trips)
    checks = build_rule_conditions(trips, rules)
    mask = sum(
        is_false_or_null(check).cast("int") * 2**index
        for index, check in enumerate(checks.values())
    )
    mask_counts = pad_groups(trips.groupBy(mask.alias("failed")).count(), failed=[0])
    steps = explode_variants(
        {"step": index + 1, "rule_name": name, "bit": 2**index}
        for index, name in enumerate(checks)
    )
    failed_mask, bit = F.col("failed"), F.col("bit")
    reaches_step = failed_mask.bitwiseAND(bit - 1) == 0
    fails_rule = failed_mask.bitwiseAND(bit) != 0
    return (
        mask_counts.select("*", steps)
        .groupBy("step", "rule_name")
        .agg(
            sum_if(reaches_step, "count").alias("rows_in"),
            sum_if(reaches_step & fails_rule, "count").alias("rows_dropped"),
            sum_if(reaches_step & ~fails_rule, "count").alias("rows_out"),
            sum_if(fails_rule, "count").alias("rows_failing"),
            sum_if(failed_mask == bit, "count").alias("rows_failing_alone"),
        )
    )
