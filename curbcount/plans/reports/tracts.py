"""Annual and monthly demand for every census tract, including tracts with no trips.

The inputs are the clean trip and census layers. Trips are aggregated before any join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcount.functions.numeric import safe_divide, sum_if
from curbcount.functions.periods import MONTHS, explode_months
from curbcount.operators.joins import pad_groups
from curbcount.plans.batch.census import build_tract_profiles
from curbcount.plans.batch.demand import (
    count_active_months,
    trip_measures,
    with_demand_rates,
)
from curbcount.schemas import DEMAND_KEY

# Indexed by the grouping ID of a cube over area and month.
_ROLLUP_LEVELS = ["area_month", "area", "month", "total"]


def aggregate_annual_demand(
    trips: DataFrame, census: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Return one row of annual demand per census tract, plus any ``extra_aggs`` over its trips."""
    profiles = build_tract_profiles(census)
    measures = ["total_revenue", "avg_trip_miles", "avg_trip_minutes"]
    trip_totals = trips.groupBy("tract_id").agg(
        *trip_measures("trip_count", *measures),
        count_active_months(),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    tracts = profiles.join(trip_totals, "tract_id", "left")
    tracts = tracts.fillna(0, ["trip_count", "active_months", "total_revenue"])
    demand_columns = [
        "trip_count",
        "active_months",
        "trips_per_capita",
        "trips_per_household",
        *measures,
    ]
    return with_demand_rates(tracts).selectExpr(
        "tract_id", *demand_columns, *profiles.columns[1:], *extra_aggs
    )


def monthly_grid(trips: DataFrame, census: DataFrame) -> DataFrame:
    """Build a dense grid of 12 months per census tract, with population, trip count and revenue."""
    tract_months = build_tract_profiles(census).select(
        "tract_id", explode_months().alias("month"), "total_pop"
    )
    trip_totals = trips.groupBy(DEMAND_KEY).agg(
        *trip_measures("trip_count", "total_revenue")
    )
    return tract_months.join(trip_totals, DEMAND_KEY, "left").fillna(
        0, ["trip_count", "total_revenue"]
    )


def build_monthly_series(monthly_grid: DataFrame) -> DataFrame:
    """Return trip counts with change, growth, 3-month moving average, running total and seasonal index."""
    tract_window = Window.partitionBy("tract_id")  # 12 rows per partition.
    ordered_window = tract_window.orderBy("month")
    trip_count = F.col("trip_count")
    previous_count = F.lag(trip_count).over(ordered_window)
    return monthly_grid.select(
        *DEMAND_KEY,
        trip_count,
        (trip_count - previous_count).alias("trip_change"),
        safe_divide(trip_count - previous_count, previous_count).alias("growth"),
        F.avg(trip_count).over(ordered_window.rowsBetween(-2, 0)).alias("moving_mean"),
        F.sum(trip_count).over(ordered_window).alias("year_to_date"),
        safe_divide(
            trip_count * len(MONTHS), F.sum(trip_count).over(tract_window)
        ).alias("seasonal_index"),
    )


def roll_up_by_area(monthly_grid: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Roll up the grid to monthly and annual totals at the community area and county levels.

    Tracts with no boundary or community area are grouped under a null area.
    """
    area_lookup = boundaries.select(F.col("geoid10").alias("tract_id"), "commarea")
    area_months = (
        monthly_grid.join(area_lookup, "tract_id", "left")
        .groupBy("commarea", "month")
        .agg(
            F.count("*").alias("tracts"),
            F.sum("total_pop").alias("population"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .withColumn("is_january", F.col("month") == 1)
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    def sum_semi_additive(name: str) -> Column:
        # Every tract appears in every month, so annual totals use one month to avoid double counting.
        annual_total = sum_if(F.col("is_january"), name)
        return F.when(F.grouping("month") == 1, annual_total).otherwise(
            sum_or_zero(name)
        )

    return (
        pad_groups(area_months, month=MONTHS)
        .cube("commarea", "month")
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level"),
            *(sum_semi_additive(name).alias(name) for name in ("tracts", "population")),
            *(
                sum_or_zero(name).alias(name)
                for name in ("trip_count", "total_revenue")
            ),
        )
        .filter((F.col("tracts") > 0) | ~F.col("level").startswith("area"))
        .select("level", *area_months.drop("is_january").columns)
        .withColumn("trips_per_capita", safe_divide("trip_count", "population"))
    )
