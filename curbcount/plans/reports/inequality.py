"""Demand distribution across tracts: rankings, income quintiles, concentration and correlations.

These reports sort all tracts within a month or a year. They use the distributed ranking operators
to avoid processing an entire group in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcount.functions.numeric import correlation, log_rate, safe_divide
from curbcount.operators.columns import explode_variants
from curbcount.operators.joins import pad_groups, with_aggregates
from curbcount.operators.ranking import running_totals, with_mean_rank, with_position
from curbcount.plans.batch.census import INCOME_COLUMNS, SHARE_DEFINITIONS
from curbcount.schemas import DEMAND_KEY
from curbcount.sources.workspace import checkpoint

CENSUS_FEATURES = [*SHARE_DEFINITIONS, *INCOME_COLUMNS]


def rank_top_tracts(monthly_grid: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` tracts by trips per capita, with their previous month's rank."""
    served_tracts = monthly_grid.filter("total_pop > 0 AND trip_count > 0").selectExpr(
        *DEMAND_KEY,
        "trip_count",
        "trip_count / total_pop AS trips_per_capita",
        "1 AS tracts",
    )
    sort_keys = [F.desc("trips_per_capita"), "tract_id"]
    ranked = running_totals(
        served_tracts, sort_keys, ["tracts", "trip_count"], by=["month"]
    )
    previous_month_window = (
        Window.partitionBy("tract_id").orderBy("month").rangeBetween(-1, -1)
    )
    rank = (F.col("tracts_before") + 1).cast("int")
    return ranked.select(
        "month",
        rank.alias("place"),
        "tract_id",
        "trip_count",
        "trips_per_capita",
        (F.col("trip_count") / F.col("trip_count_total")).alias("trip_share"),
        F.max(rank).over(previous_month_window).alias("previous_place"),
    ).filter(F.col("place") <= top_n)


def aggregate_by_income_quintile(annual_demand: DataFrame) -> DataFrame:
    """Aggregate demand by tract income quintile. Tracts with a null income go in quintile 0."""
    tracts = annual_demand.selectExpr(
        "tract_id",
        "median_income",
        "total_pop",
        "trip_count",
        "median_income IS NOT NULL AS known",
    )
    quintile = F.expr(
        "CAST(if(known, 1 + 5 * position DIV group_size, 0) AS INT) AS quintile"
    )
    quintile_stats = checkpoint(
        with_position(tracts, ["median_income", "tract_id"], by=["known"])
        .groupBy(quintile)
        .agg(
            F.count("*").alias("tracts"),
            F.count_if(F.col("trip_count") == 0).alias("unserved_tracts"),
            F.min("median_income").alias("min_income"),
            F.max("median_income").alias("max_income"),
            F.sum("total_pop").alias("population"),
            F.sum("trip_count").alias("trips"),
        )
    )
    grand_totals = {"all_population": F.sum("population"), "all_trips": F.sum("trips")}
    return with_aggregates(quintile_stats, **grand_totals).select(
        *quintile_stats.columns,
        safe_divide("trips", "population").alias("trips_per_capita"),
        safe_divide("population", "all_population").alias("population_share"),
        safe_divide("trips", "all_trips").alias("trip_share"),
    )


def compute_demand_concentration(monthly_grid: DataFrame) -> DataFrame:
    """Measure trip concentration across tracts and residents for each month that has trips.

    The Gini coefficient is defined over all pairs of tracts, but can be computed from running
    totals over tracts sorted by trips per capita. Counting the tracts that account for half of all
    trips requires sorting by trip count instead. Both sort orders are processed in a single pass,
    with tied tracts aggregated into one row.
    """
    sort_variants = explode_variants(
        [
            {"by_rate": True, "step": F.col("trip_count") / F.col("total_pop")},
            {"by_rate": False, "step": -F.col("trip_count").cast("double")},
        ]
    )
    tie_groups = (
        monthly_grid.filter("total_pop > 0")
        .select("*", sort_variants)
        .groupBy("month", "by_rate", "step")
        .agg(
            F.count("*").alias("tracts"),
            F.max("trip_count").alias("size"),
            F.sum("trip_count").alias("trips"),
            F.sum("total_pop").alias("people"),
        )
    )
    ranked = running_totals(
        tie_groups, ["step"], ["trips", "people"], by=["month", "by_rate"]
    )
    # Number of tracts in a tie group needed to bring the running total to half of all trips.
    tracts_needed = (
        "least(tracts, (trips_total - 2 * trips_before + 2 * size - 1) DIV (2 * size))"
    )
    below_half = "NOT by_rate AND 2 * trips_before < trips_total"
    gini_term = (
        "(trips * people_before - people * trips_before) / people_total / trips_total"
    )
    return (
        ranked.filter("trips > 0")
        .groupBy("month")
        .agg(
            F.max("trips_total").alias("trips"),
            F.expr("sum(tracts) FILTER (WHERE by_rate)").alias("served_tracts"),
            F.expr(f"sum({tracts_needed}) FILTER (WHERE {below_half})").alias(
                "tracts_for_half"
            ),
            F.expr("max(size / trips_total)").alias("top_tract_share"),
            F.expr(f"sum({gini_term}) FILTER (WHERE by_rate)").alias("gini"),
        )
    )


def compute_feature_correlations(annual_demand: DataFrame) -> DataFrame:
    """Correlate each census feature with log demand (Pearson) and with demand (Spearman)."""
    pairs = annual_demand.unpivot(
        ["tract_id", "trips_per_capita"], CENSUS_FEATURES, "trait", "figure"
    ).dropna()
    # Rank feature and demand values in one pass, over the tracts where the feature is not null.
    unpivoted = pairs.unpivot(
        ["tract_id", "trait"], ["figure", "trips_per_capita"], "side", "value"
    )
    ranked = with_mean_rank(checkpoint(unpivoted), "value", by=["trait", "side"])
    is_feature = F.col("side") == "figure"
    tracts = ranked.groupBy("trait", "tract_id").agg(
        *(
            F.max(F.when(axis_filter, F.col(name))).alias(f"{axis}_{name}")
            for axis, axis_filter in (("x", is_feature), ("y", ~is_feature))
            for name in ("value", "rank")
        )
    )
    return (
        pad_groups(tracts, trait=CENSUS_FEATURES)
        .groupBy("trait")
        .agg(
            F.count("tract_id").alias("tracts"),
            correlation("x_value", log_rate("y_value")).alias("pearson"),
            correlation("x_rank", "y_rank").alias("spearman"),
        )
    )
