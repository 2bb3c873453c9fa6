"""Spatial autocorrelation across tracts, using Moran's I with row-standardised weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import log_rate, safe_divide
from curbcount.operators.adjacency import sum_over_neighbours
from curbcount.operators.columns import explode_variants
from curbcount.operators.joins import pad_groups
from curbcount.operators.trends import fit_linear_trend
from curbcount.plans.batch.census import INCOME_COLUMNS, SHARE_DEFINITIONS
from curbcount.plans.models.tract_demand import compute_demand_residuals
from curbcount.sources.workspace import stage

MEASURES = (*SHARE_DEFINITIONS, *INCOME_COLUMNS, "log_demand", "residual")


def compute_morans_i(annual_demand: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute Moran's I per measure as the slope of the spatial lag regressed on the tract's value.

    The spatial lag is the mean over a tract's neighbours. Only tracts with a non-null value and at
    least one non-null neighbour are included. ``residual`` comes from the demand regression, which
    assumes that tracts are independent.
    """
    tracts_with_rate = stage(annual_demand.filter(F.isnotnull("trips_per_capita")))
    tracts = stage(
        tracts_with_rate.join(
            compute_demand_residuals(tracts_with_rate), "tract_id", "left"
        )
        .join(boundaries.selectExpr("geoid10 AS tract_id", "geometry"), "tract_id")
        .withColumn("log_demand", log_rate("trips_per_capita"))
    )
    # Moran's I is scale-invariant, so rescale to avoid overflow when squaring extreme incomes.
    max_abs = tracts.agg(*(F.max(F.abs(name)).alias(name) for name in MEASURES)).first()
    tracts = tracts.withColumns(
        {name: F.col(name) / (max_abs[name] or 1.0) for name in MEASURES}
    )
    sum_columns = {f"{name}_sum": F.coalesce(name, F.lit(0.0)) for name in MEASURES}
    sum_columns |= {f"{name}_count": F.isnotnull(name).cast("int") for name in MEASURES}
    neighbour_sums = sum_over_neighbours(
        tracts.withColumns(sum_columns), "tract_id", list(sum_columns)
    )
    lag_pairs = explode_variants(
        {
            "measure": name,
            "own": F.col(name),
            "lag": safe_divide(f"{name}_sum", f"{name}_count"),
        }
        for name in MEASURES
    )
    observations = pad_groups(
        tracts.join(neighbour_sums, "tract_id").select(lag_pairs), measure=MEASURES
    )
    linear_fits = fit_linear_trend(observations, "own", "lag", ["measure"])
    return linear_fits.selectExpr("measure", "points AS tracts", "slope AS morans_i")
