"""Query entry points that run the spatial reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbcount.plans.reports.tracts import aggregate_annual_demand
from curbcount.plans.spatial.autocorrelation import compute_morans_i
from curbcount.plans.spatial.neighbourhoods import find_hot_zones, smooth_demand
from curbcount.plans.spatial.pickups import locate
from curbcount.plans.study import Scope, StudyTables
from curbcount.sources.dataset import Dataset


def locate_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup point to a tract, to recover suppressed tracts and validate reported ones."""
    dataset = Dataset(spark, data_dir)
    return locate(dataset.trips(), dataset.boundaries())


def neighbour_demand(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each tract's trips per capita, with its neighbours' mean rate and the pooled rate."""
    tables = StudyTables(spark, data_dir, scope)
    return smooth_demand(
        aggregate_annual_demand(*tables.clean_layers()), tables.boundaries()
    )


def high_demand_zones(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Group the top quartile of tracts by trips per capita into contiguous zones."""
    tables = StudyTables(spark, data_dir, scope)
    return find_hot_zones(
        aggregate_annual_demand(*tables.clean_layers()), tables.boundaries()
    )


def spatial_autocorrelation(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return Moran's I for demand, the census features and the demand regression residuals."""
    tables = StudyTables(spark, data_dir, scope)
    return compute_morans_i(
        aggregate_annual_demand(*tables.clean_layers()), tables.boundaries()
    )
