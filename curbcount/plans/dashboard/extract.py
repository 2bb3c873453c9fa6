"""The dashboard extract: a snapshot of the published demand table and the tract boundaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from curbcount.functions.geometry import point_count
from curbcount.operators.joins import union_all
from curbcount.plans.dashboard.controls import Controls, filter_by_month_range
from curbcount.sources.parquet import overwrite_parquet_tables


def _group_by_tract(df: DataFrame, dataset_name: str, tract_column: str) -> GroupedData:
    return df.groupBy(
        F.lit(dataset_name).alias("dataset"), F.col(tract_column).alias("tract")
    )


@dataclass(frozen=True)
class Extract:
    """The two datasets of a written extract, kept unjoined so each geometry is stored only once."""

    demand: DataFrame
    boundaries: DataFrame

    def inventory(self) -> DataFrame:
        """Summarise the extract's contents by dataset and tract."""
        row_count = F.count("*").alias("row_count")
        demand_stats = _group_by_tract(self.demand, "demand", "tract_id").agg(
            row_count,
            F.count_if(F.isnull("month")).alias("undated_rows"),
            F.max("month").cast("int").alias("last_month"),
        )
        boundary_stats = _group_by_tract(self.boundaries, "boundaries", "geoid10").agg(
            row_count, F.sum(point_count("geometry")).alias("point_count")
        )
        return union_all([demand_stats, boundary_stats])


def refresh_extract(
    table_name: str,
    boundaries: DataFrame,
    output_dir: str,
    controls: Controls = Controls(),
) -> Extract:
    """Overwrite both datasets in full, excluding published rows whose month is out of range."""
    spark = boundaries.sparkSession
    demand = filter_by_month_range(spark.table(table_name), controls.bounds)
    datasets = {"demand": lambda: demand, "boundaries": lambda: boundaries}
    return Extract(**overwrite_parquet_tables(spark, datasets, output_dir))
