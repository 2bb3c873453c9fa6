"""Entry points that run the batch job and its individual steps against a data directory."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbcount.plans.batch import layers
from curbcount.plans.batch.backfill import backfill, history_table
from curbcount.plans.batch.staging import stage_snapshot, stage_trip_period
from curbcount.plans.batch.trips import prepare_trips
from curbcount.plans.study import Scope, StudyTables
from curbcount.sources.catalog import CatalogTable
from curbcount.sources.dataset import CENSUS_TABLE, TRIPS_TABLE, Dataset, get_table_path
from curbcount.sources.files import join_path, qualify_path
from curbcount.sources.parquet import overwrite_parquet
from curbcount.sources.workspace import new_staging_path


def get_staging_target(
    data: Dataset, table: str, output: str | None
) -> tuple[CatalogTable, str]:
    """Return the staging table and its export path, which follows the batch job's input layout."""
    output = output or new_staging_path(data.spark)
    if qualify_path(data.spark, output) == qualify_path(data.spark, data.folder):
        raise ValueError(
            "staging into the data folder would overwrite its source table"
        )
    return CatalogTable.in_folder(output, table), get_table_path(output, table)


def stage_census_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage an unchanged copy of the census table and return its Parquet export."""
    data = Dataset(spark, data_dir)
    return stage_snapshot(
        data.census(), *get_staging_target(data, CENSUS_TABLE, output)
    )


def stage_trip_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Stage one calendar year of raw trips and return its Parquet export."""
    data = Dataset(spark, data_dir)
    start = date(scope.rules.year, 1, 1)
    end = date(scope.rules.year + 1, 1, 1)
    return stage_trip_period(
        data.trips(), start, end, *get_staging_target(data, TRIPS_TABLE, output)
    )


def clean_trips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Write and return the clean trip layer."""
    trips = StudyTables(spark, data_dir, scope).clean_trips()
    return overwrite_parquet(
        trips, join_path(output or new_staging_path(spark), layers.TRIP_LAYER)
    )


def clean_trips_with_string_tracts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Clean the feed with string tract codes, dropping trips whose pickup code is non-numeric."""
    return prepare_trips(Dataset(spark, data_dir).text_trips(), scope.rules)


def clean_census(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Write and return the clean census layer."""
    census = StudyTables(spark, data_dir, scope).clean_census()
    return overwrite_parquet(
        census, join_path(output or new_staging_path(spark), layers.CENSUS_LAYER)
    )


def tract_month_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Write and return the 23-column table of monthly demand per tract."""
    data = StudyTables(spark, data_dir, scope)
    demand = data.demand()
    return overwrite_parquet(
        demand, join_path(output or new_staging_path(spark), layers.DEMAND_LAYER)
    )


def build_demand_layers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Run the full batch job and return control totals for its four output layers."""
    paths = layers.JobPaths.resolve(
        root=data_dir, output=output or new_staging_path(spark)
    )
    return layers.summarise_layers(
        layers.build_output_layers(spark, paths, scope.rules, scope.county)
    )


def backfill_demand_by_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    redo: Collection[int] = (),
    months_per_step: int = 1,
    scope: Scope = Scope(),
) -> DataFrame:
    """Run or resume the demand backfill for all years. ``redo`` lists YYYYMM months to rebuild."""
    data = StudyTables(spark, data_dir, scope)
    table = history_table(
        spark, join_path(output or new_staging_path(spark), "demand_history")
    )
    rules = replace(scope.rules, year=None)
    backfill(data.trips(), data.clean_census(), table, redo, months_per_step, rules)
    return table.read()
