"""End-to-end batch job that reads two raw Parquet inputs and writes four output layers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.operators.joins import union_all
from curbcount.plans.batch.census import COUNTY_FIPS, prepare_census
from curbcount.plans.batch.demand import join_census, aggregate_monthly_demand
from curbcount.plans.batch.trips import TripRules, prepare_trips
from curbcount.schemas import DEMAND_SCHEMA, DEMAND_KEY
from curbcount.sources.csv_files import write_single_csv
from curbcount.sources.dataset import CENSUS_TABLE, TRIPS_TABLE, get_table_path
from curbcount.sources.files import join_path
from curbcount.sources.parquet import overwrite_parquet, overwrite_parquet_tables

# Output directory names. Downstream consumers depend on these.
TRIP_LAYER = "taxi_cleaned"
CENSUS_LAYER = "census_cleaned"
DEMAND_LAYER = "taxi_census_tract_month"
CSV_LAYER = "final_dataset_single_csv"


@dataclass(frozen=True)
class JobPaths:
    """Input and output paths for the batch job."""

    trips: str
    census: str
    output: str

    @classmethod
    def resolve(
        cls,
        root: str | None = None,
        trips: str | None = None,
        census: str | None = None,
        output: str | None = None,
    ) -> "JobPaths":
        """Use each path if given, falling back to its default location under ``root``."""
        if root:
            trips = trips or get_table_path(root, TRIPS_TABLE)
            census = census or get_table_path(root, CENSUS_TABLE)
            output = output or join_path(root, "processed")
        return cls(trips, census, output)

    def __post_init__(self) -> None:
        if missing := [name for name, path in vars(self).items() if not path]:
            raise ValueError(
                f"no path for {', '.join(missing)}: state each, or give a storage root"
            )

    def layer(self, name: str) -> str:
        """Return the output path of the named layer."""
        return join_path(self.output, name)


def build_output_layers(
    spark: SparkSession,
    paths: JobPaths,
    rules: TripRules = TripRules(),
    county: str = COUNTY_FIPS,
) -> dict[str, DataFrame]:
    """Overwrite the four output layers and return their DataFrames, keyed by directory name.

    Both inputs are validated before anything is written. Each step reads back the previous layer,
    so the raw trips are scanned once and the Parquet and CSV demand outputs match exactly.
    """
    trips = prepare_trips(spark.read.parquet(paths.trips), rules)
    census = prepare_census(spark.read.parquet(paths.census), county)
    layer_builders = {TRIP_LAYER: lambda: trips, CENSUS_LAYER: lambda: census}
    layers = overwrite_parquet_tables(spark, layer_builders, paths.output)

    demand = join_census(
        aggregate_monthly_demand(layers[TRIP_LAYER]), layers[CENSUS_LAYER]
    )
    layers[DEMAND_LAYER] = overwrite_parquet(demand, paths.layer(DEMAND_LAYER))

    write_single_csv(layers[DEMAND_LAYER], paths.layer(CSV_LAYER), DEMAND_KEY)
    layers[CSV_LAYER] = spark.read.csv(
        paths.layer(CSV_LAYER),
        DEMAND_SCHEMA,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return layers


def summarise_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of control totals per layer: rows, columns, tracts, trips and revenue."""

    def compute_control_totals(name: str, layer: DataFrame) -> DataFrame:
        trips_expr = "CAST(NULL AS BIGINT)"
        revenue_expr = "CAST(NULL AS DOUBLE)"
        if name == TRIP_LAYER:
            trips_expr = "count(*)"
            revenue_expr = "coalesce(sum(trip_total), 0)"
        elif name in (DEMAND_LAYER, CSV_LAYER):
            trips_expr = "coalesce(sum(trip_count), 0)"
            revenue_expr = "coalesce(sum(total_revenue), 0)"
        return layer.select(
            F.lit(name).alias("layer"),
            F.count("*").alias("row_count"),
            F.lit(len(layer.columns)).alias("column_count"),
            F.count_distinct("tract_id").alias("tract_count"),
            F.expr(trips_expr).alias("trips"),
            F.expr(revenue_expr).alias("revenue"),
        )

    return union_all(
        compute_control_totals(name, layer) for name, layer in layers.items()
    )
