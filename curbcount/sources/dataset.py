"""Readers for the input tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbcount import schemas
from curbcount.sources.files import join_path

TRIPS_TABLE = "taxi_trips"
CENSUS_TABLE = "census_tracts"
CORRECTIONS_TABLE = "trip_corrections"


def get_table_path(folder: str, table_name: str) -> str:
    """Return a table's path in a data folder, which may be a Parquet file or a folder of them."""
    return join_path(folder, f"{table_name}.parquet")


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a data folder.

    Trip and census data come from external publishers, so their schemas are inferred from the files
    and validated by column name during cleaning. The other tables have explicit schemas.
    """

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(get_table_path(self.folder, table_name))

    def trips(self) -> DataFrame:
        """Read raw trip records. Rows with the same ``trip_id`` are duplicates."""
        return self._read(TRIPS_TABLE)

    def text_trips(self) -> DataFrame:
        """Read the trip feed that stores tract codes as strings."""
        return self._read("text_trips")

    def corrections(self) -> DataFrame:
        """Read full trip records that were published late or republished."""
        return self._read(CORRECTIONS_TABLE)

    def census(self) -> DataFrame:
        """Read raw census estimates for all tracts nationwide."""
        return self._read(CENSUS_TABLE)

    def boundaries(self) -> DataFrame:
        """Read the city's tract geometries, one row per ``geoid10``."""
        return self._read("tract_boundaries", schemas.BOUNDARIES_SCHEMA)

    def handoff_lines(self) -> DataFrame:
        """Read the delivered CSV files, one row per line of text."""
        return self._read("handoff_lines", schemas.TEXT_LINES_SCHEMA)

    def dashboard_states(self) -> DataFrame:
        """Read the saved states of the dashboard's range controls."""
        return self._read("dashboard_states", schemas.DASHBOARD_STATES_SCHEMA)

    def view_selections(self) -> DataFrame:
        """Read the selected marks for each saved dashboard state."""
        return self._read("view_selections", schemas.VIEW_SELECTIONS_SCHEMA)
