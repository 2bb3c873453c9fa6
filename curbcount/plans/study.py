"""Access to the tables in a data directory, scoped to a job's study year and county."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbcount.plans.batch.census import COUNTY_FIPS, prepare_census
from curbcount.plans.batch.demand import build_demand_table
from curbcount.plans.batch.trips import TripRules, accepted_trips, prepare_trips
from curbcount.sources.dataset import Dataset


@dataclass(frozen=True)
class Scope:
    """A study's trip validation rules and county FIPS code (the five-digit tract ID prefix)."""

    rules: TripRules = TripRules()
    county: str = COUNTY_FIPS


@dataclass(frozen=True)
class StudyTables(Dataset):
    """A study's raw and cleaned tables. All are lazy DataFrames; nothing is written."""

    scope: Scope = Scope()

    def accepted_trips(self) -> DataFrame:
        """Return the trips that pass the validation rules, with all their columns."""
        return accepted_trips(self.trips(), self.scope.rules)

    def clean_trips(self) -> DataFrame:
        """Return the clean trip layer."""
        return prepare_trips(self.trips(), self.scope.rules)

    def clean_census(self) -> DataFrame:
        """Return the clean census layer."""
        return prepare_census(self.census(), self.scope.county)

    def clean_layers(self) -> tuple[DataFrame, DataFrame]:
        """Return the clean trip and census layers."""
        return self.clean_trips(), self.clean_census()

    def demand(self) -> DataFrame:
        """Return the 23-column demand table."""
        return build_demand_table(
            self.trips(), self.census(), self.scope.rules, self.scope.county
        )
