"""Load CSV files into typed tables. A file with any invalid line is rejected entirely."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbcount.operators.joins import union_all
from curbcount.operators.versions import latest_per_key
from curbcount.plans.batch.census import COUNTY_FIPS
from curbcount.plans.batch.layers import CSV_LAYER, JobPaths, build_output_layers
from curbcount.plans.batch.trips import TripRules
from curbcount.plans.handoff.validation import (
    LINE_KEY,
    summarise_file_validation,
    parse_lines,
    repartition_lines_if_needed,
)
from curbcount.schemas import DEMAND_KEY, PUBLISHED_DEMAND_SCHEMA
from curbcount.sources.catalog import CatalogTable
from curbcount.sources.csv_files import (
    get_single_data_file,
    read_lines,
    read_unnumbered_lines,
)
from curbcount.sources.files import join_path
from curbcount.sources.versioned import VersionedTable
from curbcount.sources.workspace import stage

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 10


class LoadError(ValueError):
    """Raised when a load is rejected."""


@dataclass(frozen=True)
class ValidatedDelivery:
    """Validation results and parsed rows for a fully validated set of files."""

    verdicts: DataFrame  # One validation result per file.
    rows: DataFrame  # The typed rows of the loadable files, with file name and line number.

    @property
    def aborted(self) -> DataFrame:
        """Validation results for files with at least one invalid line."""
        return self.verdicts.filter(~F.col("loadable"))


@dataclass(frozen=True)
class LoadReport:
    """Summary of a completed table load."""

    table: str
    row_count: int
    aborted_files: int
    preview: list[Row]


def validate_delivery(lines: DataFrame) -> ValidatedDelivery:
    """Parse each line once and validate every file before any table is modified."""
    return _parse_and_validate(repartition_lines_if_needed(lines))


def _parse_and_validate(lines: DataFrame) -> ValidatedDelivery:
    parsed = stage(parse_lines(lines))
    file_results = stage(summarise_file_validation(parsed))
    loadable_rows = parsed.filter("is_data").join(
        file_results.filter("NOT loadable"), "file_name", "left_anti"
    )
    return ValidatedDelivery(
        file_results, loadable_rows.drop("is_data", "fault", "bad_column")
    )


def load(delivery: ValidatedDelivery, table: CatalogTable) -> LoadReport:
    """Overwrite the typed table with the rows of the loadable files and verify the row count."""
    expected_count, aborted_count = delivery.verdicts.selectExpr(
        "coalesce(sum(data_lines) FILTER (WHERE loadable), 0)", "count_if(NOT loadable)"
    ).first()
    loaded = table.replace(
        delivery.rows.drop(*LINE_KEY), PUBLISHED_DEMAND_SCHEMA, expected_count
    )
    report = LoadReport(
        table.name, expected_count, aborted_count, loaded.take(PREVIEW_ROWS)
    )
    logger.info(
        "%s has %d rows; %d files were aborted",
        table.name,
        report.row_count,
        aborted_count,
    )
    for row in report.preview:
        logger.info("%s", row)
    return report


def load_strict(delivery: ValidatedDelivery, table: CatalogTable) -> LoadReport:
    """Load all files, or raise ``LoadError`` without changing the table if any line is invalid."""
    if failure := delivery.aborted.first():
        column_suffix = (
            f" in {failure.first_bad_column}" if failure.first_bad_column else ""
        )
        raise LoadError(
            f"line {failure.first_bad_line} of {failure.file_name} is bad ({failure.first_fault}{column_suffix})"
        )
    return load(delivery, table)


def load_file(spark: SparkSession, path: str, table: CatalogTable) -> LoadReport:
    """Strictly load one uncompressed file. Line numbers are computed only to report an error."""
    delivery = _parse_and_validate(read_unnumbered_lines(spark, path))
    if delivery.aborted.isEmpty():
        return load(delivery, table)
    return load_strict(validate_delivery(read_lines(spark, path)), table)


def publish(
    spark: SparkSession,
    paths: JobPaths,
    table: CatalogTable,
    rules: TripRules = TripRules(),
    county: str = COUNTY_FIPS,
) -> LoadReport:
    """Run the batch job and load its single CSV file into the table, failing on the first error."""
    build_output_layers(spark, paths, rules, county)
    return load_file(spark, get_single_data_file(spark, paths.layer(CSV_LAYER)), table)


class DeliveryUpsertTable:
    """A published table with one row per tract and month, upserted from successive deliveries.

    Each row records its source file name and line number, and the row with the greatest pair is
    kept for each key. Merges are therefore idempotent and order-independent. Rows with a null key
    are stored in ``keyless``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(
            spark, join_path(folder, "merged_demand"), F.col("month")
        )
        self.keyless = VersionedTable(
            spark, join_path(folder, "keyless_rows"), F.col("month")
        )

    def merge(self, delivery: ValidatedDelivery) -> None:
        """Upsert rows from the loadable files, rewriting only the affected month partitions."""
        rows = delivery.rows.selectExpr(*PUBLISHED_DEMAND_SCHEMA.names, *LINE_KEY)
        has_key = F.col("tract_id").isNotNull() & F.col("month").isNotNull()
        self.keyless.create_empty(rows.schema)
        self.keyless.upsert(rows.filter(~has_key), ["month", *LINE_KEY])

        updates = rows.filter(has_key)
        self.table.create_empty(rows.schema)
        if months := self.table.partitions_of(updates):
            candidates = union_all([self.table.read(months), updates])
            self.table.replace_partitions(
                latest_per_key(candidates, DEMAND_KEY, LINE_KEY), months
            )
