"""Entry points to export, validate, load and publish the demand CSV for a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.functions.csv_fields import parse_fields, split_fields
from curbcount.plans.batch.demand import TRIP_MEASURES
from curbcount.plans.batch.layers import CSV_LAYER, JobPaths
from curbcount.plans.handoff.audit import audit_demand, trace_to_source_lines
from curbcount.plans.handoff.loading import (
    DeliveryUpsertTable,
    load,
    publish,
    validate_delivery,
)
from curbcount.plans.handoff.validation import (
    summarise_file_validation,
    is_data_line,
    parse_lines,
    repartition_lines_if_needed,
)
from curbcount.plans.study import Scope, StudyTables
from curbcount.schemas import DEMAND_SCHEMA, DEMAND_KEY
from curbcount.sources.catalog import CatalogTable
from curbcount.sources.csv_files import (
    get_single_data_file,
    read_lines,
    write_single_csv,
)
from curbcount.sources.dataset import Dataset
from curbcount.sources.files import join_path
from curbcount.sources.parquet import overwrite_parquet
from curbcount.sources.workspace import new_staging_path


def get_published_table(output: str) -> CatalogTable:
    """Return the typed demand table for an output directory."""
    return CatalogTable.in_folder(output, "demand")


def export_demand_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Write demand as a single sorted CSV file and return each line's key and trip measures."""
    tables = StudyTables(spark, data_dir, scope)
    csv_dir = join_path(output or new_staging_path(spark), CSV_LAYER)
    write_single_csv(tables.demand(), csv_dir, DEMAND_KEY)
    return (
        read_lines(spark, get_single_data_file(spark, csv_dir))
        .filter(is_data_line())
        .withColumn("fields", split_fields(F.col("line_text")))
        .select(
            "*",
            F.array_size("fields").alias("field_count"),
            *parse_fields("fields", DEMAND_SCHEMA)
        )
        .select("line_no", "field_count", *DEMAND_KEY, *TRIP_MEASURES)
    )


def check_handoff_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file is loadable and its first error, without loading it."""
    return summarise_file_validation(
        parse_lines(
            repartition_lines_if_needed(Dataset(spark, data_dir).handoff_lines())
        )
    )


def load_demand_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the typed table with the delivered files that pass validation.

    Returns the loaded rows with their file and line. Rejected files are listed in ``aborted_files``.
    """
    output = output or new_staging_path(spark)
    delivery = validate_delivery(Dataset(spark, data_dir).handoff_lines())
    overwrite_parquet(delivery.aborted, join_path(output, "aborted_files"))
    load(delivery, get_published_table(output))
    return delivery.rows


def publish_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Build the layers and CSV file from raw inputs, then load and return the typed table."""
    paths = JobPaths.resolve(root=data_dir, output=output or new_staging_path(spark))
    table = get_published_table(paths.output)
    publish(spark, paths, table, scope.rules, scope.county)
    return table.read(spark)


def merge_handoff_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered files, keeping the latest row for each tract and month."""
    target = DeliveryUpsertTable(spark, output or new_staging_path(spark))
    target.merge(validate_delivery(Dataset(spark, data_dir).handoff_lines()))
    return target.table.read()


def audit_published_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return source lines of published rows that fail the audit. Loads the table if it's missing."""
    delivery = validate_delivery(Dataset(spark, data_dir).handoff_lines())
    table = get_published_table(output or new_staging_path(spark))
    if not spark.catalog.tableExists(table.name):
        load(delivery, table)
    return trace_to_source_lines(audit_demand(table.read(spark)), delivery.rows)
