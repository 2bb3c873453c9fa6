"""Validate delivered CSV files line by line.

Lines are validated independently and then aggregated per file, so no task holds a whole file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbcount.functions import csv_fields
from curbcount.functions.logic import first_failure
from curbcount.schemas import PUBLISHED_DEMAND_SCHEMA

LINE_KEY = ["file_name", "line_no"]


def is_data_line() -> Column:
    """Return whether a line is neither a header nor blank."""
    return ~F.col("line_no").eqNullSafe(1) & (F.trim("line_text") != "")


def repartition_lines_if_needed(lines: DataFrame) -> DataFrame:
    """Repartition the lines only if there are fewer input files than cores.

    Shuffling a line is much cheaper than parsing it, and the files may be unsplittable.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines
        if len(lines.inputFiles()) >= parallelism
        else lines.hint("rebalance", *LINE_KEY)
    )


def parse_lines(
    lines: DataFrame, schema: StructType = PUBLISHED_DEMAND_SCHEMA
) -> DataFrame:
    """Parse each line into an ``is_data`` flag and its typed values, or a ``fault`` if invalid.

    ``fault`` is ``quotes``, ``field_count`` or ``value``. For ``value`` errors, ``bad_column``
    names the first invalid column.
    """
    text = F.col("line_text")
    needs_full_validation = F.col("doubtful")
    fields = csv_fields.split_fields(text)
    checks = {
        "quotes": csv_fields.has_valid_quoting(text),
        "field_count": F.array_size(fields) == len(schema),
        "value": F.isnull("bad_column"),
    }
    values = csv_fields.parse_fields("fields", schema)
    return (
        lines.withColumn("is_data", is_data_line())
        .withColumn(
            "doubtful",
            F.col("is_data") & ~csv_fields.passes_fast_validation(text, schema),
        )
        .withColumn(
            "bad_column",
            F.when(
                needs_full_validation, csv_fields.first_invalid_column(fields, schema)
            ),
        )
        .withColumn("fault", F.when(needs_full_validation, first_failure(checks)))
        .withColumn("bad_column", F.expr("if(fault = 'value', bad_column, NULL)"))
        .withColumn("fields", F.when(F.expr("is_data AND fault IS NULL"), fields))
        .select(*LINE_KEY, "is_data", "fault", "bad_column", *values)
    )


def summarise_file_validation(parsed: DataFrame) -> DataFrame:
    """Aggregate ``parse_lines`` output per file, reporting if it is loadable and its first error."""
    first_error = F.min(
        F.when(F.isnotnull("fault"), F.struct("line_no", "fault", "bad_column"))
    )
    return parsed.groupBy("file_name").agg(
        F.count_if("is_data").alias("data_lines"),
        F.count("fault").alias("bad_lines"),
        (F.count("fault") == 0).alias("loadable"),
        first_error["line_no"].alias("first_bad_line"),
        first_error["fault"].alias("first_fault"),
        first_error["bad_column"].alias("first_bad_column"),
    )
