"""Export a DataFrame as a single CSV file and read text files with line numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.operators.ranking import running_totals_from_slices
from curbcount.sources.files import join_path, list_visible_names


def write_single_csv(df: DataFrame, folder: str, order_by: Sequence[str]) -> None:
    """Overwrite a folder with one sorted CSV file, with a header and nulls as empty fields.

    A single task writes the file, so pass a materialized, aggregated table: the task then only
    sorts (spilling if needed) and writes. Use Parquet for trip-level data.
    """
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
    sorted_df.write.csv(folder, mode="overwrite", header=True, nullValue="", escape='"')


def get_single_data_file(spark: SparkSession, folder: str) -> str:
    """Return the path of the folder's data file, raising unless there is exactly one."""
    names = list_visible_names(spark, folder)
    if len(names) != 1:
        raise ValueError(
            f"expected exactly one data file in {folder}, found {len(names)}"
        )
    return join_path(folder, names[0])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name`` (full path), 1-based ``line_no`` and ``line_text``.

    Large files are still read in parallel: each split numbers its own lines, offset by the line
    count of the preceding splits.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
        F.lit(1).alias("lines"),
        F.col("value").alias("line_text"),
    )
    with_offsets = running_totals_from_slices(
        lines, "file_name", "split", ["read_order"], ["lines"]
    )
    return with_offsets.select(
        "file_name", (F.col("lines_before") + 1).alias("line_no"), "line_text"
    )


def read_unnumbered_lines(spark: SparkSession, file_path: str) -> DataFrame:
    """Read a single file with the ``read_lines`` schema, in one scan and without a shuffle.

    ``line_no`` is null except for the header, the first row of the task reading the first split.
    """
    partition_start_id = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    is_first_in_partition = F.monotonically_increasing_id() == partition_start_id
    is_header = is_first_in_partition & (F.col("_metadata.file_block_start") == 0)
    return spark.read.text(file_path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.when(is_header, 1).cast("long").alias("line_no"),
        F.col("value").alias("line_text"),
    )
