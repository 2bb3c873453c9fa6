"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever a job uses more than once goes through ``checkpoint`` or ``stage``, and is then called
"stored". The input is read only once, every reader sees the same values, and losing an executor
loses nothing. Staged files last until the enclosing ``staging_scope`` ends.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from curbcount.session import is_local
from curbcount.sources.bucketed import get_bucket_count
from curbcount.sources.files import (
    create_text,
    join_path,
    qualify_path,
    temporary_folder,
)

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_CHECKPOINT_DIR_MOUNTED_KEY = "spark.curbcount.checkpointDirIsMounted"
_current_staging_scope: ContextVar[str | None] = ContextVar(
    "staging_scope", default=None
)
_verified_mounts: set[tuple[str, str]] = set()


def _get_default_folder(spark: SparkSession) -> str:
    if is_local(spark):
        return tempfile.mkdtemp(prefix="curbcount-")
    return join_path(spark.conf.get("spark.sql.warehouse.dir"), "curbcount-scratch")


def _verify_shared_mount(spark: SparkSession, folder: str) -> None:
    """Verify the folder is shared by reading a marker file with one task per core.

    Runs once per application. If the path were node-local, staged rows would be silently lost.
    """
    sc = spark.sparkContext
    if (sc.applicationId, folder) in _verified_mounts:
        return
    with temporary_folder(spark, folder) as probe_folder:
        create_text(spark, probe_folder, "marker", "shared")
        paths = [join_path(probe_folder, "marker")] * sc.defaultParallelism
        read_count = spark.read.option("ignoreMissingFiles", True).text(paths).count()
    if read_count < len(paths):
        raise RuntimeError(
            f"not all executors see {folder}; set {_CHECKPOINT_DIR_KEY} to a shared folder"
        )
    _verified_mounts.add((sc.applicationId, folder))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, setting it as the checkpoint directory.

    Defaults to a temporary folder in local mode and to a folder in the warehouse on a cluster.
    On a cluster, a ``file:`` path is verified first, unless it is configured as a shared mount.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or checkpoint_dir
        or _get_default_folder(spark)
    )
    qualified_path = qualify_path(spark, folder)
    skip_mount_check = (
        is_local(spark)
        or spark.conf.get(_CHECKPOINT_DIR_MOUNTED_KEY, "false") == "true"
    )
    if not skip_mount_check and qualified_path.startswith("file:"):
        _verify_shared_mount(spark, qualified_path)
    if not f"{checkpoint_dir}/".startswith(f"{qualified_path}/"):
        sc.setCheckpointDir(folder)
    return folder


def _get_staging_folder(spark: SparkSession) -> str:
    return _current_staging_scope.get() or join_path(
        get_shared_folder(spark), "curbcount"
    )


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, under the current staging scope if any."""
    return join_path(_get_staging_folder(spark), uuid.uuid4().hex)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose staged files are deleted on exit.

    Wrap the entire job in it, including the action that consumes the job's result.
    """
    with temporary_folder(spark, _get_staging_folder(spark)) as folder:
        token = _current_staging_scope.set(folder)
        try:
            yield
        finally:
            _current_staging_scope.reset(token)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage. Faster than ``stage`` for aggregates."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _write(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet.

    Prefer this for large results and join inputs: reads benefit from column pruning, and Spark
    plans broadcast joins from the actual size instead of an estimate.
    """
    return _write(frame, new_staging_path(frame.sparkSession))


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame that ``build`` returns, and delete any intermediate files it staged."""
    path = new_staging_path(spark)
    with staging_scope(spark):
        return _write(build(), path)


def stage_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Stage the DataFrame bucketed by ``key``, so grouping or joining on it needs no shuffle.

    Each task writes one file per bucket in its data, so a task should hold only a few keys.
    """
    spark = frame.sparkSession
    table_name = f"curbcount_{uuid.uuid4().hex}"
    writer = frame.write.bucketBy(get_bucket_count(spark), key)
    writer.saveAsTable(table_name, "parquet", path=new_staging_path(spark))
    try:
        return spark.table(table_name)
    finally:  # Bucketing needs a catalog table. The resolved DataFrame stays valid after the drop.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame and unpersist it on exit. Lost partitions are recomputed.

    Prefer this for materialized DataFrames read repeatedly in a loop, and for micro-batches, since
    it leaves no files behind.
    """
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
