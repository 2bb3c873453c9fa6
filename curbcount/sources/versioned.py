"""A partitioned Parquet table with atomic commits and snapshot reads.

Overwriting Parquet in place loses data if the job fails midway. Instead, each commit writes the
affected partitions to a new folder, then adds a small manifest file listing the current folder of
every partition. Readers see the previous version until that manifest exists.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbcount.operators.columns import create_literal_df
from curbcount.operators.joins import join_null_safe
from curbcount.sources.files import (
    create_text,
    is_file,
    join_path,
    read_text,
    list_visible_names,
)

_PARTITION_COLUMN = "partition"


@dataclass(frozen=True)
class _Version:
    number: int
    schema: StructType
    folders: dict[
        str, str | None
    ]  # None marks a partition that was written with no rows.
    batch: int = -1
    stream: str | None = None


def _get_version_file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"


class VersionedTable:
    """A versioned table at ``path``. Concurrent writers are not supported.

    ``partition_expr`` computes each row's partition. It should have low cardinality, such as the
    calendar month. ``compact`` shuffles rows by partition before writing, to avoid small files in
    small tables. Disable it for large tables, which produce well-sized files without the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        compact: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.compact = compact
        self.partition = F.coalesce(partition_expr.cast("string"), F.lit("none"))
        self._versions = join_path(path, "versions")
        self._data = join_path(path, "data")
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() > 0

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self._commit(_Version(1, df.schema, self._write(df)))

    def create_empty(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Version(1, schema, {}))

    def version(self) -> int:
        """Return the current version: the number of commits, including table creation."""
        # A stream creates thousands of versions, so list them once and then probe for newer ones.
        if not self._last_seen and (
            names := list_visible_names(self.spark, self._versions)
        ):
            self._last_seen = int(names[-1].removesuffix(".json"))
        while is_file(
            self.spark,
            join_path(self._versions, _get_version_file_name(self._last_seen + 1)),
        ):
            self._last_seen += 1
        return self._last_seen

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return self._current().batch

    def last_stream(self) -> str | None:
        """Return the ID of the stream that ``last_batch`` belongs to, if one was recorded."""
        return self._current().stream

    def partitions(self) -> set[str]:
        """Return all written partitions, including empty ones."""
        return set(self._current().folders)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later commits don't affect it."""
        current = self._current()
        paths = [
            join_path(self._data, folder)
            for partition, folder in current.folders.items()
            if folder and (partitions is None or partition in partitions)
        ]
        if paths:
            return self.spark.read.schema(current.schema).parquet(*paths)
        return create_literal_df(self.spark, [], current.schema).limit(0)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        batch_id: int = -1,
        stream_id: str | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all others unchanged.

        Streaming writers can record their ``stream_id`` and ``batch_id`` in the same commit.
        """
        current = self._current()
        written_folders = self._write(df.select(current.schema.names))
        if unexpected_partitions := written_folders.keys() - set(partitions):
            raise ValueError(
                f"rows lie outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        folders = {**current.folders, **dict.fromkeys(partitions), **written_folders}
        progress = max(batch_id, current.batch), stream_id or current.stream
        self._commit(_Version(current.number + 1, current.schema, folders, *progress))

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], stale: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose key is in ``stale`` (default: ``df``), then insert ``df``.

        The key must determine the partition. The operation is idempotent. Both DataFrames are read
        more than once, so they should be materialized or cached.
        """
        keys_df = (df if stale is None else stale).select(*key_columns)
        if affected_partitions := self.partitions_of(keys_df):
            unchanged_df = join_null_safe(
                self.read(affected_partitions), keys_df, key_columns, "left_anti"
            )
            self.replace_partitions(unchanged_df.unionByName(df), affected_partitions)

    def superseded_folders(self) -> list[str]:
        """Return unreferenced data folders, which a retention job can delete between writes."""
        all_folders = {
            join_path(write_id, name)
            for write_id in list_visible_names(self.spark, self._data)
            for name in list_visible_names(self.spark, join_path(self._data, write_id))
        }
        unreferenced = all_folders - set(self._current().folders.values())
        return sorted(join_path(self._data, folder) for folder in unreferenced)

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_id = uuid.uuid4().hex
        target_path = join_path(self._data, write_id)
        df = df.withColumn(_PARTITION_COLUMN, self.partition)
        if (
            self.compact
        ):  # Unlike repartition, rebalance splits a skewed partition across tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(target_path)
        return {
            unquote(name.partition("=")[2]): join_path(write_id, name)
            for name in list_visible_names(self.spark, target_path)
        }

    def _current(self) -> _Version:
        version_number = self.version()
        if not version_number:
            raise FileNotFoundError(f"no table has been created at {self.path}")
        manifest = json.loads(
            read_text(
                self.spark,
                join_path(self._versions, _get_version_file_name(version_number)),
            )
        )
        return _Version(
            **manifest | {"schema": StructType.fromJson(manifest["schema"])}
        )

    def _commit(self, version: _Version) -> None:
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        create_text(
            self.spark,
            self._versions,
            _get_version_file_name(version.number),
            json.dumps(manifest),
        )


class ChangeLog(VersionedTable):
    """An append-only log of sequentially numbered batches. ``last_batch`` returns the latest ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, F.lit("change"), compact=False)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as the next batch, unless it is empty."""
        current = self._current()
        if written_folders := self._write(df.select(current.schema.names)):
            folders = {
                **current.folders,
                str(current.batch + 1): written_folders["change"],
            }
            self._commit(
                _Version(current.number + 1, current.schema, folders, current.batch + 1)
            )

    def after(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches after ``batch_id``."""
        return self.read(
            {partition for partition in self.partitions() if int(partition) > batch_id}
        )
