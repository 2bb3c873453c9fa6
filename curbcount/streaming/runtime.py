"""File source and sinks shared by the streaming jobs."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbcount.operators.columns import require_columns
from curbcount.session import changed_settings, get_unset_defaults
from curbcount.sources.files import is_file, join_path, read_text
from curbcount.sources.versioned import VersionedTable
from curbcount.sources.workspace import cached

# Process a backlog in micro-batches of this size, so a restart reprocesses at most one of them.
BYTES_PER_BATCH = 256 * 2**30

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_columns: Iterable[str],
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet folder or single file as a stream with an explicit schema.

    Schema columns missing from the files would silently be read as null, so existing files must
    contain ``required_columns``.
    """
    try:
        require_columns(spark.read.parquet(path), required_columns, path)
    except AnalysisException as error:
        if (
            error.getCondition() != "UNABLE_TO_INFER_SCHEMA"
        ):  # Expected if no files exist yet.
            raise
    if is_file(
        spark, path
    ):  # The file source accepts a glob, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which new queries use RocksDB, unless a state store is configured.

    Use this for state that grows with the trip count, which the default store keeps on the heap.
    """
    return changed_settings(spark, get_unset_defaults(spark, _ROCKSDB_STATE_SETTINGS))


def _get_checkpoint_path(path: str) -> str:
    return f"{path}_progress"


def _get_stream_id(spark: SparkSession, path: str) -> str:
    """Return the query ID, which Spark regenerates whenever a query starts without a checkpoint."""
    return json.loads(
        read_text(spark, join_path(_get_checkpoint_path(path), "metadata"))
    )["id"]


@dataclass(frozen=True)
class StreamOutput:
    """Output folder and trigger settings for a streaming job.

    With an ``interval`` such as "5 minutes", queries keep running on a processing-time trigger.
    Without one, they process the available data and stop.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(
        self, name: str, partition_expr: Column, compact: bool = True
    ) -> VersionedTable:
        """Return the named versioned table in the output folder."""
        return VersionedTable(
            self.spark, join_path(self.folder, name), partition_expr, compact
        )

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the committed rows of a folder written by ``append``."""
        return self.spark.read.schema(schema).parquet(join_path(self.folder, name))

    def append(self, stream_df: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to a Parquet folder. The sink's commit log makes this exactly-once."""
        path = join_path(self.folder, name)
        return self._start(
            stream_df.writeStream.format("parquet").option("path", path), path
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        table: VersionedTable,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Update a table with ``process_batch``. The last batch may be replayed after a restart."""
        return self._start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            table.path,
        )

    def upsert(
        self,
        totals: DataFrame,
        table: VersionedTable,
        key_columns: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a table, applying ``transform`` to each micro-batch.

        Each batch contains the new totals of the updated groups rather than increments, so
        replaying it is idempotent.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with cached(batch_df):
                table.upsert(transform(batch_df), key_columns, stale=batch_df)

        table.create_empty(transform(totals).schema)
        return self.each_batch(totals, table, process_batch)

    def accumulate(
        self,
        stream_df: DataFrame,
        table: VersionedTable,
        aggregate: Callable[[DataFrame], DataFrame],
        merge_functions: Mapping[str, Callable[[str], Column]],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Merge per-batch aggregates into a table of totals too large to also keep as state.

        ``transform`` converts a batch's aggregates to table rows. ``merge_functions`` maps each
        measure to the aggregate function that combines its values; the other columns form the key.
        Batch and stream IDs are committed with the rows, so no batch is applied twice or skipped.
        """
        schema = transform(aggregate(stream_df)).schema
        key_columns = [name for name in schema.names if name not in merge_functions]
        merge_exprs = [
            merge(name).alias(name) for name, merge in merge_functions.items()
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = _get_stream_id(self.spark, table.path)
            if batch_id < table.last_batch() or table.last_stream() not in (
                None,
                stream_id,
            ):
                raise RuntimeError(
                    f"{table.path} is ahead of its stream, whose progress is lost"
                )
            with cached(aggregate(batch_df)) as batch_totals:
                increments = transform(batch_totals)
                # Fully consume even an already applied batch, so that its state is committed.
                affected_partitions = table.partitions_of(increments)
                if affected_partitions and batch_id > table.last_batch():
                    totals = (
                        increments.unionByName(table.read(affected_partitions))
                        .groupBy(key_columns)
                        .agg(*merge_exprs)
                    )
                    table.replace_partitions(
                        totals, affected_partitions, batch_id, stream_id
                    )

        table.create_empty(schema)
        return self.each_batch(stream_df, table, process_batch)

    def _start(self, writer: DataStreamWriter, path: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", _get_checkpoint_path(path))
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class RunningJob:
    """A job's started streaming queries and a function that reads its current result."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, stop the rest."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()
