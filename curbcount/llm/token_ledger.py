"""Incrementally maintained token totals by source, language and tokenizer version.

Every change is a signed entry: an insert adds a document's counts, a delete reverses them, and an
update does both. Each batch appends its entries atomically, and their sums are then added to the
totals. Unchanged texts are never re-tokenized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbcount.llm.support.arrays import or_empty
from curbcount.llm.token_counting import Tokenizer
from curbcount.operators.joins import broadcast_if_small, join_null_safe, union_all
from curbcount.sources.files import join_path
from curbcount.sources.versioned import VersionedTable
from curbcount.sources.workspace import stage, staging_scope

GROUP_COLUMNS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_docs", "n_bytes", "n_tokens")
_CONTENT_COLUMNS = ("doc_id", "text_hash", "source", "lang")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"
_ENTRIES_SCHEMA = f"batch long, doc_id long, text_hash long, {_TOTALS_SCHEMA}"


def _sum_metrics(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    sums = df.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )
    return sums.filter(F.col("n_docs") != 0)


def _negate_entries(entries: DataFrame) -> DataFrame:
    return entries.withColumns({name: -F.col(name) for name in METRIC_COLUMNS})


def _select_contents(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(or_empty("text")).alias("text_hash"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        or_empty("text").alias("text"),
    )


def _build_insert_entries(contents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return contents.select(
        *_CONTENT_COLUMNS,
        F.lit(tokenizer.version).alias("tokenizer"),
        F.lit(1).cast("long").alias("n_docs"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        tokenizer.count(F.col("text")).alias("n_tokens"),
    )


class TokenLedger:
    """A ledger of entries and totals stored under ``path``. Supports one writer at a time.

    Batch ids increase from 0, as in a streaming query. An id at or below the last committed one is
    skipped, so a job can safely be retried after a failure at any point.

    Documents have ``doc_id``, ``text``, ``source`` and ``lang``. Null text has no tokens, and null
    is a regular value in the other three columns. Duplicate rows are each counted, and all rows
    with the same id are replaced or deleted together. Empty groups are omitted from the totals.
    """

    def __init__(
        self, spark: SparkSession, path: str, tokenizers: Sequence[Tokenizer]
    ) -> None:
        self.spark = spark
        self.tokenizers = tokenizers
        self._entries = VersionedTable(
            spark, join_path(path, "entries"), F.col("batch"), False
        )
        self._totals = VersionedTable(
            spark, join_path(path, "totals"), F.lit("all"), False
        )
        self._entries.create_empty(StructType.fromDDL(_ENTRIES_SCHEMA))
        self._totals.create_empty(StructType.fromDDL(_TOTALS_SCHEMA))

    def last_batch(self) -> int:
        """Return the last committed batch id, or -1 if there is none."""
        return self._entries.last_batch()

    def entries(self) -> DataFrame:
        """Return all signed entries, with the ``batch`` that wrote them."""
        return self._entries.read()

    def totals(self) -> DataFrame:
        """Return document, byte and token counts per source, language and tokenizer version."""
        self._roll_up()
        return self._totals.read()

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Upsert the documents in ``upserts`` and delete the ids in ``deletes``.

        An id in both is upserted. Existing counts for these ids are reversed for every tokenizer
        version, including versions that are no longer in use.
        """
        if batch_id <= self.last_batch():
            return
        contents = _select_contents(upserts)
        changes = [contents] if deletes is None else [contents, deletes]
        changed_ids = union_all(
            df.select(F.col("doc_id").cast("long")) for df in changes
        ).distinct()
        existing_entries = join_null_safe(
            self.entries(), changed_ids, ["doc_id"], "semi"
        )
        reversals = _negate_entries(
            _sum_metrics(existing_entries, [*_CONTENT_COLUMNS, "tokenizer"])
        )
        self._commit(
            batch_id,
            [reversals, *(_build_insert_entries(contents, t) for t in self.tokenizers)],
        )

    def sync(self, batch_id: int, snapshot: DataFrame) -> None:
        """Commit the inserts, deletes and updates needed to match a full corpus snapshot.

        This also backfills any tokenizer version that is new to the ledger.
        """
        if batch_id <= self.last_batch():
            return
        contents = _select_contents(snapshot)
        key_columns = [*_CONTENT_COLUMNS, "tokenizer"]
        versions = [tokenizer.version for tokenizer in self.tokenizers]
        with staging_scope(self.spark):
            current = stage(
                _sum_metrics(
                    self.entries().filter(F.col("tokenizer").isin(versions)),
                    key_columns,
                )
            )
            target = stage(
                contents.groupBy(*_CONTENT_COLUMNS).agg(F.count("*").alias("n_docs"))
            )
            target = target.withColumn("tokenizer", F.explode(F.lit(versions)))
            missing = stage(
                join_null_safe(target, current, [*key_columns, "n_docs"], "anti")
            )
            entries = [
                _negate_entries(
                    join_null_safe(current, target, [*key_columns, "n_docs"], "anti")
                )
            ]
            for tokenizer in self.tokenizers:
                keys = missing.filter(F.col("tokenizer") == tokenizer.version).select(
                    *_CONTENT_COLUMNS
                )
                inserts = join_null_safe(
                    contents,
                    broadcast_if_small(keys, keys.count()),
                    _CONTENT_COLUMNS,
                    "semi",
                )
                entries.append(_build_insert_entries(inserts, tokenizer))
            self._commit(batch_id, entries)

    def _commit(self, batch_id: int, entries: Sequence[DataFrame]) -> None:
        batch_entries = union_all(entries).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        self._entries.replace_partitions(batch_entries, [str(batch_id)], batch_id)
        self._roll_up()

    def _roll_up(self) -> None:
        """Add pending batches to the totals, including any left by an interrupted run."""
        last_aggregated = self._totals.last_batch()
        last_committed = self.last_batch()
        if last_aggregated < last_committed:
            pending = [
                name
                for name in self._entries.partitions()
                if int(name) > last_aggregated
            ]
            combined = union_all([self._totals.read(), self._entries.read(pending)])
            self._totals.replace_partitions(
                _sum_metrics(combined, GROUP_COLUMNS), ["all"], last_committed
            )
