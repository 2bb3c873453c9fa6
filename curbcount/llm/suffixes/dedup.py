"""Exact substring deduplication (Lee et al., 2022) using a sample sort of the corpus's suffixes.

1. Sample suffix prefixes to choose splitters that range-partition the suffixes into even buckets.
2. Shuffle the suffixes to their buckets, packed into bundles (see ``bundles``).
3. Sort each bucket with multikey quicksort so that identical windows are adjacent.
4. Resolve skewed prefixes, which are split across several buckets. Each of those buckets emits its
   first occurrence of every such window, and these are then compared across buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcount.llm.suffixes.bundles import SPANS_SCHEMA, BundleLayout, as_binary
from curbcount.llm.suffixes.sorting import KEY_BYTES
from curbcount.llm.support.arrays import let, merge_spans, or_empty, replace_spans
from curbcount.llm.support.batches import (
    coalesce_batches,
    serialize_batch,
    deserialize_batches,
)
from curbcount.llm.support.tables import staged_execution_settings
from curbcount.operators.joins import broadcast_if_small
from curbcount.operators.versions import deduplicate_by_key
from curbcount.sources.workspace import stage, stage_result

# Caps the broadcast splitters at 32 MB for 100-byte windows. Past this limit, buckets get larger.
MAX_BUCKETS = 1 << 20

_SAMPLES_PER_BUCKET = 32
_BUNDLES_PER_BATCH = 1 << 17
_KEY_COLUMNS = ["id", "variant"]


@dataclass(frozen=True)
class _Splitters:
    """Sorted bucket boundary keys, and the prefixes that are split across buckets."""

    keys: np.ndarray
    cut_leads: np.ndarray

    @classmethod
    def from_sample(cls, keys: list[bytes], prefix_length: int) -> "_Splitters":
        """Build splitters from sampled keys, truncating a key to its prefix if that is unique."""
        sorted_keys = np.sort(np.array(keys, f"S{prefix_length + KEY_BYTES}"))
        prefixes = sorted_keys.astype(f"S{prefix_length}")
        split_prefixes = np.unique(prefixes[1:][prefixes[1:] == prefixes[:-1]])
        return cls(
            np.where(np.isin(prefixes, split_prefixes), sorted_keys, prefixes),
            split_prefixes,
        )

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's bucket and whether its prefix is split across buckets."""
        keys = keys.view(self.keys.dtype).ravel()
        prefixes = keys.astype(self.cut_leads.dtype)
        left, right = (
            np.searchsorted(self.cut_leads, prefixes, side)
            for side in ("left", "right")
        )
        return np.searchsorted(self.keys, keys, "right"), left < right


def _choose_splitters(
    texts: DataFrame, bundling: BundleLayout, bucket_size: int
) -> _Splitters:
    fraction = min(1.0, _SAMPLES_PER_BUCKET / bucket_size)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle_batches = (
            bundles for docs in batches for bundles in bundling.bundles(docs)
        )
        for bundles in coalesce_batches(bundle_batches, _BUNDLES_PER_BATCH):
            keys, draws = bundling.sort_keys(bundles)
            yield pa.record_batch(
                {"key": as_binary(keys[draws <= fraction * 2**64]).cast(pa.binary())}
            )

    sample = stage(texts.mapInArrow(sample_keys, "key binary"))
    step = max(round(fraction * bucket_size), sample.count() // MAX_BUCKETS + 1)
    numbered = sample.orderBy("key").withColumn(
        "place", F.monotonically_increasing_id() + 1
    )
    splitter_rows = numbered.filter(F.col("place") % step == 0).collect()
    return _Splitters.from_sample(
        [bytes(row.key) for row in splitter_rows], bundling.lead
    )


def _deduplicate_documents(texts: DataFrame) -> DataFrame:
    """Return one row per document, shuffling text only for duplicate ids."""
    duplicate_ids = stage(texts.groupBy("id").count().filter("count > 1").select("id"))
    if not (count := duplicate_ids.count()):
        return texts
    duplicate_ids = broadcast_if_small(duplicate_ids, count)
    deduplicated = deduplicate_by_key(
        texts.join(duplicate_ids, "id", "semi"), _KEY_COLUMNS
    )
    return texts.join(duplicate_ids, "id", "anti").unionByName(deduplicated)


def _find_repeated_spans(
    texts: DataFrame, bundling: BundleLayout, bucket_size: int
) -> DataFrame:
    texts = _deduplicate_documents(texts)
    sc = texts.sparkSession.sparkContext
    broadcast_splitters = sc.broadcast(
        vars(_choose_splitters(texts, bundling, bucket_size))
    )

    def partition_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitters = _Splitters(**broadcast_splitters.value)
        bundle_batches = (
            bundles for docs in batches for bundles in bundling.bundles(docs)
        )
        for bundles in coalesce_batches(bundle_batches, _BUNDLES_PER_BATCH):
            buckets, has_split_prefix = splitters.locate(bundling.sort_keys(bundles)[0])
            order = np.argsort(buckets, kind="stable")
            bundles = bundles.append_column(
                "straddles", pa.array(has_split_prefix)
            ).take(order)
            bucket_ids, starts = np.unique(buckets[order], return_index=True)
            payloads = [
                serialize_batch(bundles[a:b])
                for a, b in pairwise([*starts, len(bundles)])
            ]
            yield pa.record_batch({"bucket": bucket_ids, "parcel": payloads})

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            bundling.repeats(pa.concat_batches(deserialize_batches(bucket["parcel"])))
        )

    bucketed = texts.mapInArrow(partition_bundles, "bucket long, parcel binary")
    candidates = stage(
        bucketed.groupBy("bucket").applyInArrow(sort_bucket, SPANS_SCHEMA)
    )
    # Each byte window has at most one row per bucket here, regardless of its corpus frequency.
    row_num = F.row_number().over(
        Window.partitionBy("window").orderBy(*_KEY_COLUMNS, "start")
    )
    cross_bucket = (
        candidates.filter("window IS NOT NULL")
        .withColumn("age", row_num)
        .filter("age > 1")
        .drop("age")
    )
    spans = (
        candidates.filter("window IS NULL")
        .unionByName(cross_bucket)
        .groupBy(*_KEY_COLUMNS)
    )
    spans_by_doc = spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return spans_by_doc.select(
        *_KEY_COLUMNS, merge_spans(F.col("spans")).alias("removed")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract(start: Column, end: Column) -> Column:
        return F.substring(data, start + 1, end - start).cast("string")

    return replace_spans(spans, F.length(data), extract, lambda _: F.lit("")).cast(
        "binary"
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, bucket_size: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a window of ``min_length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Windows never cross documents, may overlap, and are matched against the original input.
    ``bucket_size`` is the target number of bundles for a task to sort at once. ``docs`` is scanned
    several times, so it should be materialized.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept``
    bytes. ``kept`` is binary because a span boundary can fall inside a multibyte character. Null
    text is treated as empty. Rows with the same id and text count as one document and get the same
    result; other rows sharing an id are ordered by text hash, and null ids sort last.
    """
    if min_length < KEY_BYTES:
        raise ValueError(f"repeats must be at least {KEY_BYTES} bytes long")
    spark, text = docs.sparkSession, or_empty("text")
    keyed_docs = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.hash(text, F.isnull("doc_id")).alias("variant"),
        text.alias("text"),
    )
    with staged_execution_settings(spark):
        find_spans = partial(
            _find_repeated_spans,
            keyed_docs.drop("doc_id"),
            BundleLayout(min_length),
            bucket_size,
        )
        spans = stage_result(spark, find_spans)
    removed_spans = F.coalesce("removed", F.array())
    return keyed_docs.join(spans, _KEY_COLUMNS, "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed_spans.alias("removed"),
        let(
            F.col("text").cast("binary"),
            lambda data: _remove_spans(data, removed_spans),
        ).alias("kept"),
    )
