"""Encode a corpus into piece ids using the lattice, and decode ids back into text.

Segmentation is expensive and words repeat, so it runs on distinct words. Shuffling each occurrence
by word and back would move the corpus several times. Instead, texts are staged once in bucketed
chunks. Each chunk requests its distinct words, and only the responses are shuffled back to it.
"""

import base64
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from curbcount.llm.pieces.lattice import segment_words
from curbcount.llm.pieces.vocabulary import Vocabulary
from curbcount.llm.support.arrays import let
from curbcount.llm.support.batches import (
    slice_by_size,
    coalesce_batches,
    serialize_batch,
    release_memory,
    iter_releasing_memory,
    deserialize_batches,
    expand_run_lengths,
    utf8_bytes,
)
from curbcount.llm.support.tables import staged_execution_settings
from curbcount.sources.workspace import stage_bucketed

MAX_WORD_BYTES = 128

_PARCEL_BYTES, _PACKING_LEVEL = 1 << 21, 6
_PARCELS_PER_TASK, _LEAST_TASKS = 2, 8
_WORDS_PER_BATCH = 100_000
# A word is segmented once per band of chunks, and a bitmask records which chunks requested it.
_BAND_BITS = 6
_CHUNKS_PER_BAND = 1 << _BAND_BITS
# Each task holding a band's words sends a parcel (a serialised Arrow batch) to each of its chunks.
# Sharding the words bounds the number of such tasks, so the parcel count grows linearly with the
# corpus rather than quadratically.
_SHARDS_PER_BAND = 512


def split_words(texts: pa.Array, joinable: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no piece can span. Return the words and each text's word offset."""
    data, offsets = utf8_bytes(texts)
    is_char_start = np.append((data & 0xC0) != 0x80, True)
    is_boundary = is_char_start.copy()
    is_boundary[1:-1] &= ~joinable.ravel().take(
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx, split_idx = expand_run_lengths(
        (np.diff(boundaries) - 1) // MAX_WORD_BYTES
    )
    if len(word_idx):
        char_starts = np.flatnonzero(is_char_start)
        forced_splits = np.searchsorted(
            char_starts, boundaries[word_idx] + (split_idx + 1) * MAX_WORD_BYTES
        )
        boundaries = np.union1d(boundaries, char_starts[forced_splits])
    buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, offsets)


def _materialize_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Stage rows as serialised batches. Adjacent partitions produce adjacent chunk ids."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        total_bytes = 0
        for batch in iter_releasing_memory(batches):
            sizes = pc.binary_length(batch["_text"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(sizes, min(_PARCEL_BYTES, chunk_bytes)):
                chunk_id = (total_bytes // chunk_bytes << 32) + partition_id
                payload = serialize_batch(batch[row_slice], _PACKING_LEVEL)
                yield pa.record_batch({"chunk": [chunk_id], "parcel": [payload]})
                total_bytes += batch[row_slice].nbytes

    with staged_execution_settings(texts.sparkSession):
        return stage_bucketed(
            texts.mapInArrow(serialize_partition, "chunk long, parcel binary"), "chunk"
        )


def _build_word_requests(chunks: DataFrame, joinable: np.ndarray) -> DataFrame:
    """Return each distinct ``word`` per ``band``, with ``askers`` as a bitmask of its chunks."""

    def get_distinct_words(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        batches = iter_releasing_memory(deserialize_batches(chunk["parcel"]))
        words = (split_words(batch["_text"], joinable)[0] for batch in batches)
        distinct = pc.unique(pa.chunked_array(map(pc.unique, words)))
        release_memory()
        return pa.table({"word": distinct, "chunk": pa.repeat(key[0], len(distinct))})

    requests = chunks.groupBy("chunk").applyInArrow(
        get_distinct_words, "word string, chunk long"
    )
    chunk_bit = F.expr(f"shiftleft(1L, int(chunk % {_CHUNKS_PER_BAND}))")
    # A word explodes into dozens of edges, so partitions sized by input bytes would spill.
    num_partitions = max(chunks.count() // _PARCELS_PER_TASK, _LEAST_TASKS)
    shard = F.pmod(F.xxhash64("word"), F.lit(_SHARDS_PER_BAND))
    banded = requests.withColumns(
        {"band": F.shiftright("chunk", _BAND_BITS), "share": shard}
    )
    words = banded.repartition(num_partitions, "band", "share").groupBy(
        "word", "band", "share"
    )
    return words.agg(F.bit_or(chunk_bit).alias("askers"))


def _route_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_releasing_memory(coalesce_batches(batches, _WORDS_PER_BATCH)):
        bits = np.unpackbits(
            batch["askers"].to_numpy().view(np.uint8), bitorder="little"
        )
        rows, bit_positions = np.nonzero(bits.reshape(-1, _CHUNKS_PER_BAND))
        chunk_ids = batch["band"].to_numpy()[rows] * _CHUNKS_PER_BAND + bit_positions
        order = np.argsort(chunk_ids, kind="stable")
        unique_chunk_ids, starts = np.unique(chunk_ids[order], return_index=True)
        responses = batch.select(["word", "ids"])
        rows_by_chunk = np.split(rows[order], starts[1:])
        payloads = [
            serialize_batch(responses.take(idx), _PACKING_LEVEL)
            for idx in rows_by_chunk
        ]
        yield pa.record_batch({"chunk": unique_chunk_ids, "parcel": payloads})


def _lookup_word_indices(words: pa.Array, lookup_words: pa.ChunkedArray) -> pa.Array:
    """Return each word's index in ``lookup_words``, which must be distinct.

    The hash table is built only from ``words``, the smaller side.
    """
    encoded = words.dictionary_encode()
    return pc.sort_indices(pc.index_in(lookup_words, encoded.dictionary)).take(
        encoded.indices
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = 40 << 20,
) -> DataFrame:
    """Return each row's ``keep`` columns and ``piece_ids`` (empty for empty text, null for null).

    The ids match the SentencePiece library, with two exceptions. A literal ``▁`` is encoded
    as bytes instead of as a space, so that every text round-trips exactly. A run longer than
    ``MAX_WORD_BYTES`` in which pieces could span every position is encoded in parts.
    A task holds ``chunk_bytes`` of text, or one longer document, at a time.
    """
    joinable = vocabulary.joinable
    text = F.col("text")
    prefixed_text = F.when(text != "", F.concat(F.lit(" "), text)).otherwise(text)
    chunks = _materialize_chunks(
        docs.select(*keep, prefixed_text.alias("_text")), chunk_bytes
    )
    segmented = segment_words(_build_word_requests(chunks, joinable), vocabulary)
    responses = segmented.mapInArrow(_route_responses, "chunk long, parcel binary")

    def encode_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        schema = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
        lookup_batches = (
            response.cast(schema)
            for response in deserialize_batches(chunk_responses["parcel"])
        )
        lookup = pa.Table.from_batches(lookup_batches, schema)
        encoded = []
        ids = lookup["ids"].combine_chunks()
        for batch in iter_releasing_memory(deserialize_batches(chunk["parcel"])):
            words, word_offsets = split_words(batch["_text"], joinable)
            ids_per_word = ids.take(_lookup_word_indices(words, lookup["word"]))
            is_null = batch["_text"].is_null()
            piece_ids = pa.ListArray.from_arrays(
                ids_per_word.offsets.take(word_offsets),
                ids_per_word.values,
                mask=is_null,
            )
            encoded.append(
                batch.drop_columns("_text").append_column("piece_ids", piece_ids)
            )
        return pa.Table.from_batches(encoded)

    fields = [
        *docs.select(*keep).schema,
        StructField("piece_ids", ArrayType(IntegerType())),
    ]
    cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
    return cogrouped.applyInArrow(encode_chunk, StructType(fields))


def decode(piece_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text with a Spark expression that embeds the vocabulary as a literal.

    Control ids, nulls and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    surfaces_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in vocabulary.surfaces]
    )
    surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast("array<string>")
    joined = F.array_join(
        F.transform(piece_ids, lambda piece_id: F.get(surfaces, piece_id)), ""
    )
    return let(
        F.make_valid_utf8(joined),
        lambda text: F.substr(text, text.startswith(" ").cast("int") + 1),
    )
