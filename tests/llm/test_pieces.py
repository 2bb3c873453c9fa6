"""Tests for tokenization: parity with the SentencePiece library and lossless round trips."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from curbcount.llm.pieces.codec import (
    _materialize_chunks,
    _build_word_requests,
    decode,
    encode,
)
from curbcount.llm.pieces.vocabulary import load_vocabulary
from curbcount.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from curbcount.llm.support.tables import read_table
from tests.llm.corpus import make_documents, random_words
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def round_trip(docs_df, vocabulary, **encode_kwargs):
    encoded_df = encode(docs_df, vocabulary, ["text"], **encode_kwargs)
    rows = encoded_df.withColumn(
        "decoded", decode(F.col("piece_ids"), vocabulary)
    ).collect()
    assert len(rows) == docs_df.count() and all(row.decoded == row.text for row in rows)
    return rows


def test_edge_case_texts_in_many_chunks_match_sentencepiece_ids(
    spark, vocabulary, library
):
    rng = random.Random(0)
    pieces = vocabulary.table["piece"].to_pylist()
    texts = ["", "<s></s><unk><0x41>", "a\0b\r\n\tc", "😀 ﬁ 字字 é́", "again", "again"]
    texts += [f"{char * count}x" for char in " a=.-" for count in range(40)]
    texts += ["".join(rng.choices(pieces, k=12)) for _ in range(400)]
    texts += ["".join(rng.choices("aeinst ", k=40)) for _ in range(200)]
    docs_df = make_documents(spark, [(None, text) for text in texts])
    for row in round_trip(docs_df, vocabulary, chunk_bytes=3000):
        assert row.piece_ids == library.encode(row.text), row.text


def test_sample_corpus_matches_sentencepiece_ids(
    spark, sample_data, vocabulary, library
):
    rows = round_trip(read_table(spark, sample_data, "documents"), vocabulary)
    assert all(row.piece_ids == library.encode(row.text) for row in rows)


def test_nulls_space_markers_and_very_long_words_round_trip(spark, vocabulary):
    texts = [
        None,
        "▁a ▁",
        "a" * 300_000,
        " " * 50_000,
        "ой" * 30_000,
        "some words " * 100_000,
    ]
    rows = round_trip(make_documents(spark, enumerate(texts)), vocabulary)
    assert [row.piece_ids for row in rows if row.text is None] == [None]


def test_only_word_requests_and_responses_are_shuffled(spark, vocabulary):
    plan = get_physical_plan(
        encode(make_documents(spark, [(1, "some text")]), vocabulary)
    )
    assert plan.count("hashpartitioning") == 2


def test_task_fan_out_per_chunk_is_bounded(spark, vocabulary):
    high_cardinality_text = " ".join(random_words(random.Random(0), 5000))
    docs_df = make_documents(
        spark, enumerate([high_cardinality_text, *["again"] * 1299])
    )
    chunks = _materialize_chunks(
        docs_df.select(F.col("text").alias("_text")), chunk_bytes=1
    )
    requests_df = _build_word_requests(chunks, vocabulary.joinable).withColumn(
        "task", F.spark_partition_id()
    )
    tasks_per_band = Counter(
        band for band, _ in {(row.band, row.task) for row in requests_df.collect()}
    )
    assert 256 < max(tasks_per_band.values()) <= 512


def test_decode_tolerates_control_ids_and_invalid_bytes(spark, vocabulary, library):
    piece_ids = F.lit(
        [1, *library.encode("Hi"), 2, -5, 10**6, library.piece_to_id("<0xFF>")]
    )
    assert spark.range(1).select(decode(piece_ids, vocabulary)).first()[0] == "Hi�"
