"""Tests for the end-to-end pipeline on synthetic edge cases and for all queries on empty tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from curbcount.llm import queries
from tests.llm.corpus import make_documents, random_words


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    alphabets = {"aa": "abcdef", "uu": "uvwxyz"}

    def make_text(lang, num_words=80):
        return " ".join(random_words(rng, num_words, alphabets[lang]))

    clean_rows = [
        (doc_id, make_text(lang), lang) for doc_id, lang in enumerate(["aa", "uu"] * 15)
    ]
    clean_rows += [(None, make_text("aa"), None), (40, make_text("uu", 10_000), "uu")]
    benchmark_item = make_text("aa", 30)
    pii_prefix = make_text("uu")
    rejected_rows = [
        (50, None),
        (51, ""),
        (52, "1 + 2"),
        (53, f"{clean_rows[0][1]} abc"),
        clean_rows[1],
    ]
    rejected_rows.append((54, f"{make_text('aa')} {benchmark_item}"))
    rows = [*clean_rows, *rejected_rows, (60, f"{pii_prefix} uv@example.org")]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )

    tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = {row[0]: row[1] for row in clean_rows} | {60: f"{pii_prefix} [EMAIL]"}
    assert {row.doc_id: tokenizer.decode(row.piece_ids) for row in result} == expected
    assert [row.round_trip for row in result] == [True] * len(expected)


@pytest.mark.parametrize(
    "query", [*queries.all_queries().values(), corpus_pipeline.run]
)
def test_query_returns_no_rows_for_empty_tables(spark, sample_data, tmp_path, query):
    for table in ("documents", "benchmark", "labels", "conversations"):
        schema = pq.read_schema(f"{sample_data}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
