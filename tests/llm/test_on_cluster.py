"""Tests for corpus queries on a simulated cluster with a shared mount. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from curbcount.llm.queries import all_queries
from tests.llm.corpus import random_words

QUERIES = {**all_queries(), "pipeline": corpus_pipeline.run}
EXPECTED_ROW_COUNTS = {
    "pipeline": 28,
    "personal_data": 30,
    "repeated_passages": 30,
    "token_totals": 4,
    "benchmark_overlaps": 30,
    "document_pieces": 30,
    "similar_documents": 30,
    "toxic_spans": 30,
    "document_quality": 30,
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    """Write 30 documents in two languages, including one duplicate and one benchmark item."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    doc_ids = range(30)
    langs = ["abcdef", "uvwxyz"] * 15
    texts = [" ".join(random_words(rng, 80, alphabet)) for alphabet in langs]
    texts[2] = texts[0]
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "lang": langs,
            "source": ["web"] * 30,
        },
        "labels": {"doc_id": doc_ids, "toxic": [0, 1] * 15},
        "benchmark": {"item_id": [1], "text": [texts[1]]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_query_runs_on_cluster_with_shared_mount(spark, on_cluster, corpus, name):
    assert len(QUERIES[name](spark, corpus).collect()) == EXPECTED_ROW_COUNTS[name]
