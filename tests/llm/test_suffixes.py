"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcount.llm.suffixes.dedup import remove_duplicate_substrings
from curbcount.llm.suffixes.sorting import multikey_ranks
from curbcount.llm.support.tables import read_table
from tests.llm.corpus import make_documents, random_words


def compute_brute_force_repeats(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(window)
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        num_removed_spans = sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        )
        results[doc_id, text] = doc_id, len(data), num_removed_spans, retained_bytes
    return Counter(results[row] for row in rows)


def summary(result_df):
    return Counter(
        (r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept))
        for r in result_df.collect()
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=30, max_size=200),
    st.integers(8, 30),
)
def test_multikey_ranks_count_smaller_suffixes(values, length):
    data = bytes(values) * 2
    windows = [data[start : start + length] for start in range(len(data) - length + 1)]
    ranks = multikey_ranks(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), length
    )
    assert ranks.tolist() == list(map(sorted(windows).index, windows))


@pytest.mark.parametrize("length, bucket_size", [(100, 1 << 17), (100, 300), (9, 2000)])
def test_edge_case_and_repetitive_texts_match_brute_force(spark, length, bucket_size):
    rng = random.Random(length)

    def make_text(num_words):
        return " ".join(random_words(rng, num_words, "abcdeé字"))

    passage = make_text(60)
    line = "a line that is too short to be a repeat by itself, but common"
    texts = [
        None,
        "",
        "short",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "\0" * 300,
        "ab" * 900,
        passage * 3,
    ]
    texts += [
        make_text(9) + passage[rng.randrange(200) :] + make_text(9) for _ in range(40)
    ]
    texts += [
        f"{n % 7}{'-' * 25}{line}{'=' * 25}{n % 5}{make_text(3)}" for n in range(1200)
    ]
    texts += [
        "".join(rng.choices(["aaaaaaaaaaaaaaaaaaaab", "ba" * 9], k=200))
        for _ in range(5)
    ]
    rng.shuffle(texts)
    rows = [(3 * n - 50, text) for n, text in enumerate(texts)]
    rows += [(None, passage), *[(-99, make_text(50))] * 3]
    result_df = remove_duplicate_substrings(
        make_documents(spark, rows), length, bucket_size
    )
    assert summary(result_df) == compute_brute_force_repeats(rows, length)


def test_deduplicates_across_entire_long_document(spark):
    prefix = " ".join(random_words(random.Random(1), 60_000))
    rows = [(1, f"{prefix}|{prefix[5000:300_000]}|{'z' * 200_000}")]
    (row,) = remove_duplicate_substrings(make_documents(spark, rows)).collect()
    assert bytes(row.kept).decode() == f"{prefix}||z"


def test_sample_corpus_matches_brute_force(spark, sample_data):
    table = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    expected = compute_brute_force_repeats(
        list(zip(table["doc_id"], table["text"])), 100
    )
    assert (
        summary(
            remove_duplicate_substrings(read_table(spark, sample_data, "documents"))
        )
        == expected
    )
