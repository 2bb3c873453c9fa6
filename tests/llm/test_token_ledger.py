"""Tests that incrementally maintained token totals match a full recount of the final documents."""

import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from curbcount.llm.queries import open_ledger
from curbcount.llm.token_counting import SPLIT_PATTERN
from curbcount.llm.token_ledger import TokenLedger
from tests.llm.corpus import make_documents
from tests.support import assert_same_rows

INITIAL_ROWS = [
    (1, "one <|endoftext|> two", "en", "a"),
    (2, "Grüße 😀", "de", "a"),
    (3, None, None, "b"),
    *[(4, "a repeated row", "en", None)] * 2,
    (None, "", "en", "a"),
    (5, "a long text " * 50_000, "en", "b"),
]


def build_tiktoken_encoding(tokenizer):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )


def compute_expected_totals(rows, tokenizers):
    totals = defaultdict(lambda: np.zeros(3, int))
    for tokenizer in tokenizers:
        encoding = build_tiktoken_encoding(tokenizer)
        for _, text, lang, source in rows:
            counts = (
                1,
                len((text or "").encode()),
                len(encoding.encode_ordinary(text or "")),
            )
            totals[source, lang, tokenizer.version] += counts
    return [(*group_key, *sums.tolist()) for group_key, sums in totals.items()]


def test_upserts_and_deletes_apply_exactly_once_across_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    ledger = open_ledger(spark, str(tmp_path))
    ledger.apply(0, make_documents(spark, INITIAL_ROWS))
    assert_same_rows(
        ledger.totals(), compute_expected_totals(INITIAL_ROWS, ledger.tokenizers)
    )

    upserts = [(4, "now a single, longer row", "fr", "c"), (6, "new", "en", "a")]
    batch = make_documents(spark, upserts), make_documents(
        spark, [(2,), (2,), (4,), (77,), (None,)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TokenLedger, "_roll_up", lambda _: 1 / 0)
        ledger.apply(1, *batch)
    ledger = open_ledger(spark, str(tmp_path))
    ledger.apply(1, *batch)
    ledger.apply(0, make_documents(spark, INITIAL_ROWS))
    final_rows = [INITIAL_ROWS[0], INITIAL_ROWS[2], INITIAL_ROWS[-1], *upserts]
    assert_same_rows(
        ledger.totals(), compute_expected_totals(final_rows, ledger.tokenizers)
    )


def test_sync_counts_only_changed_documents_and_backfills_new_tokenizer(
    spark, tmp_path
):
    ledger = open_ledger(spark, str(tmp_path))
    old_tokenizer, _ = ledger.tokenizers
    TokenLedger(spark, str(tmp_path), [old_tokenizer]).sync(
        0, make_documents(spark, INITIAL_ROWS)
    )
    final_rows = [(1, "revised", "en", "a"), *INITIAL_ROWS[2:4], *INITIAL_ROWS[5:]]
    ledger.sync(5, make_documents(spark, final_rows))
    assert_same_rows(
        ledger.totals(), compute_expected_totals(final_rows, ledger.tokenizers)
    )
    entries_df = ledger.entries().filter(
        f"batch = 5 AND tokenizer = '{old_tokenizer.version}'"
    )
    expected_deltas = [(1, -1), (1, 1), (2, -1), (4, -2), (4, 1)]
    assert_same_rows(entries_df.select("doc_id", "n_docs"), expected_deltas)


def test_token_counts_from_distinct_words_match_full_text_encoding(spark, tmp_path):
    rng = random.Random(3)
    fragments = [*"  \n\n\t\r\x1f\x7f\x85\xa0\u2003\u3000'.!~7é語😀"]
    fragments += ["'s", "'ll", "s", "the", "ing"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    docs_df = make_documents(spark, list(enumerate(texts)))
    for tokenizer in open_ledger(spark, str(tmp_path)).tokenizers:
        expected = map(
            len, map(build_tiktoken_encoding(tokenizer).encode_ordinary, texts)
        )
        counts_df = docs_df.select("doc_id", tokenizer.count(F.col("text")))
        assert dict(counts_df.collect()) == dict(enumerate(expected))


def test_tokenizer_does_not_hang_on_long_runs_of_repeated_characters(spark, tmp_path):
    ledger = open_ledger(spark, str(tmp_path))
    ledger.apply(0, make_documents(spark, [(1, " " * 1_500_000 + "a" * 200_000)]))
    assert all(50_000 <= row.n_tokens <= 1_700_000 for row in ledger.totals().collect())
