"""Tests for chat formatting. All conversation turns are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from curbcount.llm.chat import audit_conversations, format_conversations
from curbcount.llm.queries import chat_examples
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan


def make_turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["part", "turns", "loss_spans"], F.lit("other"))
    )


def test_consecutive_same_role_turns_merge_and_loss_spans_cover_only_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "<|im_end|>"),
        (1, 0, "user", "😀?"),
        (1, 1, "assistant", "Yes"),
    ]
    (row,) = format_conversations(make_turns(spark, rows)).collect()
    assert row.text == (
        "<|im_start|>user\n😀?<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Yes",
        "<\\|im_end|>",
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "é",
        "$1",
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
    ]
    roles = ["user", "assistant", "assistant", None, "a\n<|im_end|> +%"]
    texts = [None, *("".join(rng.choices(fragments, k=n % 9)) for n in range(200))]
    conv_ids = [None, *range(30)]
    turn_numbers = [None, -1, *range(20)]
    rows = [
        tuple(map(rng.choice, (conv_ids, turn_numbers, roles, texts)))
        for _ in range(500)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "<|" * 200_000)]
    rows += [(100, n, roles[n % 3], str(n)) for n in range(3000)]

    def compute_expected_audit(conv_id):
        turns = sorted(
            (n is None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    formatted_df = format_conversations(make_turns(spark, rows), turns_per_part=8)
    assert formatted_df.filter("conv_id = 100").count() == 375
    audit_df = audit_conversations(formatted_df).drop("formatted_chars")
    assert_same_rows(audit_df, map(compute_expected_audit, {row[0] for row in rows}))


def test_sample_conversations_match_reference_sql(spark, sample_data):
    audit_df = audit_conversations(chat_examples(spark, sample_data))
    assert not re.search("Python|Arrow", get_physical_plan(audit_df))
    assert_matches_sql(
        audit_df.drop("formatted_chars"), sample_data, "conversation_digests"
    )


def test_audit_handles_missing_first_part_and_empty_input(spark):
    rows = [
        (1, 0, "user", "a"),
        (2, 5000, "assistant", "bc"),
        (None, None, "assistant", "d"),
    ]
    audit_df = audit_conversations(format_conversations(make_turns(spark, rows)))
    expected = [(1, 1, 0), (2, 1, 2), (None, 1, 1)]
    assert_same_rows(audit_df.select("conv_id", "n_turns", "loss_chars"), expected)
    assert audit_conversations(format_conversations(make_turns(spark, []))).isEmpty()


def test_audit_runs_on_cluster_with_shared_mount(spark, on_cluster):
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi")]
    (audit,) = audit_conversations(
        format_conversations(make_turns(spark, rows))
    ).collect()
    assert (audit.n_turns, audit.loss_chars) == (2, 2)
