r"""Format conversations as training text with a loss mask, using only Spark expressions.

A message is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role are merged
into one message, separated by ``<|im_sep|>``. Each ``<|`` in a text is escaped by inserting a
backslash between the two characters (an extra one if there are some already). This prevents special
token injection and lets ``parse_turns`` recover every turn exactly.
"""

import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.llm.support.arrays import let, or_empty, prefix_scan
from curbcount.operators.joins import broadcast_if_small, join_null_safe
from curbcount.sources.workspace import stage

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape every ``<|`` so that the text contains no special tokens."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _group_turns_into_messages(turns: Column) -> Column:
    """Merge consecutive turns with the same role into structs of ``role`` and ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        turn_texts = F.array(turn["text"])
        merged_message = last_message.withField(
            "texts", F.concat(last_message["texts"], turn_texts)
        )
        new_message = F.struct(turn["role"].alias("role"), turn_texts.alias("texts"))
        return F.when(
            last_message["role"] == turn["role"],
            F.concat(
                F.slice(messages, 1, F.size(messages) - 1), F.array(merged_message)
            ),
        ).otherwise(F.concat(messages, F.array(new_message)))

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _message_segments(message: Column, trained_role: str) -> Column:
    """Split a message into text segments, flagging those that contribute to the loss."""

    def make_segment(text: Column, is_trained: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("trained"))

    def make_turn_segments(text: Column, i: Column) -> Column:
        terminator = F.when(i + 1 < F.size(message["texts"]), SEPARATOR).otherwise(END)
        return F.array(
            make_segment(escape(text), message["role"] == trained_role),
            make_segment(terminator),
        )

    header = make_segment(
        F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))
    )
    return F.concat(
        F.array(header), F.flatten(F.transform(message["texts"], make_turn_segments))
    )


def _render_segments(pieces: Column) -> Column:
    def to_loss_span(segment: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.length(segment["text"])).alias("start"), end.alias("end")
        )
        return F.when(segment["trained"], span)

    end_offsets = prefix_scan(
        F.transform(pieces, lambda segment: F.length(segment["text"])), operator.add
    )
    return F.struct(
        F.array_join(pieces["text"], "").alias("text"),
        F.array_compact(F.zip_with(pieces, end_offsets, to_loss_span)).alias(
            "loss_spans"
        ),
    )


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part``, the formatted ``text``, and ``loss_spans``: the code point offsets
    (end exclusive) of each ``trained_role`` text. ``turn`` is a row's index in its conversation. A
    new output row and message start every ``turns_per_part`` turn numbers, which distributes very
    long conversations across tasks. Concatenating the parts in order gives the full text.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Rows with a null ``turn`` come last, in the null part. Ties on ``turn`` are broken by role and
    text, and duplicate rows are kept.
    """
    part = F.call_function("div", F.col("turn").cast("long"), F.lit(turns_per_part))
    turn = F.struct(
        "turn", or_empty("role").alias("role"), or_empty("text").alias("text")
    )
    parts = turns.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    segments = F.transform(
        _group_turns_into_messages(F.col("turns")),
        lambda message: _message_segments(message, trained_role),
    )
    return parts.select(
        "conv_id", "part", F.inline(F.array(let(F.flatten(segments), _render_segments)))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with a ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(START) + 1)))
        texts = F.split(F.substr(message, F.length(header) + 2), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.filter(
        F.split(formatted, re.escape(END)), lambda message: message != ""
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract the text of each loss span, unescape it and concatenate without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _compute_digests(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _concat_parts(parsed_parts: DataFrame) -> DataFrame:
    part = F.struct(F.col("part").isNull().alias("last"), "part", "lines", "loss")
    sorted_parts = F.sort_array(F.collect_list(part))
    return parsed_parts.groupBy("conv_id").agg(
        F.flatten(sorted_parts["lines"]).alias("lines"),
        F.array_join(sorted_parts["loss"], "").alias("loss"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    r"""Parse formatted parts and return each conversation's sizes and SHA-256 digests.

    ``turns_sha256`` hashes ``role\ntext\n`` for each turn, and ``loss_sha256`` hashes the text in
    the loss spans. Conversations that fit in part 0 are hashed without a shuffle. Only the others
    are shuffled: their parts are parsed in parallel, but must be in a single task to be hashed.
    """
    text = F.col("text")
    lines = F.transform(
        parse_turns(text),
        lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"]),
    )
    multipart_ids = stage(
        formatted.filter(~F.col("part").eqNullSafe(0)).select("conv_id").distinct()
    )
    multipart_ids = broadcast_if_small(multipart_ids, multipart_ids.count())

    def parse_parts(join_type: str) -> DataFrame:
        return join_null_safe(formatted, multipart_ids, ["conv_id"], join_type).select(
            "conv_id",
            "part",
            lines.alias("lines"),
            extract_loss_text(text, F.col("loss_spans")).alias("loss"),
            F.length(text).cast("long").alias("formatted_chars"),
        )

    return _compute_digests(parse_parts("anti")).unionByName(
        _compute_digests(_concat_parts(parse_parts("semi")))
    )
