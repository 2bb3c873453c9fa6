"""Queries that run each corpus operator with production settings on a directory of tables."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.llm.chat import format_conversations
from curbcount.llm.decontamination import find_contamination
from curbcount.llm.jaccard.join import find_similarity_clusters
from curbcount.llm.jaccard.profiles import Similarity
from curbcount.llm.language.identify import fit_language_model, identify_languages
from curbcount.llm.pieces.codec import decode, encode
from curbcount.llm.pieces.vocabulary import load_vocabulary
from curbcount.llm.pii.detector import detect_pii, fit_detector, format_spans
from curbcount.llm.pii.examples import generate_synthetic_examples
from curbcount.llm.quality import evaluate_documents
from curbcount.llm.suffixes.dedup import remove_duplicate_substrings
from curbcount.llm.support.tables import is_held_out, read_table
from curbcount.llm.token_counting import Tokenizer
from curbcount.llm.token_ledger import TokenLedger
from curbcount.llm.toxicity.labelling import label_tokens
from curbcount.llm.toxicity.tagging import fit_tagger, score_toxicity
from curbcount.sources.workspace import new_staging_path, staging_scope

PIECE_MODEL = "piece_bpe_32k.model"
RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
TOXIC_SCORE = 0.7


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "pass the folder of the tokenizers' files, or set TOKENIZER_DIR"
        )
    return str(Path(tokenizer_dir, filename))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    docs = read_table(spark, data_dir, "documents")
    with staging_scope(spark):
        detector = fit_detector(generate_synthetic_examples(docs))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detect_pii(docs, detector).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes.

    Return each document's removal counts and a digest of its remaining text.
    """
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as chat-templated training text, with the spans included in the loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def open_ledger(
    spark: SparkSession, output: str | None = None, tokenizer_dir: str | None = None
) -> TokenLedger:
    """Open the token ledger for the standard tokenizers at ``output``, or a new temporary path."""
    tokenizers = [
        Tokenizer.load(resolve_tokenizer_path(name, tokenizer_dir))
        for name in RANK_FILES
    ]
    return TokenLedger(spark, output or new_staging_path(spark), tokenizers)


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens by source, language and tokenizer. Reruns on ``output`` are incremental."""
    ledger = open_ledger(spark, output, tokenizer_dir)
    ledger.sync(ledger.last_batch() + 1, read_table(spark, data_dir, "documents"))
    return ledger.totals()


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with overlaps as ``item:start:end`` in words."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    formatted = F.transform(
        "overlaps", lambda o: F.concat_ws(":", o["item_id"], o["start"], o["end"])
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        F.array_join(formatted, ",").alias("overlaps"),
    )


def encode_with_roundtrip_check(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's ``piece_ids``, their count, and whether they decode to the input text."""
    vocabulary = load_vocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    decoded_hash = F.xxhash64(decode(F.col("piece_ids"), vocabulary))
    return encode(texts, vocabulary, ["doc_id", "text_hash"]).select(
        "doc_id",
        "piece_ids",
        F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
        (decoded_hash == F.col("text_hash")).alias("round_trip"),
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return encode_with_roundtrip_check(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard threshold 0.85 on word 4-grams."""
    docs = read_table(spark, data_dir, "documents")
    return find_similarity_clusters(docs, Similarity(4, 0.85), count_links=True)


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a tagger trained without the held-out third's labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    with staging_scope(spark):
        tagger = fit_tagger(label_tokens(docs, labels.filter(~is_held_out())))
    return score_toxicity(docs, tagger).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "toxic_tokens",
        "spans",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, host status and ``kept`` flag."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    status_cols = (
        "base_failed",
        "kept",
        "failures",
        "host",
        "host_failure_rate",
        "host_blocked",
    )
    evaluated = evaluate_documents(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *metric_cols, *status_cols)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this module's ``(spark, data_dir)`` query functions, keyed by name."""
    cleaning = personal_data, repeated_passages, similar_documents, benchmark_overlaps
    scoring = document_languages, document_quality, toxic_spans
    formatting = chat_examples, document_pieces, token_totals
    return {query.__name__: query for query in (*cleaning, *scoring, *formatting)}
