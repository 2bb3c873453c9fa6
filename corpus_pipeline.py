"""Corpus pipeline: language filtering, deduplication, decontamination, PII redaction, tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns. See each operator for how it handles edge cases.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.llm.decontamination import drop_contaminated
from curbcount.llm.jaccard.join import drop_near_duplicates
from curbcount.llm.language.identify import fit_language_model, filter_by_language_score
from curbcount.llm.pii.detector import fit_detector, redact
from curbcount.llm.pii.examples import generate_synthetic_examples
from curbcount.llm.queries import encode_with_roundtrip_check
from curbcount.llm.support.tables import is_held_out, read_table
from curbcount.session import build_session
from curbcount.sources.workspace import stage_result, staging_scope


def reject_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or aren't mostly in one known language."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard similarity >= 0.8), keeping the lowest ID."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    with staging_scope(spark):
        detector = fit_detector(generate_synthetic_examples(docs))
    redacted = docs.withColumn(
        "text", redact(F.col("text"), detector.spans(F.col("text")))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece IDs with a round-trip check. Null text yields null."""
    return encode_with_roundtrip_check(docs)


STAGES = [
    ("language_id", reject_unknown_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_result(spark, partial(apply_stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its intermediate files."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with the documents and the benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    spark = build_session()
    with staging_scope(spark):
        run(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
