"""Rule-based quality filtering of documents and their source hosts.

If most of a host's pages fail the rules, all of its pages are dropped. The failure rate is first
shrunk towards a beta prior fitted to all hosts, so one or two bad pages don't block a host.
All checks are Spark expressions, and document text is never shuffled.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.logic import all_failures
from curbcount.llm.support.arrays import (
    WORD_PATTERN,
    find_all,
    hash_elements,
    let,
    or_empty,
    map_sliding_windows,
)
from curbcount.operators.joins import broadcast_if_small
from curbcount.sources.workspace import stage

REPEAT_WINDOW = 8
BASE_RULES = ("too_short", "repeated_words")

# Minimum and maximum weight of the prior, in documents. The minimum is that of a uniform prior.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)
_MAX_HOST_NAME_LENGTH = 253


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document metrics and for a host's smoothed failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_dup_line_percent: int = 30
    max_symbols_per_100_words: int = 10
    mean_word_length: tuple[int, int] = (3, 12)
    max_host_failure_rate: float = 0.5

    def checks(self) -> dict[str, Column]:
        """Map each rule name to its pass condition over the metric columns."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words >= self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            <= self.max_repeat_percent * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            <= self.max_dup_line_percent * n_lines,
            "symbols": 100 * F.col("n_symbols")
            <= self.max_symbols_per_100_words * n_words,
            "word_length": F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _find_repeated_ngram_starts(ordered: Column) -> Column:
    def has_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["text"].isin(
            F.get(ordered, i - 1)["text"], F.get(ordered, i + 1)["text"]
        )

    return F.sort_array(F.filter(ordered, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A cheap hash check skips exact matching for most texts."""
    ngrams = F.transform(
        map_sliding_windows(words, REPEAT_WINDOW, partial(F.concat_ws, " ")),
        lambda text, start: F.struct(text.alias("text"), start.alias("start")),
    )
    exact_count = let(
        let(F.sort_array(ngrams), _find_repeated_ngram_starts), _count_covered_words
    )
    may_repeat = (
        let(
            map_sliding_windows(hash_elements(words), REPEAT_WINDOW, F.xxhash64),
            _count_duplicates,
        )
        > 0
    )
    return F.when(may_repeat, exact_count).otherwise(0)


def text_measures(text: Column) -> Column:
    """Return a struct of the metrics used by the rules. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text.
    """
    text = or_empty(text)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = find_all(text, WORD_PATTERN)
    return let(
        words,
        lambda bound_words: let(non_blank_lines, partial(build_metrics, bound_words)),
    )


def extract_host_name(origin: Column) -> Column:
    """Return a URL's host, or the value itself if not a URL, lowercased and without ``www.``."""
    origin = F.trim(origin.cast("string"))
    host = F.lower(F.coalesce(F.try_parse_url(origin, F.lit("HOST")), origin))
    host = F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))
    return F.when(F.length(host) <= _MAX_HOST_NAME_LENGTH, host).otherwise(
        F.sha2(host, 256)
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to ``n_failed`` out of ``n_docs`` by the method of moments.

    Return its mean and weight. The weight is derived from the overdispersion of the hosts' rates.
    """
    docs = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, total_docs, total_failed, squared_sizes, squared_failures = host_stats.agg(
        F.count("*"),
        F.sum(docs),
        F.sum(failed),
        F.sum(docs * docs),
        F.sum(failed * failed / docs),
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if not n_hosts:
        return 0.0, min_weight
    mean = total_failed / total_docs
    denominator = total_docs - squared_sizes / total_docs - (n_hosts - 1)
    if denominator < 1e-9 or mean in (0, 1):
        return mean, min_weight
    chi_square = (squared_failures - total_failed * mean) / (mean * (1 - mean))
    correlation = max((chi_square - (n_hosts - 1)) / denominator, 1 / (max_weight + 1))
    return mean, max(1 / correlation - 1, min_weight)


def evaluate_hosts(
    checked_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's document count, failures by rule, smoothed rate and blocked flag."""
    by_rule = [
        F.count_if(F.array_contains("failures", n)).alias(f"n_{n}")
        for n in rules.checks()
    ]
    host_stats = stage(
        checked_docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failures") > 0).alias("n_failed"),
            *by_rule,
        )
    )
    mean, weight = fit_beta_prior(host_stats)
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def evaluate_documents(
    docs: DataFrame, origin_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, rule ``failures``, host status and ``kept`` flag.

    ``origin_col`` names a column of URLs or host names. A document is kept if it passes every rule
    and its host isn't blocked; ``base_failed`` flags it as too short or repeating too many words.
    Null or empty text is too short. A document without an origin is evaluated on the rules alone.
    Duplicate rows are counted separately, and a rate exactly at the threshold passes.
    """
    metrics = stage(
        docs.select(
            "doc_id",
            extract_host_name(F.col(origin_col)).alias("host"),
            text_measures(F.col("text")).alias("measures"),
        )
    )
    checked_docs = metrics.select("doc_id", "host", "measures.*").withColumn(
        "failures", all_failures(rules.checks())
    )
    hosts = evaluate_hosts(checked_docs, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    is_blocked = F.col("host_blocked").eqNullSafe(True)
    return checked_docs.join(
        broadcast_if_small(hosts, hosts.count()), "host", "left"
    ).withColumns(
        {
            "base_failed": F.arrays_overlap("failures", F.lit(list(BASE_RULES))),
            "host_blocked": is_blocked,
            "kept": (F.size("failures") == 0) & ~is_blocked,
        }
    )
