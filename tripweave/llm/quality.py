"""Quality filtering with a decision list learned from labelled documents, using only Spark SQL functions.

Text statistics are computed with per-row array expressions, so texts and words are never shuffled.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripweave.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    expand_struct,
    split_words,
)
from tripweave.llm.corpus import read_corpus
from tripweave.llm.decision_lists import DecisionList, learn_decision_list
from tripweave.operators.lookup import Lookup
from tripweave.workspace import spilled

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Features available to the learned rules, as (numerator, denominator) count columns.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add count and `FEATURES` columns for `text`, plus a `base_failed` flag for rows that fail the fixed rules.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line, `n_repeat_words` counts words
    covered by repeated 8-grams, and `n_stutters` counts words equal to the previous word. A text fails the fixed
    rules if it has fewer than 20 words or more than 30% of its words are in repeated 8-grams.

    Rows are processed independently regardless of length, so duplicate rows are preserved and empty input gives
    empty output. All counts and ratios are 0 for null or empty text. Other columns pass through, unless an
    output column of the same name overwrites them.
    """
    counts_df = expand_struct(documents, let(text_or_empty(), _counts))
    ratios = {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in FEATURES.items()
    }
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return counts_df.withColumns(
        {**ratios, "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive}
    )


def learn_quality_rules(
    labelled_df: DataFrame, min_precision: float = 0.8
) -> DecisionList:
    """Learn rejection rules from `with_text_statistics` rows labelled with a `quality` of 0 (bad) or 1 (good).

    Other rows, and rows that fail the fixed rules, are ignored. No rules are learned without training examples.
    """
    eligible_df = labelled_df.where(col("quality").isin(0, 1) & ~col("base_failed"))
    training_df = spilled(
        eligible_df.select(*FEATURES, (col("quality") == 0).alias("is_bad"))
    )
    return learn_decision_list(training_df, list(FEATURES), "is_bad", min_precision)


def with_quality_verdict(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `rejected_by` (the first matching rule) and `kept` (no rule matched) to `with_text_statistics` rows."""
    rejected_by = when(col("base_failed"), "base_failed").otherwise(rules.first_match())
    return stats_df.withColumns(
        {"rejected_by": rejected_by, "kept": rejected_by.isNull()}
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents, unmodified, that pass both the fixed rules and the rules learned from `labels`.

    Labels are deduplicated, and a document with conflicting labels is a training example for both classes.
    Documents with a null `doc_id` are excluded from training but are still checked against the rules.
    """
    rules = learn_quality_rules(
        with_text_statistics(_join_labels(documents.select("doc_id", "text"), labels))
    )
    stats_df = with_text_statistics(
        documents.select("text", struct("*").alias("document"))
    )
    return with_quality_verdict(stats_df, rules).where("kept").select("document.*")


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return Lookup(
        labels.select("doc_id", "quality").dropna().distinct(), ["doc_id"]
    ).join(df)


def _counts(text: Column) -> Column:
    def build_counts(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(parts.unusual, lit(r"[#*$%&|<>]")),
            "n_capitals": regexp_count(parts.unusual, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(parts.unusual, lit(r"\P{L}")),
            "n_distinct_words": size(array_distinct(words)),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_ngram_hash(words), _count_repeated_ngram_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Strip ASCII lowercase letters and whitespace first so the character class counts scan less text.
    stripped = regexp_replace(
        text, f"[{string.ascii_lowercase}{string.whitespace}]+", ""
    )
    return let(
        struct(
            split_words(text).alias("words"),
            lines.alias("lines"),
            stripped.alias("unusual"),
        ),
        build_counts,
    )


def _has_duplicate_ngram_hash(words: Column) -> Column:
    """Check whether any two n-grams share a hash. Word hashes are combined pairwise into 2-, 4- and 8-gram hashes."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            count = size(values) - step
            return zip_with(
                F.slice(values, 1, count),
                F.slice(values, step + 1, count),
                lambda a, b: xxhash64(a, b),
            )

        return let(hashes, hash_pairs)

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        hashes, width = (
            extend_hashes(hashes, min(width, REPEAT_WINDOW - width)),
            2 * width,
        )
    return when(
        size(words) > REPEAT_WINDOW,
        size(array_distinct(hashes)) <= size(words) - REPEAT_WINDOW,
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The n-grams are sorted so that duplicates are adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.window == get(ngrams, i - 1).window) | (
                ngram.window == get(ngrams, i + 1).window
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def build_ngram(start: Column) -> Column:
        return struct(
            F.slice(words, start, REPEAT_WINDOW).alias("window"), start.alias("start")
        )

    all_ngrams = transform(
        sequence(lit(1), size(words) - REPEAT_WINDOW + 1), build_ngram
    )
    return let(let(sort_array(all_ngrams), find_duplicate_starts), count_covered_words)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, whether it is kept, and the fixed or learned rule that rejected it, if any."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    stats_df = spilled(with_text_statistics(documents).drop("text"))
    rules = learn_quality_rules(
        _join_labels(stats_df, read_corpus(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return with_quality_verdict(stats_df, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )
