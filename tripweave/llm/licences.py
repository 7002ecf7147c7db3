"""Rule-based licence detection using only Spark SQL functions, with no shuffle.

Each text is split into sentences, which are normalised and mapped to the IDs of the licence sentences they
contain. Ordered rules are then matched against the ID sequence (German, Manabe and Inoue, "A
sentence-matching method for automatic license identification of source code files", 2010). Merely mentioning a
licence matches no sentence, and clauses that are out of order match no rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    get,
    left,
    lit,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from tripweave.llm.columns import ascii_lower, let, text_or_empty, expand_struct
from tripweave.llm.corpus import read_corpus
from tripweave.llm.licence_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

UNKNOWN = "unknown"

_KEYWORD = f"(?i)(?=[{''.join(sorted({keyword[0] for keyword in KEYWORDS}))}])(?:{'|'.join(KEYWORDS)})"
# Terminal punctuation (except after an abbreviation) or a line without words. Notices wrap, so a single line break
# is not a sentence boundary.
_SENTENCE_END = r"(?i)[.!?](?<!\b(?:v|inc|ltd|co|corp)\.)\s+|\n[ \t\r#*/;-]*\n"
# Copyright lines often say "all rights reserved" before a licence grant. In that position it is not a restriction.
_NOTICE = f"(?:<copyright>(?:<{UNKNOWN}>)?(?:<rights_reserved>)?)?"


def with_licences(
    documents: DataFrame, rules: Sequence[LicenceRule] = RULES
) -> DataFrame:
    """Add columns describing the licences detected in `text`.

    `licence_sentences` lists the matched sentence IDs and `licences` the distinct licences they identify, both in
    order of appearance. `licence` is the most restrictive one (the last by name on a tie) and `licence_category`
    is its category. Both are null if no licence is detected, including for null or empty text.

    Rows are processed independently regardless of text length, so duplicates are preserved and empty input gives
    empty output. The four result columns overwrite existing columns of the same name; all others pass through.
    """
    text = text_or_empty()
    sequence = when(text.rlike(_KEYWORD), _identifier_sequence(text)).otherwise("")
    return expand_struct(
        documents,
        let(sequence, lambda identifiers: _match_licence_rules(identifiers, rules)),
    )


def _identifier_sequence(text: Column) -> Column:
    """Encode text as a string of sentence IDs, such as `<copyright><unknown><mit_name>`, skipping list numbering."""
    sentences = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{2}")
    )

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = when(
            sentence.rlike(_KEYWORD),
            let(_normalise_sentence(sentence), _match_sentence_ids),
        )
        return let(
            matched_ids, lambda ids: when(ids != "", ids).otherwise(f"<{UNKNOWN}>")
        )

    return array_join(transform(sentences, classify_sentence), "")


def _normalise_sentence(sentence: Column) -> Column:
    words = trim(regexp_replace(ascii_lower(sentence), r"[^\p{L}0-9]+", " "))
    return replace(words, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Concatenate the matching sentence IDs by position. Several can match, as headers often omit full stops."""
    matches = (
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("at"),
            lit(f"<{name}>").alias("id"),
        )
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    return array_join(
        sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))["id"], ""
    )


def _rule_pattern(rule: LicenceRule) -> str:
    patterns = (
        f"(?:<{token[:-1]}>)?" if token.endswith("?") else f"<{token}>"
        for token in rule.sentences.split()
    )
    return _NOTICE + "".join(patterns)


def _match_licence_rules(sequence: Column, rules: Sequence[LicenceRule]) -> Column:
    rewritten = sequence
    for rule in rules:
        entry = f"[{CATEGORIES.index(rule.category)}{rule.licence}]"
        rewritten = regexp_replace(rewritten, _rule_pattern(rule), entry)

    def build_result(entries: Column) -> Column:
        strictest = array_max(entries)
        return struct(
            array_remove(regexp_extract_all(sequence, lit(r"<(\w+)>")), UNKNOWN).alias(
                "licence_sentences"
            ),
            transform(entries, lambda entry: substr(entry, lit(2))).alias("licences"),
            substr(strictest, lit(2)).alias("licence"),
            get(lit(list(CATEGORIES)), left(strictest, lit(1)).cast("int")).alias(
                "licence_category"
            ),
        )

    # Each entry is a one-digit category index followed by a licence name, so the maximum is the most restrictive.
    return let(
        array_distinct(regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]"))),
        build_result,
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, the most restrictive one, and the matched sentence IDs."""
    return with_licences(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "licence",
        "licence_category",
        array_join("licences", ",").alias("licences"),
        array_join("licence_sentences", ",").alias("licence_sentences"),
    )
