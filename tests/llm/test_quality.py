import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    assert_same_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tripweave.llm.corpus import read_corpus
from tripweave.llm.decision_lists import learn_decision_list
from tripweave.llm.quality import drop_low_quality, quality_report, with_text_statistics

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_for_edge_case_and_repetitive_texts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{random_text(1, 60_000)} {random_text(1, 500)}",
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "#<é\r\n"], [5, 3, 1], k=length))
        for length in range(5, 120)
    ]
    statistics = with_text_statistics(
        with_conflicting_columns(
            make_documents_df(spark, texts), "n_words", "base_failed"
        )
    )
    assert_same_rows(
        statistics.select("doc_id", *COUNT_COLUMNS),
        [(i, *brute_force(text)) for i, text in enumerate(texts)],
    )


def test_sequential_covering_recovers_conjunction_and_second_rule_despite_noise(spark):
    rng = random.Random(0)
    points = [
        [float(rng.randint(0, 9)) for _ in "xyz"] + [rng.random()] for _ in range(3000)
    ]
    true_labels = [(x > 4 and y <= 3) or z > 8 for x, y, z, _ in points]
    rows = [
        (*point, true_label, true_label != (rng.random() < 0.02))
        for point, true_label in zip(points, true_labels, strict=True)
    ]
    examples = table(
        spark,
        rows,
        "x double, y double, z double, noise double, truth boolean, label boolean",
    )
    model = learn_decision_list(examples, ["x", "y", "z", "noise"], "label")
    assert examples.where(model.first_match().isNotNull() != col("truth")).count() <= 15
    assert {"x > 4.5", "y <= 3.5", "z > 8.5"} <= {
        str(condition) for rule in model.rules for condition in rule
    }


def test_learned_rules_generalize_to_held_out_documents(spark, sample_dir):
    labels = read_corpus(spark, sample_dir, "labels").where("doc_id % 2 = 0")
    retained_ids = {
        row.doc_id
        for row in drop_low_quality(
            read_corpus(spark, sample_dir, "documents"), labels
        ).collect()
    }
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    is_correct = [
        (doc_id in retained_ids) == bool(quality)
        for doc_id, quality in read_sample_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if doc_id % 2 and not brute_force(texts[doc_id])[-1]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_handles_edge_case_rows_and_labels(spark):
    high_quality = [(i, random_text(i, 40)) for i in range(10, 30)] + [
        (10, random_text(10, 40)),
        (None, random_text(1, 40)),
    ]
    low_quality = [(i, random_text(i, 40).replace(" ", " | ")) for i in range(30, 45)]
    low_quality += [(None, "| " + random_text(2, 40).replace(" ", " | "))]
    labels = [(i, int(i < 30)) for i in range(10, 42)] + [
        (10, 1),
        (None, 0),
        (11, None),
        (12, 7),
        (999, 0),
    ]
    documents = with_conflicting_columns(
        table(spark, [*enumerate(EDGE_CASE_TEXTS), *high_quality, *low_quality]),
        "kept",
        "quality",
        "document",
    )
    expected = [(*row, "clash", "clash", "clash") for row in high_quality]
    assert_same_rows(
        drop_low_quality(
            documents,
            with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text"),
        ),
        expected,
    )


def test_empty_tables(spark):
    assert (
        drop_low_quality(
            table(spark, []), table(spark, [(1, 0)], LABELS_SCHEMA)
        ).collect()
        == []
    )
    documents = make_documents_df(spark, [random_text(1, 20), random_text(1, 19)])
    assert_same_rows(
        drop_low_quality(documents, table(spark, [], LABELS_SCHEMA)),
        [(0, random_text(1, 20))],
    )


def test_report_matches_brute_force(spark, sample_dir):
    report = quality_report(spark, sample_dir)
    expected = [
        (doc_id, *brute_force(text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(report.select("doc_id", *COUNT_COLUMNS), expected)
    assert report.where("base_failed AND kept").isEmpty()
