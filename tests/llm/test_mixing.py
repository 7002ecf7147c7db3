from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    assert_same_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tripweave.llm.mixing import cycling_weights, mix_report, named_weights, plan_mix

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def count_words(text):
    return len((text or "").encode().split())


def brute_force_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
            strict=False,
        )
    )
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return sizes, targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def check_usage(usage, rows):
    sizes, targets = brute_force_targets(rows)
    assert Counter(row[:2] for row in usage) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    by_source = defaultdict(list)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size <= 3 * row.size
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )
    assert (
        0
        <= sizes.total() - sum(row.taken for row in usage)
        < max(row.size for row in usage)
    )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, as_if_large):
    rows = [
        (i, random_text(i, 5 + i % 9), ["hot", "hot", "hot", None, "é", "Z"][i % 6])
        for i in range(600)
    ]
    rows += [(1000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2000, "", ""),
        (2001, "tiny one", "A"),
    ]
    rows += [(None, "no id", "hot"), (None, "no id", "hot"), rows[0], rows[0]]
    documents = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "size", "epoch", "target"
    )
    mix = plan_mix(documents, cycling_weights())
    usage = mix.usage().collect()
    check_usage(usage, rows)
    assert_same_rows(
        plan_mix(documents.repartition(3, "text"), cycling_weights()).usage(), usage
    )

    mixed = mix.mixed_documents().collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in usage for _ in range(row.copies)
    )
    assert [row.mix_offset for row in mixed] == list(
        accumulate((count_words(row.text) for row in mixed[:-1]), initial=0)
    )
    assert {(row.size, row.target) for row in mixed} == {("clash", "clash")}


def test_every_mix_prefix_preserves_source_proportions(spark):
    rows = [(i, random_text(i, 10), "abc"[i % 3]) for i in range(300)] + [
        (300, random_text(0, 100_000), "c")
    ]
    mix = plan_mix(
        table(spark, rows, DOCUMENTS_SCHEMA),
        named_weights({"a": 3, "b": 1}),
        budget=2000,
    )
    mixed = mix.mixed_documents().collect()
    assert Counter((row.source, row.epoch) for row in mixed) == {
        ("a", 0): 100,
        ("a", 1): 50,
        ("b", 0): 50,
    }
    running_imbalance = accumulate(1 if row.source == "a" else -3 for row in mixed)
    assert max(map(abs, running_imbalance)) <= 3
    source_b_ids = [row.doc_id for row in mixed if row.source == "b"]
    assert source_b_ids != sorted(source_b_ids)


@pytest.mark.parametrize("seed", [0, 1])
def test_fills_remaining_budget_with_longest_document_that_fits(spark, seed):
    rows = [(i, random_text(i, 1000), None) for i in range(200)] + [
        (200, random_text(200, 400), None),
        (201, "short", None),
    ]
    mixed = plan_mix(
        table(spark, rows, DOCUMENTS_SCHEMA), cycling_weights(), budget=2500, seed=seed
    ).mixed_documents()
    assert [(row.mix_offset, count_words(row.text)) for row in mixed.collect()] == [
        (0, 1000),
        (1000, 1000),
        (2000, 400),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    mix = plan_mix(table(spark, rows, DOCUMENTS_SCHEMA), cycling_weights())
    assert_same_rows(
        mix.usage(), [(doc_id, 0, 0, 0.0, 0, source, 0) for doc_id, _, source in rows]
    )
    assert mix.mixed_documents().collect() == []


def test_report_meets_source_targets(spark, sample_dir):
    check_usage(
        mix_report(spark, sample_dir).collect(),
        read_sample_rows(sample_dir, "documents", "doc_id", "text", "source"),
    )
