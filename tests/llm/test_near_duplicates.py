import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    assert_same_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tripweave.llm.arrays import Ragged, sizes_to_offsets
from tripweave.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    near_duplicate_report,
)
from tripweave.llm.set_sketch import JointLikelihood, SetSketcher
from tripweave.llm.similarity import Similarity


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if cluster_ids[a] != cluster_ids[b] and 0.79 < len(left) / len(right) < 1.26:
            n_shared = len(left & right)
            if 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
                low, high = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = {
                    doc_id: low if label == high else label
                    for doc_id, label in cluster_ids.items()
                }
    return [
        (doc_id, len(doc_shingles), cluster_ids[doc_id], doc_id == cluster_ids[doc_id])
        for doc_id, doc_shingles in shingle_sets
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", "z"])
    return " ".join(words)


def build_sketches(*sets):
    return SetSketcher().sketch(
        Ragged(
            np.concatenate(sets), sizes_to_offsets([len(elements) for elements in sets])
        )
    )


def test_union_sketch_equals_elementwise_max_of_sketches():
    elements = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    singleton, small, large, empty, union = build_sketches(
        elements[:1], elements[:40], elements[20:], elements[:0], elements
    )
    assert (np.maximum.reduce([singleton, small, large, empty]) == union).all()
    assert not empty.any()


@pytest.mark.parametrize(
    ("only_left", "both", "only_right"),
    [(100, 800, 100), (0, 40, 10), (700, 300, 0), (9, 0, 9)],
)
def test_jaccard_estimate_is_unbiased_with_low_variance(only_left, both, only_right):
    size = only_left + both + only_right
    elements = np.random.default_rng(size).integers(0, 2**64, (200, size), np.uint64)
    left = build_sketches(*elements[:, : only_left + both])
    right = build_sketches(*elements[:, only_left:])
    estimates = JointLikelihood(
        left, right, np.full(200, only_left + both), np.full(200, both + only_right)
    ).estimate()
    assert estimates.mean() == pytest.approx(both / size, abs=0.01)
    assert estimates.std() < 0.035


def test_links_pairs_at_threshold_but_not_below():
    texts = [
        " ".join(random_text(seed, 54).split()[:length])
        for seed in range(600)
        for length in (54, 44 - seed % 2)
    ]
    edges = (
        Similarity()
        .link_tile(pa.table({"label": range(len(texts)), "text": texts}))
        .to_pydict()
    )
    assert list(zip(edges["src"], edges["dst"], strict=True)) == [
        (i + 1, i) for i in range(0, len(texts), 4)
    ]


def test_handles_edge_case_rows(spark):
    text = random_text(1, 100)
    long_text = random_text(2, 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS),
        (None, text),
        (30, text),
        (30, text),
        (31, text.upper()),
        (32, "ONE"),
    ]
    rows += [
        (40, long_text),
        (41, apply_random_edits(long_text, 0, 300)),
        (50, "one two"),
        (51, "One\ttwo\n"),
        (52, "one two two"),
    ]
    rows += [
        (60, random_text(3, 80)),
        (61, random_text(3, 79)),
        (61, random_text(4, 80)),
        (62, random_text(4, 79)),
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "label", "tile", "kept", "weight"
    )
    assert_same_rows(near_duplicate_classes(documents), brute_force(rows, 5))


def test_clusters_much_larger_than_tile_match_brute_force(spark, as_if_large):
    chain = [random_text(1, 120)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = chain + [
        apply_random_edits(random_text(2, 120), seed, seed % 7) for seed in range(160)
    ]
    texts += [apply_random_edits(text, 1, 1) for text in texts[-30:]]
    texts += [
        f"{random_text(3, 70)} {random_text(seed, 5 + seed % 30)}"
        for seed in range(10, 110)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        near_duplicate_classes(table(spark, rows), tile_weight=12), brute_force(rows, 5)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 100)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 0, 1)),
        (3, random_text(2, 100)),
        (4, None),
        (5, None),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "kept", "document")
    )
    assert_same_rows(
        deduplicated, [(*rows[i], "clash", "clash") for i in (0, 3, 4, 5, 6)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(table(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        near_duplicate_report(spark, sample_dir), brute_force(documents, 4)
    )
