import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    assert_same_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tripweave.llm.repeated_spans import remove_repeated_spans, repeated_span_report
from tripweave.llm.segments import DuplicateWindowSearch
from tripweave.llm.suffix_sorting import build_suffix_array


def brute_force(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_doc_id_by_window.update(
            (data[i : i + length], doc_id) for i in range(len(data) - length + 1)
        )
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[i : i + length]] < doc_id
            ):
                duplicate_mask[i : i + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )


def assert_matches_brute_force(documents, rows, length, **options):
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in remove_repeated_spans(documents, length, **options).collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, length), key=repr)


@given(st.lists(st.sampled_from([0, 1, 255]), max_size=300), st.integers(1, 60))
@settings(deadline=None, database=None)
def test_suffixes_are_sorted_to_requested_depth(values, depth):
    suffix_array = build_suffix_array(np.array(values, np.uint8), depth).tolist()
    prefixes = [
        bytes(values[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(values)))
    assert prefixes == sorted(prefixes)


def test_buckets_sort_correctly_using_earlier_bucket_pointers():
    data = bytes(random.Random(0).choices(b"ab", k=30_000)) * 4
    prefixes = [
        data[start : start + 50]
        for start in build_suffix_array(np.frombuffer(data, np.uint8), 50)
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("length", [8, 13, 50])
def test_small_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab\0é", k=rng.randint(1, 40))) for _ in range(12)]
    fragments += ["a" * 90, "ab" * 60]
    rows = [
        (rng.randint(-50, 150), "".join(rng.choices(fragments, k=i % 10)))
        for i in range(200)
    ]
    assert_matches_brute_force(table(spark, rows), rows, length, block_bytes=500)


def test_handles_edge_case_rows(spark):
    passage = random_text(1, 40)
    long_text = random_text(2, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, passage),
        (20, passage),
        (21, f"x{passage}y"),
        (None, passage),
    ]
    rows += [
        (30, passage[:49]),
        (31, passage[:50]),
        (32, long_text),
        (33, long_text[1000:-1000] + passage),
    ]
    rows += [
        (40, random_text(3, 4)[:25]),
        (41, random_text(4, 4)[:25]),
        (42, random_text(3, 4)[:25] + random_text(4, 4)[:25]),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(table(spark, rows), "block", "content", "kept"),
        rows,
        50,
    )


def test_frequent_phrase_and_large_duplicate_group_match_brute_force(spark):
    rows = [
        (i, f"{random_text(i % 700, 3)} {random_text(0, 7)} {random_text(-i % 900, 3)}")
        for i in range(2500)
    ]
    rows += [(5000 - i, random_text(1, 30)) for i in range(1500)]
    assert_matches_brute_force(table(spark, rows), rows, 50)


def test_skewed_anchor_is_distributed_evenly_across_shards():
    search = DuplicateWindowSearch(50, n_shards=16)
    block_key = (pa.scalar(0),)
    phrase = "common phrase of some forty bytes in all"
    texts = [
        f"{random_text(i, 3)} {phrase} {random_text(i + 5000, 3)}".encode()
        for i in range(3000)
    ]
    documents = pa.table({"doc_id": range(len(texts)), "content": texts})
    anchors = search.list_anchors(block_key, documents)
    shared_anchors = [
        search.find_shared_anchors((anchors["receiver"][i],), anchors[i : i + 1])
        for i in range(len(anchors))
    ]
    segments = search.send_segments(
        block_key, documents, pa.concat_tables(shared_anchors)
    ).to_pydict()
    shard_sizes = np.bincount(
        segments["receiver"], list(map(len, segments["records"]))
    )[:16]
    assert shard_sizes.max() < 1.5 * shard_sizes.mean()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert_same_rows(repeated_span_report(spark, sample_dir), expected)
