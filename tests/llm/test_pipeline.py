import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)
from tripweave.llm.corpus import TABLE_SCHEMAS
from tripweave.workspace import spilled

BENCHMARK_TEXT = random_text(0, 30)


def make_document(doc_id, text, source="web"):
    return doc_id, text, None, source, text and len(text)


# These documents, including the email address, are synthetic test data.
CLEAN = [
    make_document(i, random_text(i, 60), ["web", "books", None][i % 3])
    for i in range(10, 40)
]
CLEAN += [
    make_document(None, random_text(1, 60)),
    make_document(40, random_text(2, 30_000)),
]
LOW_QUALITY = [
    make_document(i, random_text(i, 60).replace(" ", "### ")) for i in range(50, 62)
]
LOW_QUALITY += [
    make_document(i, text) for i, text in enumerate(EDGE_CASE_TEXTS) if text != ""
]
DUPLICATES = [
    make_document(70, random_text(10, 59)),
    make_document(71, random_text(11, 60)),
    CLEAN[2],
]
CONTAMINATED = [make_document(80, f"{random_text(80, 60)} {BENCHMARK_TEXT}")]
WITH_PII = [make_document(90, f"{random_text(90, 60)} ann@mail.example", "books")]
ROWS = CLEAN + LOW_QUALITY + DUPLICATES + CONTAMINATED + WITH_PII


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(i, int(i < 50), 0) for i in (*range(10, 30), *range(50, 60))]
    for name, rows in {
        "documents": ROWS,
        "labels": labels,
        "benchmark": [(1, BENCHMARK_TEXT)],
    }.items():
        table(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def ids(rows):
    return sorted((row[0] for row in rows), key=str)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus):
    docs = with_conflicting_columns(
        table(spark, ROWS, TABLE_SCHEMAS["documents"]), "kept", "document", "label"
    )
    input_dtypes = docs.dtypes
    expected = [
        CLEAN + DUPLICATES + CONTAMINATED + WITH_PII,
        CLEAN + CONTAMINATED + WITH_PII,
        CLEAN + WITH_PII,
        CLEAN + WITH_PII,
    ]
    for (name, stage), rows in zip(corpus_pipeline.STAGES[:-1], expected, strict=True):
        docs = spilled(stage(spark, docs, corpus))
        assert (ids(docs.collect()), docs.dtypes) == (ids(rows), input_dtypes), name
    masked = make_document(90, f"{random_text(90, 60)} [EMAIL]", "books")
    assert {row[:5] for row in docs.collect()} == {*CLEAN, masked}


def test_pipeline_mixes_only_documents_that_pass_all_stages(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus).collect()
    assert {row.doc_id for row in mixed} <= set(ids(CLEAN + WITH_PII))
    assert sorted((row.epoch, row.text[-7:]) for row in mixed if row.doc_id == 90) == [
        (i, "[EMAIL]") for i in range(3)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None,) * 5, (1, "", None, None, None), (2, None, "en", "web", 5)]]
)
def test_each_stage_handles_empty_input_and_null_or_empty_text(spark, corpus, rows):
    docs = table(spark, rows, TABLE_SCHEMAS["documents"])
    counts = [stage(spark, docs, corpus).count() for _, stage in corpus_pipeline.STAGES]
    assert counts == [0, len(rows), len(rows), len(rows), 0]
