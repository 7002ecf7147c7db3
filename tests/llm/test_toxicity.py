import zlib

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tripweave.llm.lexicon import LexiconMatcher
from tripweave.llm.toxicity import (
    EXCEPTIONS,
    SEED_TERMS,
    ToxicityModel,
    toxicity_report,
    train_toxicity_model,
)

LABELS_SCHEMA = "doc_id long, toxic int"


# These insults and their obfuscated variants are synthetic test data.
@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!", ["idiot"]),
        ("1d10t, 1diot and c1own", ["clown", "idiot"]),
        ("$tupid tr@sh", ["stupid", "trash"]),
        ("stupid$$$ @loser", ["loser", "stupid"]),
        ("\u0456d\u0456\u043et m\u03bfr\u03bfn ｓｃｕｍ", ["idiot", "moron", "scum"]),
        ("ìdi\u0301ót lo\u200bser", ["idiot", "loser"]),
        ("shut \n up", ["shut up"]),
        ("the trash can by the pond-scum", []),
        ("a trash can for trash", ["trash"]),
        ("idiotic scumbling, ldlot", []),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, terms):
    assert LexiconMatcher(SEED_TERMS, EXCEPTIONS, SEED_TERMS).match(text).terms == terms


def test_numbers_and_differently_accented_words_do_not_match():
    matcher = LexiconMatcher({"sot": 1.0, "réê": 0.5}, [], [])
    assert matcher.match("507 sôt ree rêé RÉÊ s0t s0t") == (7, 2.5, ["réê", "sot"])
    assert LexiconMatcher({}, [], []).match("anything") == (1, 0, [])


def test_scores_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "idiot"),
        (20, "idiot"),
        (20, "idiot"),
        (21, f"{random_text(1, 80_000)} idiot"),
    ]
    scored = (
        ToxicityModel()
        .score(with_conflicting_columns(table(spark, rows), "score", "terms", "other"))
        .collect()
    )
    *edge_case_scores, first, second, third, long_text_score = [
        row.score for row in scored
    ]
    assert edge_case_scores == [0] * len(EDGE_CASE_TEXTS)
    assert 0 < long_text_score < 0.5 < first == second == third < 1
    assert {row.other for row in scored} == {"clash"}
    assert ToxicityModel().score(table(spark, [])).collect() == []


def test_learns_non_english_terms_despite_invalid_labels(spark, as_if_large):
    texts = [random_text(i, 60) + " größnarr" * (i % 5 == 0) for i in range(100)] + [
        None
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(80)] + [
        (0, 1),
        (None, 1),
        (81, None),
        (82, 9),
        (100, 0),
    ]
    documents = with_conflicting_columns(make_documents_df(spark, texts), "is_toxic")
    model = train_toxicity_model(
        documents, with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text")
    )
    flagged = model.score(documents).where("score >= 0.5").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(0, 100, 5))
    assert (
        train_toxicity_model(documents, table(spark, [], LABELS_SCHEMA))
        == ToxicityModel()
    )


def test_duplicated_toxic_text_does_not_cause_false_positives_on_benign_words(spark):
    # Synthetic data: exact duplicates of one toxic text, plus near-duplicates that each differ by one word.
    benign_words = random_text(1000, 120).split()
    near_duplicates = (
        " ".join([*benign_words[: i % 120], f"edit{i}", *benign_words[i % 120 + 1 :]])
        for i in range(600)
    )
    duplicates = [
        f"{text} größnarr"
        for text in [" ".join(benign_words)] * 300 + list(near_duplicates)
    ]
    texts = [
        random_text(i, 60) + " größnarr" * (i % 5 == 0) for i in range(200)
    ] + duplicates
    labels = [(i, int("größnarr" in text)) for i, text in enumerate(texts)]
    model = train_toxicity_model(
        make_documents_df(spark, texts), table(spark, labels, LABELS_SCHEMA)
    )
    assert model.weights.keys() - SEED_TERMS.keys() >= {"größnarr"}
    clean, toxic = model.score(
        make_documents_df(
            spark, [" ".join(benign_words), f"{random_text(2000, 60)} größnarr"]
        )
    ).collect()
    assert clean.score < 0.5 <= toxic.score


def test_report_meets_precision_and_recall_targets_on_held_out_documents(
    spark, sample_dir
):
    data_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    report = {row.doc_id: row for row in toxicity_report(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in report.items()
    )
    labels = [
        row
        for row in read_sample_rows(data_dir, "labels", "doc_id", "toxic")
        if report[row[0]].held_out
    ]
    outcomes = [(report[doc_id].predicted, toxic) for doc_id, toxic in labels]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
