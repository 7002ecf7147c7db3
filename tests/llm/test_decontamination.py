import re

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    assert_same_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tripweave.llm.decontamination import (
    detect_contamination,
    contamination_report,
    drop_contaminated,
)
from tripweave.operators.lookup import Lookup

BENCHMARK_SCHEMA = "item_id long, text string"

# Synthetic benchmark question for these tests.
QUESTION_TEMPLATE = (
    "{0} rides {2} {4} to the lake and then {1} rides {3} {4} more to the old mill. If {5} goes back the same way"
    " and meets {6} on the road, how many {4} has {7} ridden in all that day?"
)


def make_question(
    name_a="Anna",
    name_b="Boris",
    distance_a="12",
    distance_b="3.5",
    unit="miles",
    later_names=None,
):
    return QUESTION_TEMPLATE.format(
        name_a,
        name_b,
        distance_a,
        distance_b,
        unit,
        *(later_names or (name_a, name_b, name_a)),
    )


def collect_contamination(spark, texts, items):
    return (
        detect_contamination(
            make_documents_df(spark, texts), table(spark, items, BENCHMARK_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )


def test_detects_copied_and_reparameterised_questions(spark, as_if_large):
    texts = [
        f"{random_text(1, 50)} {make_question()} {random_text(2, 50)}",
        make_question("Mei", "Karim", "1,200", "seven", "km"),
        make_question().upper().replace(" ", "!! \n"),
        " ".join(make_question().split()[20:35]),
    ]
    exact, reparameterised, reformatted, partial = actual = collect_contamination(
        spark, texts, [(7, make_question()), (8, random_text(3, 30))]
    )
    assert [(row.contaminated, row.item_id, row.n_items) for row in actual] == [
        (True, 7, 1)
    ] * 4
    assert [row.reparameterised for row in actual] == [False, True, False, False]
    assert (
        exact.coverage,
        reparameterised.coverage,
        reformatted.coverage,
        partial.matched_tokens,
    ) == (1, 1, 1, 15)


def test_ignores_inconsistent_slots_and_short_overlaps(spark):
    texts = [
        make_question(
            "Mei", "Karim", "5", "6", "km", later_names=("Olga", "Paul", "Rita")
        ),
        make_question("Mei", "Mei", "5", "5", "km"),
        make_question("17", "18", "Mei", "Karim", "km"),
        " ".join(make_question().split()[20:31]),
        " ".join(make_question().split()[20:27]),
        " ".join(make_question().split()[27:34]),
    ]
    assert not any(
        row.contaminated
        for row in collect_contamination(spark, texts, [(7, make_question())])
    )


def test_handles_edge_case_rows(spark):
    short_item = "name the longest river here"
    items = [
        (5, make_question()),
        (4, make_question()),
        (4, make_question()),
        (None, short_item),
        (1, None),
        (2, ""),
        (3, "one"),
    ]
    contaminated_rows = [
        (None, make_question()),
        (20, f"{random_text(1, 80_000)} {short_item}"),
        (21, short_item),
        (21, short_item),
    ]
    clean_rows = list(enumerate(EDGE_CASE_TEXTS))
    documents = with_conflicting_columns(
        table(spark, clean_rows + contaminated_rows), "text_key", "item_id", "document"
    )
    benchmark = with_conflicting_columns(
        table(spark, items, BENCHMARK_SCHEMA), "window", "doc_id"
    )
    expected = [(doc_id, False, None) for doc_id, _ in clean_rows]
    expected += [(None, True, 4), (20, True, None), *[(21, True, None)] * 2]
    assert_same_rows(
        detect_contamination(documents, benchmark).select(
            "doc_id", "contaminated", "item_id"
        ),
        expected,
    )
    assert_same_rows(
        drop_contaminated(documents, benchmark),
        [(*row, "clash", "clash", "clash") for row in clean_rows],
    )


def test_slot_values_distinguish_texts_with_identical_windows(spark):
    texts = [
        make_question("Mei", "Karim", "5", "6", "km"),
        make_question(
            "Mei", "Karim", "5", "6", "km", later_names=("Olga", "Paul", "Rita")
        ),
        f"{random_text(1, 9)} {make_question('Mei', 'Karim', '5', '6', 'km')}",
    ]
    assert [
        row.contaminated
        for row in collect_contamination(spark, texts, [(7, make_question())])
    ] == [True, False, True]


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    preamble = random_text(0, 14)
    common_phrase = random_text(0, 10)
    items = [(i, f"{preamble} {random_text(i, 20)}") for i in range(1, 201)]
    texts = [
        f"{common_phrase} {random_text(1000 + i, 5 + i)} {common_phrase}"
        for i in range(150)
    ]
    texts += [f"{random_text(2000 + i, 5 + i)} {preamble}" for i in range(150)] + [
        items[41][1]
    ]
    original_join, join_row_counts = Lookup.join, []

    def join_spy(*args):
        joined = original_join(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(Lookup, "join", join_spy)
    actual = [
        (row.n_items, row.item_id, row.matched_tokens)
        for row in collect_contamination(spark, texts, items)
    ]
    assert actual == [(0, None, 0)] * 150 + [(200, 1, 14)] * 150 + [(200, 42, 34)]
    assert max(join_row_counts) < len(texts) * len(items) / 10


def test_empty_tables(spark):
    assert collect_contamination(spark, [], [(1, make_question())]) == []
    assert [
        row.contaminated for row in collect_contamination(spark, [make_question()], [])
    ] == [False]


def test_report_flags_exactly_the_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+", text.lower())
        return {tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
        )
    )
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in documents
    ]
    assert_same_rows(
        contamination_report(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )
