"""All addresses, numbers and credentials in this file are synthetic test data."""

import hashlib
import re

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
from tripweave.llm.pii import mask_pii_text, personal_data_report, with_pii
from tripweave.llm.pii_parsers import PATTERN_ONLY_KINDS, PiiScanner, redact

TEXT_FRAGMENTS = [
    *"a@.- +()é0",
    "25",
    "256",
    "1.2",
    "x.y",
    "4111",
    "1111",
    "4111111111111111",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    products = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(p - 9 if p > 9 else p for p in products) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force(text):
    spans = []
    for kind, (pattern, is_valid) in PII_PATTERNS.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=60).map("".join))
@settings(max_examples=1500, deadline=None, database=None)
def test_anchor_expansion_matches_full_text_regex_scan(text):
    assert [
        span for span in PiiScanner().spans(text) if span.kind in PATTERN_ONLY_KINDS
    ] == brute_force(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("😀İ a.b@c.example@d.example, 10.0.0.1.", "😀İ [EMAIL]@d.example, [IP]."),
        ("x@10.0.0.1 or +1 (555) 010-0000", "[EMAIL] or [PHONE]"),
        ("4111111111111111 12 2030", "[EMBEDDED_CARD] 12 2030"),
        ("write to ann [AT] mail [dot] example!", "write to [SPELLED_EMAIL]!"),
        ("ftp://ann:pw$1@localhost/x", "ftp://[CREDENTIALS]@localhost/x"),
        ("at 12 Old Mill Road, not 12 on the road", "at [ADDRESS], not 12 on the road"),
        ("Tel: (030) 000-0000, hotel 1234567", "Tel: [LOCAL_PHONE], hotel 1234567"),
        ("IBAN GB82 WEST 1234 5698 7654 32.", "IBAN [IBAN]."),
        ("IBAN GB83 WEST 1234 5698 7654 33", "IBAN GB83 WEST 1234 5698 7654 33"),
        ("SSN is 123-45-6789, ssn 000-45-6789", "SSN is [SSN], ssn 000-45-6789"),
        (
            "Account no. 0012-345678 and account 2024",
            "Account no. [ACCOUNT] and account 2024",
        ),
        (
            'AUTH_TOKEN = "00ff00ff00ff" password: forgotten',
            'AUTH_TOKEN = "[SECRET]" password: forgotten',
        ),
    ],
)
def test_spans_are_expanded_validated_and_masked(text, masked):
    assert redact(text, PiiScanner().spans(text)) == masked


def test_handles_edge_case_rows(spark):
    long_text = (
        random_text(1, 50_000)
        + " "
        + "7" * 100_000
        + ".1.1.1 "
        + "a" * 100_000
        + "@ "
        + "+1" * 20_000
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a@b.c"),
        (20, "a@b.c"),
        (20, "a@b.c"),
        (21, f"{long_text}, a@b.c"),
    ]
    expected = [
        (doc_id, text and text.replace("a@b.c", "[EMAIL]")) for doc_id, text in rows
    ]
    documents = with_conflicting_columns(table(spark, rows), "pii_spans", "masked_text")
    assert_same_rows(with_pii(documents).select("doc_id", "masked_text"), expected)
    assert_same_rows(
        mask_pii_text(documents), [(*row, "clash", "clash") for row in expected]
    )
    assert with_pii(table(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = brute_force(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(personal_data_report(spark, sample_dir).drop("spans"), expected)
