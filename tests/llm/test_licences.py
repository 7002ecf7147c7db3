from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    assert_same_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tripweave.llm.licence_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from tripweave.llm.licences import licence_report, with_licences

# Abridged public licence notices with a fictional copyright holder.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Inc. All rights reserved.\n"
MIT = """ * Permission is hereby granted, free of charge, to any person obtaining a
 * copy of this software, to deal in the Software, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all copies."""
BSD = [
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted if:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. The name of the author may not be used to endorse or promote products derived from this software.",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU {}General Public License as published by the Free Software Foundation; either version {} of the
# License, or (at your option) any later version."""


def make_bsd_licence(*clauses):
    return "\n".join(
        BSD[clause] if isinstance(clause, int) else clause for clause in clauses
    )


def test_detects_licences_from_sentence_sequences(spark):
    expected = {
        COPYRIGHT_NOTICE + MIT: ["MIT"],
        COPYRIGHT_NOTICE + make_bsd_licence(0, 1, 2, 3, 4): ["BSD-3-Clause"],
        make_bsd_licence(0, 1, 2, 4): ["BSD-2-Clause"],
        make_bsd_licence(0, 2, 1, 4): [],
        make_bsd_licence(0, 1, 2, "You must also pay us.", 4): [],
        GPL.format("", 2): ["GPL-2.0-or-later"],
        GPL.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
        GPL.format("Affero ", 3): ["AGPL-3.0-or-later"],
        "Released under GPLv3. Sooner or later it is done.": ["GPL-3.0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "Distributed under the GPL": ["GPL"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
            "MPL-2.0"
        ],
        "LICENCED UNDER A Creative Commons Attribution-NonCommercial-ShareAlike licence": [
            "CC-BY-NC-SA"
        ],
        "Text is available under CC BY 4.0. Code is released under the MIT License.": [
            "CC-BY",
            "MIT",
        ],
        COPYRIGHT_NOTICE: ["All-Rights-Reserved"],
        "This is not licensed under the MIT License. We discussed the Apache License 2.0.": [],
        "Published under mitigating circumstances.": [],
    }
    assert_same_rows(
        with_licences(make_documents_df(spark, expected)).select("text", "licences"),
        expected.items(),
    )


def test_rules_reference_only_known_sentences_and_categories():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= SENTENCE_PATTERNS.keys()
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_handles_edge_case_rows(spark):
    dual_licensed = "Released under the MIT License. Licensed under Apache-2.0."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, dual_licensed),
        (20, dual_licensed),
        (20, dual_licensed),
    ]
    rows += [(21, f"{dual_licensed} {random_text(1, 80_000)}\nLicensed under CC BY-NC")]
    actual = with_licences(
        with_conflicting_columns(table(spark, rows), "licence", "licences")
    )
    expected = [(i, None, None) for i in range(len(EDGE_CASE_TEXTS))] + [
        (i, "MIT", "permissive") for i in (None, 20, 20)
    ]
    assert_same_rows(
        actual.select("doc_id", "licence", "licence_category"),
        [*expected, (21, "CC-BY-NC", "non-commercial")],
    )
    assert with_licences(table(spark, [])).collect() == []


def test_report_detects_all_licence_notices_in_sample(spark, sample_dir):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = [
        (
            doc_id,
            next(
                (
                    licence
                    for phrase, licence in licence_by_phrase.items()
                    if phrase in text
                ),
                None,
            ),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        licence_report(spark, sample_dir).select("doc_id", "licence"), expected
    )
