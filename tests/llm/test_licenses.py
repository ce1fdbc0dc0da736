"""Licence notices and expressions."""

import re

import pytest

from sitewatch.llm.licenses import BASE_PHRASES, evaluate, scan_licenses
from tests.llm.corpus import ODD_TEXTS, clashing, documents


@pytest.mark.parametrize(
    ("expression", "restriction"),
    [
        ("MIT", 0.2),
        ("MIT OR GPL-3.0-only", 0.2),
        ("MIT AND GPL-3.0-only", 0.6),
        ("MIT OR GPL-2.0-only AND AGPL-3.0-only", 0.2),
        ("(MIT OR GPL-2.0-only) AND AGPL-3.0-only", 0.7),
        ("GPL-2.0-only WITH Classpath-exception-2.0", 0.3),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", 0.3),
        ("MIT */", 0.2),
        ("MIT and some words", 0.9),
    ],
)
def test_expressions_evaluate_by_precedence(expression, restriction):
    assert evaluate(expression)[0] == pytest.approx(restriction)


@pytest.mark.parametrize("expression", ["", "AND", "MIT OR", "(MIT", "MIT)", "()", "MIT (GPL-2.0-only)"])
def test_malformed_expressions_have_no_value(expression):
    assert evaluate(expression) is None


def test_places_equal_a_plain_search(spark):
    texts = [
        *ODD_TEXTS,
        "All rights reserved. All rights  reserved!",
        "CC BY 4.0, then GNU General Public License, then (cc)by",
        "under the general public licensee",
        "cc by cc by",
        "general public license " * 3_000,
        "é cc by é",
    ]
    found = {r["doc_id"]: r for r in scan_licenses(clashing(documents(spark, texts))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        places = [
            (at, label)
            for phrase, label in BASE_PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.encode().split()
        ]
        row = found[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((p[0] for p in places), default=None)
        assert row["last_word"] == max((p[0] for p in places), default=None)
        assert row["base_labels"] == ",".join(sorted({p[1] for p in places}))
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


def test_identifier_tags_add_labels(spark):
    texts = ["# SPDX-License-Identifier: (MIT OR Apache-2.0)\nimport os", "SPDX-License-Identifier: GPL-3.0-only AND", "plain"]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in rows] == [("apache-2.0,mit", 0.2), ("", 0.0), ("", 0.0)]
    assert scan_licenses(documents(spark, [])).count() == 0
