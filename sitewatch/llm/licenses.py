"""Licence scan: notice phrases and identifier tags, found in one pass over each text.

An Aho-Corasick automaton finds all phrases at once in the text's words. Identifier
tags carry an expression such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)``.
A shunting-yard parser evaluates it to a restriction level: ``or`` lets the reader
choose the mildest licence, ``and`` binds to the strictest, ``with`` eases copyleft.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.text import alnum_words, utf8

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: More specific notices, with the identifier they name.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "mit license": "mit",
    "bsd 3 clause": "bsd-3-clause",
    "mozilla public license": "mpl-2.0",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl-3.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "cc0": "cc0",
}
TAG = "spdx license identifier"
#: Restriction levels by the start of an identifier; the first that fits counts.
LEVELS = (
    ("reserved", 1.0), ("proprietary", 1.0), ("cc-by-nc", 0.8), ("cc-by-nd", 0.8),
    ("agpl", 0.7), ("gpl", 0.6), ("cc-by-sa", 0.5), ("lgpl", 0.4), ("mpl", 0.4),
    ("epl", 0.4), ("cc-by", 0.2), ("apache", 0.2), ("mit", 0.2), ("bsd", 0.2), ("isc", 0.2),
    ("cc0", 0.1), ("public-domain", 0.1), ("unlicense", 0.1),
)
UNKNOWN_LEVEL = 0.9
EXCEPTION_EASES = 0.5
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TAG_LINE = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")


def level(identifier: str) -> float:
    """How far a licence restricts reuse, from 0 (not at all) to 1 (all rights reserved)."""
    return next((x for start, x in LEVELS if identifier.startswith(start)), UNKNOWN_LEVEL)


def evaluate(expression: str) -> tuple[float, list[str]] | None:
    """Restriction level and licence identifiers of an expression; None if malformed."""
    values: list[float] = []
    operators: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left * EXCEPTION_EASES)
        else:
            values.append(min(left, right) if operator == "or" else max(left, right))

    operand_next = True
    for token in _TOKEN.findall(expression.lower()):
        if token == "(":
            if not operand_next:
                return None
            operators.append(token)
        elif token == ")":
            if operand_next:
                return None
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                return None
            operators.pop()
        elif token in _PRECEDENCE:
            if operand_next:
                return None
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                apply()
            operators.append(token)
            operand_next = True
        else:
            if not operand_next:
                break  # text after the expression
            if not operators or operators[-1] != "with":
                names.append(token)
            values.append(level(token))
            operand_next = False
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    return values[0], names


def build_automaton() -> ahocorasick.Automaton:
    """One automaton for all phrases, each between spaces so that only whole words match."""
    automaton = ahocorasick.Automaton()
    labels = {phrase: (phrase, label, False) for phrase, label in NOTICES.items()}
    labels |= {phrase: (phrase, label, True) for phrase, label in BASE_PHRASES.items()}
    labels[TAG] = (TAG, "", False)
    for phrase, value in labels.items():
        automaton.add_word(f" {phrase} ", value)
    automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """All findings of one text, in the order of ``FIELDS``."""
    words = alnum_words(text)
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    n_base, first, last = 0, None, None
    base, labels, tagged = set(), set(), False
    for end, (phrase, label, is_base) in automaton.iter(line):
        if is_base:
            start = end - len(phrase) - 1
            n_base += 1
            first = start if first is None else min(first, start)
            last = start if last is None else max(last, start)
            base.add(label)
        elif label:
            labels.add(label)
        else:
            tagged = True
    strictest = max(map(level, labels | base), default=0.0)
    if tagged:
        for found in _TAG_LINE.findall(bytes(text).lower()):
            if value := evaluate(found.decode("utf-8", "replace")):
                strictest = max(strictest, value[0])
                labels.update(value[1])
    at = [None if x is None else line.count(" ", 0, x + 1) - 1 for x in (first, last)]
    return len(words), n_base, *at, ",".join(sorted(base)), ",".join(sorted(base | labels)), strictest


FIELDS = (
    "n_words long, n_base long, first_word long, last_word long,"
    " base_labels string, labels string, score double"
)


def license_scanner() -> Callable[[Column], Column]:
    """A column function from UTF-8 bytes to a struct of ``FIELDS``."""

    @F.pandas_udf(FIELDS)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        automaton = build_automaton()
        names = [x.split()[0] for x in FIELDS.split(",")]
        out = pd.DataFrame([scan(t, automaton) for t in texts], columns=names, dtype=object)
        return out.astype({"first_word": "Int64", "last_word": "Int64", "score": float})

    return scanned


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence findings of every row: the key and the columns of ``FIELDS``.

    ``first_word`` and ``last_word`` are the first and last places of a base phrase,
    null without one. A null or empty text has no words, no labels and score 0.
    Repeated rows each get their result; other columns of ``df`` are left out.
    """
    found = df.select(key, license_scanner()(utf8(text)).alias("_found"))
    return found.select(key, "_found.*")
