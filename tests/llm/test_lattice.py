"""Likelihood of texts: the word model against plain counts, the lattice against all segmentations."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitewatch.llm import lattice
from tests.llm.corpus import ODD_TEXTS, clashing, documents, sentence


def _segmentations(text):
    if not text:
        yield []
    for i in range(1, len(text) + 1):
        for rest in _segmentations(text[i:]):
            yield [text[:i], *rest]


def test_a_word_sums_all_its_segmentations():
    scores = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "ab": -2.5, "b": -1.2, "▁ab": -4.0, "ba": -3.0, "aba": -5.0}
    speller = lattice.Speller(scores, -0.5)
    for word in ("a", "ab", "aba", "abab", "bbaab", "b"):
        paths = [sum(map(scores.get, s)) for s in _segmentations("▁" + word) if all(p in scores for p in s)]
        assert speller.score(word) == pytest.approx(math.log(sum(map(math.exp, paths))) - 0.5)


def test_word_model_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lattice, "FREQUENT_WORDS", 5)
    texts = [*ODD_TEXTS, *(sentence(i % 20, 30).upper() for i in range(40)), "never seen before"]
    df = clashing(documents(spark, texts))
    train = F.col("doc_id") < len(texts) - 1
    found = {r["doc_id"]: r for r in lattice.score_texts(df, train, lattice.piece_model_file()).collect()}
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    counts = Counter(w for t in tokens[:-1] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    assert sorted(found) == list(range(len(texts)))
    for i, words in enumerate(tokens):
        row = found[i]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
        assert row["score"] < 0 and math.isfinite(row["score"])


def test_likely_spellings_score_higher(spark):
    df = documents(spark, [*(sentence(i) for i in range(30)), "abcde", "zzqxyyqzxx"])
    found = {r[0]: r[1] for r in lattice.score_texts(df, F.col("doc_id") < 30, lattice.piece_model_file()).select("doc_id", "score").collect()}
    assert found[30] > found[31]


def test_nothing_to_learn_from_and_no_rows(spark):
    df = documents(spark, ["some words", None])
    rows = lattice.score_texts(df, F.lit(False), lattice.piece_model_file()).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows] == [(3, 0, 0), (1, 0, 0)]
    assert all(math.isfinite(r["score"]) for r in rows)
    assert lattice.score_texts(documents(spark, []), F.lit(True), lattice.piece_model_file()).count() == 0


def test_probabilities_of_all_next_words_stay_below_one():
    scores = {"▁": math.log(0.2), "a": math.log(0.3), "b": math.log(0.2), "▁a": math.log(0.1)}
    stop = math.log(0.2)
    speller = lattice.Speller(scores, stop)
    words = ["".join("ab"[n >> i & 1] for i in range(size)) for size in range(1, 9) for n in range(2**size)]
    assert sum(math.exp(speller.score(w)) for w in words) < 1
