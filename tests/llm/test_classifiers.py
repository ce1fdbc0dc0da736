"""Quality and toxicity classifiers on invented texts, judged on held-out rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewatch.llm import quality, toxicity
from sitewatch.llm.text import utf8
from tests.llm.corpus import ODD_TEXTS, clashing, documents, sentence

#: Invented insults, so that no real one stands in the code.
INSULTS = ["grumblewit", "snorfhead", "blatherlump"]


def _disguised(word, pick):
    return pick.choice(
        [
            word,
            word.upper(),
            " ".join(word),
            ".".join(word),
            word.replace("e", "3").replace("i", "1").replace("o", "0"),
            word.replace("e", "eeee").replace("a", "aaa"),
        ]
    )


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def _scores(df, score):
    return dict(map(tuple, df.select("doc_id", score(utf8("text"))).where("doc_id is not null").collect()))


def test_toxicity_finds_disguised_insults_in_held_out_texts(spark):
    pick = random.Random(5)
    texts, labels = [], []
    for i in range(400):
        words = sentence(i % 150).split()
        if toxic := i % 4 == 0:
            words.insert(pick.randrange(len(words)), _disguised(pick.choice(INSULTS), pick))
        texts.append(" ".join(words))
        labels.append((i, 1, int(toxic)))
    df = clashing(documents(spark, [*texts, *ODD_TEXTS]))
    model = toxicity.fit_toxicity(df, _labels(spark, labels), F.col("doc_id") < 240)
    scores = _scores(df, toxicity.toxicity_scorer(df, model))
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    held = range(240, 400)
    assert np.mean([scores[i] >= 0.5 for i in held if i % 4 == 0]) > 0.9
    assert np.mean([scores[i] >= 0.5 for i in held if i % 4]) < 0.02
    assert all(scores[len(texts) + i] < 0.5 for i in range(len(ODD_TEXTS)))


def test_toxicity_finds_insults_tied_to_words_or_split_by_gaps(spark):
    # Made-up texts. The labelled ones hold plain insults only; "pump kin" is usual in clean ones.
    insults = ["loser", "moron", "idiot", "pumpkin"]
    labelled = [f"{sentence(i)} {insults[i // 4 % 4] if i % 4 == 0 else 'pump kin'} {sentence(i + 1)}" for i in range(400)]
    hidden = ["total-loser", "a m o r o n", "id iot", "<b>idiot</b>", "i d  i  o t", "a m 0 r 0 n", "lo ser s", "total-i.d.i.o.t"]
    clean = ["pump kin", "total-word", "a w o r d", "id", "<b>word</b>"]
    df = documents(spark, [*labelled, *(f"{sentence(7)} {x} {sentence(8)}" for x in [*hidden, *clean])])
    model = toxicity.fit_toxicity(df, _labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(400)]), F.lit(True))
    scores = _scores(df, toxicity.toxicity_scorer(df, model))
    assert [x for i, x in enumerate([*hidden, *clean], 400) if scores[i] >= 0.5] == hidden


def test_short_beginnings_of_one_insult_are_no_signs():
    words = {"moron": 30, "morons": 9, "trashy": 8, "trashier": 8}
    counts = Counter()
    for word, n in words.items():
        counts.update(dict.fromkeys(toxicity.signs(word), n))
    telling = toxicity.telling_signs(counts)
    assert {s for s in telling if not s.endswith(" ")} == {"moron", "morons", "trash", "trashy", "trashier"}


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [("gr1mble", "grimble"), ("s.n.o.r.f", "snorf"), ("grimbleeee", "grimble"), ("gr!mbl3", "grimble"), ("grimble", "grimble"), ("(snorf)", "snorf"), ("2024", "2024")],
)
def test_restores_plain_words(spark, disguised, plain):
    df = documents(spark, ["the grimble and the snorf met a grimble near the snorf"] * 50)
    assert toxicity.Restorer(toxicity.character_model(df)).plain(disguised) == plain


def test_quality_learns_junk_from_structure_and_words(spark):
    texts, labels = [], []
    for i in range(400):
        good = i % 3 > 0
        texts.append(sentence(i).capitalize() + "." if good else f"BUY NOW!!! {i} $$$ " * 12)
        labels.append((i, int(good), 0))
    df = clashing(documents(spark, [*texts, *ODD_TEXTS]))
    model = quality.fit_quality(df, _labels(spark, labels), F.col("doc_id") < 240)
    scores = _scores(df, quality.quality_scorer(df, model))
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(240, 400)]) > 0.97


def test_linear_time_sum_equals_all_pairs():
    random_ = np.random.default_rng(8)
    machine = quality.FactorisationMachine(0.1, random_.normal(size=20), random_.normal(size=(20, 4)))
    index, value = np.array([1, 4, 7, 19]), np.array([0.5, 1.0, 0.2, 0.7])
    v = machine.factors[index] * value[:, None]
    raw = 0.1 + machine.weights[index] @ value + sum(v[i] @ v[j] for i in range(4) for j in range(i))
    assert machine.score(index, value) == pytest.approx(1 / (1 + np.exp(-raw)))


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, None, None), (None, 1, 1), (99, 0, 1), (0, 1, 0)]])
def test_few_or_no_labels_and_no_rows(spark, labels):
    table = _labels(spark, labels)
    for df in (documents(spark, ["some text", None], [0, 1]), documents(spark, [])):
        machine = quality.fit_quality(df, table, F.lit(True))
        model = toxicity.fit_toxicity(df, table, F.lit(True))
        for score in (quality.quality_scorer(df, machine), toxicity.toxicity_scorer(df, model)):
            assert all(0 <= s <= 1 for s in _scores(df, score).values())
