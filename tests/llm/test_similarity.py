"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from sitewatch.llm import similarity
from sitewatch.llm.components import connected_components
from tests.llm.corpus import ODD_TEXTS, clashing, documents, sentence


def _all_pairs(texts):
    """Per text its set size and the smallest index that it reaches by links."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def _varied(pick):
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    shared = sentence(999, 60)
    for i in range(25):
        words = sentence(i, pick.choice([4, 5, 6, 30, 120])).split()
        for _ in range(pick.choice([1, 2, 6])):
            if pick.random() < 0.7:
                at = pick.randrange(len(words))
                words[at : at + 1] = pick.choice([[], ["changed"], [words[at], "added"]]) or ["gone"]
            texts.append(" ".join(words))
        texts.append(f"{shared} {' '.join(words)}")
    return texts


@pytest.mark.parametrize(("seed", "rounds", "counters"), [(1, 1, 1 << 20), (2, 3, 64)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, seed, rounds, counters):
    monkeypatch.setattr(similarity, "NEIGHBOUR_ROUNDS", rounds)
    monkeypatch.setattr(similarity, "COUNTERS", counters)
    monkeypatch.setattr(similarity, "PIECE", 1000)
    texts = _varied(random.Random(seed))
    found = similarity.near_duplicates(clashing(documents(spark, texts)).repartition(3))
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    assert rows == dict(enumerate(_all_pairs(texts)))


def test_a_chain_of_changes_is_one_group(spark):
    words = sentence(7, 100).split()
    texts = []
    for i in range(60):
        texts.append(" ".join(words))
        words[(i * 7) % 100] = f"new{i}"
    groups = {r["component_id"] for r in similarity.near_duplicates(documents(spark, texts)).collect()}
    assert groups == {0} == {g for _, g in _all_pairs(texts)}


def test_null_and_repeated_keys_and_no_rows(spark):
    text = sentence(1)
    found = similarity.near_duplicates(documents(spark, [text, text, text, "", None], [4, 4, None, 7, None]))
    assert sorted(map(str, found.select("doc_id", "component_id").collect())) == sorted(
        map(str, documents(spark, [""] * 5, [4, 4, None, 7, None]).select("doc_id", F.col("doc_id").alias("component_id")).collect())
    )
    assert similarity.near_duplicates(documents(spark, [])).count() == 0


def test_one_row_of_each_group_stays_whole(spark):
    text, near = sentence(1, 80), sentence(1, 80) + " end"
    df = documents(spark, [text, near, "other words", "other words", None, "", sentence(5), text], [3, 2, 9, 9, 5, 6, 2, None])
    kept = similarity.without_near_duplicates(df)
    assert kept.columns == df.columns
    texts = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sorted(texts, key=str) == sorted([(None, text), (9, "other words"), (5, None), (6, ""), (2, sentence(5))], key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 540)] + [(7, 7), (1, 0)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(101)} | {i: 500 for i in range(500, 540)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
