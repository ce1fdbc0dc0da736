"""Fingerprint groups against a comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from sitewatch.llm import simhash
from tests.llm.corpus import ODD_TEXTS, clashing, documents, sentence


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """The smallest index that each fingerprint reaches over links."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(1)
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for i in range(30):
        words = sentence(i, pick.choice([3, 4, 5, 40, 400])).split()
        for _ in range(pick.choice([1, 3, 8])):
            texts.append(" ".join(words))
            words[pick.randrange(len(words))] = "changed"
    rows = simhash.near_duplicates(clashing(documents(spark, texts)).repartition(3)).collect()
    prints = list(map(_fingerprint, texts))
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(_groups(prints)))


def test_a_long_text_has_the_fingerprint_of_all_its_pieces(monkeypatch):
    text = sentence(5, 500)
    pieces = simhash.word_blocks
    monkeypatch.setattr(simhash, "word_blocks", lambda text: pieces(text, 10))
    for words in (0, 1, 3, 4, 5, 500):
        part = " ".join(text.split()[:words])
        assert simhash.fingerprint(part.encode()) % (1 << 64) == _fingerprint(part)


def _signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def test_close_fingerprints_agree_on_a_chain():
    pick = random.Random(2)
    masks = simhash.chain_masks()
    for _ in range(20_000):
        difference = sum(1 << b for b in pick.sample(range(64), pick.randrange(5)))
        fits = [not difference & key and (difference & four).bit_count() <= 1 and (difference & seven).bit_count() <= 2 for key, four, seven in masks]
        assert any(fits)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_crowded_fingerprints_are_grouped_like_all_pairs(spark, monkeypatch, seed):
    """Fingerprints around a few centres, so that most join keys are shared by many."""
    pick = random.Random(seed)
    centres = [pick.getrandbits(64) for _ in range(3)]
    prints = []
    for _ in range(400):
        prints.append(pick.choice(centres) ^ sum(1 << b for b in pick.sample(range(64), pick.choice([0, 1, 3, 5, 7]))))
    monkeypatch.setattr(simhash, "HOT_COPIES", 5)
    monkeypatch.setattr(simhash, "fingerprints", lambda df, key, text: df.select(F.col(key).alias("key"), F.col(text).alias("node")))
    df = spark.createDataFrame([(i, _signed(p)) for i, p in enumerate(prints)], "doc_id long, text long")
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(df).collect()}
    assert found == dict(enumerate(_groups(prints)))


def test_null_and_repeated_keys_and_no_rows(spark):
    text = sentence(1)
    rows = simhash.near_duplicates(documents(spark, [text, text, text, "", None], [4, 4, None, 9, 7])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (4, 4), (4, 4), (7, 7), (9, 7)]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
