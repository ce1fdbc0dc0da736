"""Importance resampling against a plain count of every run of words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sitewatch.llm import resampling
from sitewatch.llm.crc import crc32_of_spans
from tests.llm.corpus import ODD_TEXTS, clashing, documents, sentence


def test_checksums_equal_those_of_zlib():
    pick = random.Random(1)
    spans = [pick.randbytes(pick.choice([1, 2, 7, 63, 64, 65, 128, 129, 1000, 70_000])) for _ in range(300)]
    found = crc32_of_spans(np.frombuffer(b"".join(spans), np.uint8), np.array(list(map(len, spans))))
    assert found.tolist() == list(map(zlib.crc32, spans))


def _features(text, max_words, buckets):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    runs = (words[i : i + n] for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    return len(words), [zlib.crc32(b" ".join(run)) % buckets for run in runs]


@pytest.mark.parametrize(("max_words", "buckets"), [(1, 10_000), (3, 50)])
def test_drawn_documents_equal_a_plain_count(spark, max_words, buckets):
    texts = [*ODD_TEXTS, *(f"{sentence(i % 70, 5 + i)}, Ends.Without-space" for i in range(120))]
    target = [sentence(i, 30) for i in range(5)]
    df = clashing(documents(spark, texts)).repartition(5)
    rows = resampling.draw_like(df, documents(spark, target), percent=30, max_words=max_words, buckets=buckets).collect()
    found = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in rows}

    features = [_features(t, max_words, buckets) for t in texts]
    source = Counter(b for _, f in features for b in f)
    wanted = Counter(b for t in target for b in _features(t, max_words, buckets)[1])
    n, m = source.total() + buckets, wanted.total() + buckets
    expected, able = {}, []
    for i, (n_words, f) in enumerate(features):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * n / ((source[b] + 1) * m))) for b in f)
        uniform = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
        if n_words >= 20:
            able.append((-expected[i][2], i))
    for rank, (_, i) in enumerate(sorted(able)[: len(able) * 30 // 100], 1):
        expected[i][3] = rank
    assert found == {i: tuple(row) for i, row in expected.items()}


def test_texts_like_the_target_are_drawn(spark):
    like = sentence(1, 200).split()
    pick = random.Random(4)
    texts = [" ".join(pick.choices(like, k=40)) if i % 10 == 0 else sentence(1000 + i, 40) for i in range(200)]
    rows = resampling.draw_like(documents(spark, texts), documents(spark, [" ".join(like)] * 30)).where("rank IS NOT NULL").collect()
    assert {r["doc_id"] for r in rows} == set(range(0, 200, 10))


def test_null_and_repeated_keys_and_no_rows(spark):
    text = sentence(1)
    rows = resampling.draw_like(documents(spark, [text] * 5, [None, 3, 3, 1, None]), documents(spark, []), percent=100).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0) for r in rows)[:2] == [(0, 0), (0, 0)]
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert resampling.draw_like(documents(spark, []), documents(spark, [text])).count() == 0
