"""Length buckets and token-budget batches."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from sitewatch.llm import packing
from sitewatch.llm.token_files import word_tokenizer_file
from tests.llm.corpus import documents


def _padded(lengths, counts, bounds):
    return sum(c * min(b for b in bounds if b >= x) for x, c in zip(lengths, counts))


def test_boundaries_are_the_best_of_all():
    random = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.sort(random.choice(100, 8, replace=False)) + 1
        counts = random.integers(1, 50, 8)
        for n in (1, 2, 3, 9):
            bounds = packing.optimal_boundaries(lengths, counts, n)
            options = [(*c, lengths[-1]) for k in range(min(n, 8)) for c in combinations(lengths[:-1], k)]
            assert len(bounds) <= n and bounds[-1] == lengths[-1]
            assert _padded(lengths, counts, bounds) == min(_padded(lengths, counts, o) for o in options)


def test_every_row_gets_a_place_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_RUN", 50)
    random = np.random.default_rng(4)
    lengths = [*map(int, random.lognormal(5, 1.5, 400)), None, 0, 1, 1, 90_000]
    rows = [(i % 300, n, "x") for i, n in enumerate(lengths)]
    df = spark.createDataFrame(rows, "doc_id long, n_tokens long, batch string")
    found = packing.pack_batches(df, n_buckets=6, batch_tokens=4_096).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in found) == sorted((i, n or 0) for i, n, _ in rows)
    batches = defaultdict(list)
    for r in found:
        assert r["n_tokens"] <= r["padded_length"]
        batches[r["bucket"], r["batch"]].append((r["position"], r["padded_length"]))
    for places in batches.values():
        assert sorted(p for p, _ in places) == list(range(len(places)))
        assert len(places) == 1 or sum(n for _, n in places) <= 4_096
    for bucket in {b for b, _ in batches}:
        numbers = sorted(n for b, n in batches if b == bucket)
        assert numbers == list(range(len(numbers)))
        assert len({len(batches[bucket, n]) for n in numbers[:-1]}) <= 1


def test_long_rows_are_padded_to_the_longest_of_their_bucket(spark):
    lengths = [*range(1_001, 1_300, 7), 5_003, 5_011, 70_001]
    df = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n_tokens long")
    found = packing.pack_batches(df, n_buckets=5).collect()
    longest = defaultdict(int)
    for r in found:
        longest[r["bucket"]] = max(longest[r["bucket"]], r["n_tokens"])
    assert len(longest) == 5 and all(r["padded_length"] == longest[r["bucket"]] for r in found)


def test_no_rows(spark):
    assert packing.pack_batches(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_lengths_count_the_end(spark):
    df = packing.token_lengths(documents(spark, [None, "", "the", "the the"]), word_tokenizer_file())
    assert [r["n_tokens"] for r in df.orderBy("doc_id").collect()] == [1, 1, 2, 3]
