"""The bit-sliced index against plain inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewatch.llm import topk


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")


def _brute_force(rows, is_query, k, scale):
    usable = [(i, np.floor(scale * np.array(v, np.float32).astype(np.float64)).astype(int)) for i, v, _ in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v in usable)
    usable = [(i, np.pad(v, (0, width - len(v)))) for i, v in usable]
    out = []
    for q, query in {i: v for i, v in usable if is_query(i)}.items():
        best = sorted((-int(v @ query), i) for i, v in usable if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [64, 16_384])
def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(1)
    rows = [(i, random.integers(-3, 4, 6).astype(float).tolist(), "x") for i in range(300)]
    rows += [(400, None, "x"), (401, [1.0, None], "x"), (402, [float("nan")] * 6, "x"), (403, [float("inf")] * 6, "x")]
    rows += [(None, [1.0] * 6, "x"), (410, [], "x"), (420, [2.0, -2.0], "x"), (430, [0.0] * 6, "x")]
    found = topk.top_inner_products(_table(spark, rows), F.col("vec_id") % 10 == 0, k=10, scale=8)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, lambda i: i % 10 == 0, 10, 8)


def test_fewer_rows_than_asked_for_and_none(spark):
    rows = [(0, [1.0, 2.0], "x"), (1, [3.0, 4.0], "x")]
    found = topk.top_inner_products(_table(spark, rows), F.lit(True), k=10, scale=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 11), (1, 1, 0, 11)]
    assert topk.top_inner_products(_table(spark, []), F.lit(True), k=10).count() == 0
