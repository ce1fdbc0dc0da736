"""Shards of equal size from the hash ring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewatch.llm.sharding import CELLS, assign_shards, place_cells
from tests.llm.corpus import ODD_TEXTS, clashing, documents, sentence


def _placed(df):
    return [(r["shard"], r["slot"]) for r in df.collect()]


def test_row_counts_differ_by_one_and_slots_have_no_gaps(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS, *(sentence(i) for i in range(83))]
    rows = _placed(assign_shards(clashing(documents(spark, texts)), "doc_id", 7))
    assert len(rows) == len(texts)
    counts = np.bincount([s for s, _ in rows], minlength=7)
    assert counts.max() - counts.min() <= 1
    assert sorted(rows) == [(s, i) for s in range(7) for i in range(counts[s])]


def test_other_columns_stay_as_they_were(spark):
    df = clashing(documents(spark, ["a", "b"]))
    back = assign_shards(df, "doc_id", 3).drop("shard", "slot")
    assert sorted(back.collect()) == sorted(df.collect())


def test_rows_of_one_key_and_of_null_keys_are_spread(spark):
    texts = [str(i) for i in range(60)]
    rows = _placed(assign_shards(documents(spark, texts, [5] * 30 + [None] * 30), "doc_id", 4))
    assert len(set(rows)) == 60
    assert np.bincount([s for s, _ in rows]).tolist() == [15] * 4


def test_an_empty_table_stays_empty(spark):
    found = assign_shards(documents(spark, []), "doc_id", 4)
    assert found.count() == 0 and {"shard", "slot"} <= set(found.columns)


@pytest.mark.parametrize("slack", [0.1, 0.5])
def test_few_rows_move_when_a_shard_is_added(slack):
    counts = np.random.default_rng(3).poisson(2, CELLS)
    before, after = (place_cells(counts, n, slack=slack) for n in (16, 17))
    bound = int(np.ceil(counts.sum() * (1 + slack) / 16))
    assert (before["_hi"] - before["_lo"]).groupby(before["_shard"]).sum().max() <= bound

    def homes(pieces):
        shard = {}
        for cell, lo, hi, s in pieces[["_of", "_lo", "_hi", "_shard"]].itertuples(index=False):
            shard.update({(cell, rank): s for rank in range(lo, hi)})
        return shard

    old, new = homes(before), homes(after)
    assert len(old) == counts.sum()
    assert sum(old[k] != new[k] for k in old) / len(old) < 0.3


def test_equal_input_gives_equal_shards(spark):
    df = documents(spark, [sentence(i) for i in range(50)])
    first, second = (assign_shards(d, "doc_id", 5).select("doc_id", "shard", "slot") for d in (df, df.orderBy(F.desc("doc_id"))))
    assert sorted(first.collect()) == sorted(second.collect())
