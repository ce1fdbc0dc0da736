"""Periodic runs against a search of every period in every text."""

import random

import numpy as np
import pytest

from sitewatch.llm import periods
from tests.llm.corpus import ODD_TEXTS, clashing, documents, sentence


def _every_period(words, least=12):
    """Stretches that keep a period, tried from the shortest period on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive(pick):
    words = [pick.randrange(pick.choice([1, 2, 3, 20, 500])) for _ in range(pick.choice([0, 1, 11, 12, 13, 60, 250]))]
    for _ in range(pick.randrange(4) if len(words) > 20 else 0):
        start, period = pick.randrange(len(words)), pick.randrange(1, len(words) // 3)
        for i in range(start + period, min(len(words), start + pick.randrange(1, 4 * period + 1))):
            words[i] = words[i - period]
    return words


def test_runs_equal_those_of_every_period():
    pick = random.Random(3)
    for _ in range(300):
        words = _repetitive(pick)
        assert list(map(tuple, periods.find_runs(np.array(words, np.int64)).tolist())) == _every_period(words)


def test_wrong_hits_of_the_transform_change_nothing(monkeypatch):
    exact = periods.block_hits

    def with_wrong_hits(values, block):
        starts, distances = exact(values, block)
        every = np.arange(0, len(values), block)
        more = np.full(len(every), 3 * block - 1)
        both = np.unique(np.stack([np.append(starts, every), np.append(distances, more)]), axis=1)
        return both[0], both[1]

    monkeypatch.setattr(periods, "block_hits", with_wrong_hits)
    test_runs_equal_those_of_every_period()


@pytest.mark.parametrize("size", [2, 8, 64])
def test_transform_multiplies_polynomials(size):
    rows = np.random.default_rng(size).integers(0, periods.PRIME, (2, 3, size), dtype=np.uint64)
    product = periods.restore(periods.transform(rows[0]) * periods.transform(rows[1]) % np.uint64(periods.PRIME))
    for a, b, c in zip(*rows.tolist(), product.tolist()):
        assert c == [sum(a[i] * b[(k - i) % size] for i in range(size)) % periods.PRIME for k in range(size)]


def test_documents_keep_the_first_period_of_each_run(spark):
    line = "please read this line again "
    texts = [*ODD_TEXTS, f"Start {line * 4}end", sentence(2, 300), f"{sentence(3, 30)}\n{sentence(3, 30)}", "a a b " * 5 + "a " * 30]
    rows = periods.periodic_runs(clashing(documents(spark, texts)).repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        found = _every_period(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(r) for r in row["runs"]] == found and row["n_words"] == len(words)
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        assert row["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_null_and_repeated_keys_and_no_rows(spark):
    text = "one two three " * 6
    rows = periods.periodic_runs(documents(spark, [text, text, None], [None, 4, 4])).collect()
    assert sorted((r["doc_id"] or 0, len(r["runs"])) for r in rows) == [(0, 1), (4, 0), (4, 1)]
    assert periods.periodic_runs(documents(spark, [])).count() == 0
