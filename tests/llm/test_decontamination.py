"""Test items quoted in documents, with and without edits."""

import random

import pytest

from sitewatch.llm import decontamination
from tests.llm.corpus import ODD_TEXTS, clashing, documents, sentence


def _items(spark, texts, ids=None):
    return spark.createDataFrame(list(zip(ids or range(100, 100 + len(texts)), texts)), "item_id long, text string")


def _fewest_edits(pattern, text):
    """Edit distance to the best part of a text, by the plain table."""
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        before, row = row, [0]
        for i, p in enumerate(pattern, 1):
            row.append(min(before[i] + 1, row[-1] + 1, before[i - 1] + (p != c)))
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_equals_the_plain_table():
    pick = random.Random(3)
    for _ in range(300):
        pattern, text = ("".join(pick.choices("abc", k=pick.randint(n, 70))) for n in (1, 0))
        assert decontamination.edits_within(pattern, text) == _fewest_edits(pattern, text)


def _edited(text, pick, every):
    """The text with one changed, lost or added letter in so many."""
    out = list(text)
    for at in range(every // 2, len(out), every):
        out[at] = pick.choice(["", "#", out[at] + "#"])
    return "".join(out)


@pytest.mark.parametrize("block", [200, 2_000_000])
def test_finds_quotes_and_leaves_other_texts_alone(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
    pick = random.Random(4)
    items = [sentence(i, 25) for i in range(12)]
    quotes = [
        f"{sentence(50)} {items[0].upper()} {sentence(51)}",
        f"{sentence(52)}\n{items[1].replace(' ', '  ')}",
        _edited(items[2], pick, 20),
        f"{items[3]} {sentence(53)} {items[4]}",
        items[5][:90] + sentence(54),
    ]
    clean = [*(sentence(i, 200) for i in range(200, 260)), items[6][:20], *ODD_TEXTS]
    df = clashing(documents(spark, [*quotes, *clean]))
    table = _items(spark, [*items, None, "", "too short", items[0]], [*range(100, 112), 120, 121, 122, None])
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(df, table).collect()}
    assert set(found) == {(0, 100), (1, 101), (2, 102), (3, 103), (3, 104), (4, 105)}
    assert found[0, 100]["edits"] == 0 and found[0, 100]["at"] == len(sentence(50)) + 1
    assert found[2, 102]["edits"] > 0
    kept = decontamination.without_leaks(df, table)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(len(quotes), len(quotes) + len(clean)))


def test_no_items_no_rows_and_repeated_rows(spark):
    item = sentence(1, 30)
    df = documents(spark, [item, item, None], [1, 1, None])
    assert decontamination.find_leaks(df, _items(spark, [])).count() == 0
    assert decontamination.without_leaks(df, _items(spark, [])).count() == 3
    assert [r["doc_id"] for r in decontamination.find_leaks(df, _items(spark, [item])).collect()] == [1, 1]
    assert decontamination.find_leaks(documents(spark, []), _items(spark, [item])).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Who said: is it so? Nobody.", "this is it someone", "is it  SO", "a cat", "a category"]
    items = _items(spark, ["is it so", "a cat", "?"])
    df = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(df, items).collect()}
    assert found == {(0, 100), (2, 100), (3, 101)}
    assert decontamination.without_leaks(df, items).count() == len(texts)
