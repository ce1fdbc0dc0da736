"""Benchmark passages in documents, found with a few edits allowed.

Test items are cut into overlapping passages. A passage that occurs with at most k edits
contains one of its k + 1 pieces unchanged. One Aho-Corasick pass over a document finds
all piece hits, and Myers' bit-parallel edit distance checks the text around each hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.text import utf8

#: Characters of a passage, and characters for each edit that it allows.
PASSAGE, PER_EDIT = 48, 12
#: Items with fewer characters are found only unchanged and as whole words. They say too
#: little to drop a document for.
LEAST_CHARACTERS = 24
#: Characters of test items that share one automaton. More items take more passes.
BLOCK_CHARACTERS = 2_000_000


def normalised(text: bytes) -> str:
    """ASCII-lower-cased text with single spaces, so that layout doesn't hide a leak."""
    return b" ".join(bytes(text).lower().split()).decode("utf-8", "replace")


def passages(item: str) -> list[str]:
    """Evenly spaced passages of an item, each half covered by the next."""
    extra = len(item) - PASSAGE
    if extra <= 0:
        return [item]
    steps = -(-extra * 2 // PASSAGE)
    return [item[extra * i // steps :][:PASSAGE] for i in range(steps + 1)]


def edits_within(pattern: str, text: str) -> int:
    """Fewest edits between ``pattern`` and any part of ``text`` (Myers' algorithm).

    The differences down a column of the distance table are held as two bit vectors,
    one for steps up and one for steps down.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    ones, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = ones, 0, len(pattern)
    least = distance
    for c in text:
        match = places.get(c, 0)
        zero = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | ~(zero | up) & ones, up & zero
        distance += bool(right_up & last) - bool(right_down & last)
        least = min(least, distance)
        right_up, right_down = right_up << 1 & ones, right_down << 1 & ones
        up, down = right_down | ~(zero | right_up) & ones, right_up & zero
    return least


def piece_automaton(items: list[tuple[int, str]]) -> ahocorasick.Automaton | None:
    """An automaton from each piece to the (item, passage, place in it) that hold it."""
    pieces: dict[str, list] = {}
    for item, text in items:
        for passage in dict.fromkeys(passages(text)):
            parts = max(1, len(passage) // PER_EDIT)
            cuts = [len(passage) * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(passage[start:end], []).append((item, passage, start))
    if not pieces:
        return None
    automaton = ahocorasick.Automaton()
    for piece, where in pieces.items():
        automaton.add_word(piece, (len(piece), where))
    automaton.make_automaton()
    return automaton


def _whole_words(text: str, start: int, end: int) -> bool:
    return not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum()


def leaks(text: str, automaton: ahocorasick.Automaton) -> dict[int, tuple[int, int, int]]:
    """Per item found: passages found, fewest edits and place of the first, in characters."""
    found: dict[tuple[int, str], tuple[int, int]] = {}
    tried = set()
    for end, (length, where) in automaton.iter(text):
        for item, passage, offset in where:
            start = end + 1 - length - offset
            if (item, passage) in found or (passage, start) in tried:
                continue
            if len(passage) < LEAST_CHARACTERS and not _whole_words(text, start, end + 1):
                continue
            budget = max(1, len(passage) // PER_EDIT) - 1
            if text.startswith(passage, max(start, 0)):
                edits = 0
            else:
                edits = edits_within(passage, text[max(0, start - budget) : max(0, start) + len(passage) + budget])
            if edits <= budget:
                found[item, passage] = (edits, max(0, start))
            else:
                tried.add((passage, start))
    out: dict[int, tuple[int, int, int]] = {}
    for (item, _), (edits, at) in found.items():
        n, least, first = out.get(item, (0, edits, at))
        out[item] = (n + 1, min(least, edits), min(first, at))
    return out


def item_blocks(items: DataFrame, item: str = "item_id", text: str = "text", least: int = 1) -> Iterator[list[tuple[int, str]]]:
    """Test items of at least ``least`` characters in blocks of bounded size, without null or repeated ones."""
    block, size = [], 0
    for number, content in items.select(item, utf8(text)).where(F.col(item).isNotNull()).distinct().toLocalIterator():
        content = normalised(content)
        if len(content) < least:
            continue
        if size + len(content) > BLOCK_CHARACTERS and block:
            yield block
            block, size = [], 0
        block.append((number, content))
        size += len(content)
    yield block


def leak_finder(df: DataFrame, block: list[tuple[int, str]]) -> Callable[[Column], Column]:
    """A column function from UTF-8 bytes to the leaks of one block of test items."""
    shared = df.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf("array<struct<item: long, passages: int, edits: int, at: long>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = piece_automaton(shared.value)
        for texts in batches:
            found = [leaks(normalised(t), automaton) if automaton else {} for t in texts]
            yield pd.Series([[{"item": i, "passages": n, "edits": e, "at": at} for i, (n, e, at) in sorted(x.items())] for x in found])

    return find


def find_leaks(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with every test item that it quotes.

    Returns the key, ``item_id``, ``passages`` (how many of the item's passages occur),
    ``edits`` (fewest in a passage) and ``at`` (character where the first one starts in
    the normalised text). Items under ``LEAST_CHARACTERS`` must occur unchanged, as whole
    words. Null and empty texts quote nothing. Repeated rows each get
    their rows. Without items, or without documents, there are no rows.
    """
    parts = []
    for block in item_blocks(items):
        rows = df.select(key, F.explode(leak_finder(df, block)(utf8(text))).alias("_leak"))
        parts.append(rows.select(key, F.col("_leak.item").alias("item_id"), "_leak.passages", "_leak.edits", "_leak.at"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def without_leaks(df: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df``, with all columns, that quote no test item of ``LEAST_CHARACTERS`` or more."""
    for block in item_blocks(items, least=LEAST_CHARACTERS):
        df = df.where(F.size(leak_finder(df, block)(utf8(text))) == 0)
    return df
