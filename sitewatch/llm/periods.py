"""Periodic runs: stretches of words that repeat themselves at a fixed distance.

A run of period q is at least 2q words long, so it holds an aligned block of B words, with
2B - 1 <= q < 4B - 1, that occurs again q words later. At each dyadic block size, all
blocks are compared with the words that follow at these distances: the sum of squared
differences, a convolution, is zero where a block occurs again. A number-theoretic
transform computes it in whole numbers modulo a prime. Each hit is then compared word by
word and extended both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitewatch.llm.text import mix64, sized_slices, utf8, word_blocks

MIN_WORDS = 12
#: 15 * 2**27 + 1, whose multiplicative group has 31 as a generator.
PRIME = 2013265921
GENERATOR = 31
#: Numbers transformed at once, which bounds memory and keeps them in the processor's cache.
AT_ONCE = 1 << 17

_P = np.uint64(PRIME)


def _remainder(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P


#: Powers of roots of unity by order and direction, kept for a worker's next texts.
_powers: dict[tuple[int, bool], np.ndarray] = {}


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of this order."""
    if (size, inverse) not in _powers:
        root = pow(GENERATOR, (PRIME - 1) // size * (PRIME - 2 if inverse else 1), PRIME)
        powers = np.ones(1, np.uint64)
        while len(powers) < size // 2:
            powers = np.concatenate([powers, _remainder(powers * np.uint64(pow(root, len(powers), PRIME)))])
        _powers[size, inverse] = powers
    return _powers[size, inverse]


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order; lengths are powers of two."""
    count, size = rows.shape
    half = size // 2
    while half:
        parts = rows.reshape(count, -1, 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1]
        total, difference = low + high, low + (_P - high)
        rows = np.empty_like(parts)
        rows[:, :, 0] = np.minimum(total, total - _P)
        rows[:, :, 1] = _remainder(difference * _roots(2 * half, False))
        half //= 2
    return rows.reshape(count, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    count, size = rows.shape
    half = 1
    while half < size:
        parts = rows.reshape(count, -1, 2, half)
        low, high = parts[:, :, 0], _remainder(parts[:, :, 1] * _roots(2 * half, True))
        total, difference = low + high, low + (_P - high)
        rows = np.empty_like(parts)
        rows[:, :, 0] = np.minimum(total, total - _P)
        rows[:, :, 1] = np.minimum(difference, difference - _P)
        half *= 2
    return _remainder(rows.reshape(count, size) * np.uint64(pow(size, PRIME - 2, PRIME)))


def block_hits(values: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of aligned blocks, and distances of 2B - 1 to 4B - 2 at which they occur again.

    ``values`` are below the prime. A few hits may be wrong, none is missing.
    """
    nearest, window, size = 2 * block - 1, 3 * block - 1, 4 * block
    blocks = -(-len(values) // block)
    padded = np.zeros(blocks * block + size + block, np.uint64)
    padded[: len(values)] = values
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_remainder(padded * padded))])
    slide = np.lib.stride_tricks.sliding_window_view
    starts, distances = [], []
    step = max(1, AT_ONCE // size)
    for at in range(0, blocks, step):
        first = np.arange(at, min(at + step, blocks)) * block
        own, following = np.zeros((2, len(first), size), np.uint64)
        own[:, :block] = slide(padded, block)[first, ::-1]
        following[:, :window] = slide(padded, window)[first + nearest]
        product = restore(_remainder(transform(own) * transform(following)))[:, block - 1 : window]
        sums = slide(squares, window + 1)[first + nearest]
        total = sums[:, block:] - sums[:, : -block] + (squares[first + block] - squares[first])[:, None]
        index, offset = np.nonzero(_remainder(total) == _remainder(2 * product))
        starts.append(first[index])
        distances.append(offset + nearest)
    return np.concatenate(starts), np.concatenate(distances)


def _agree(words: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many words in a row, from ``at`` on in steps of 1 or -1, equal the one ``distance`` later."""
    length = np.zeros(len(at), np.int64)
    active, width = np.arange(len(at)), 8
    while len(active):
        going = []
        for some in np.array_split(active, -(-len(active) * width // AT_ONCE)):
            here = (at[some] + step * length[some])[:, None] + step * np.arange(width)
            there = np.clip(here + distance[some, None], 0, len(words) - 1)
            same = words[np.clip(here, 0, len(words) - 1)] == words[there]
            same &= (here >= 0) & (here + distance[some, None] < len(words))
            whole = same.all(axis=1)
            length[some] += np.where(whole, width, same.argmin(axis=1))
            going.append(some[whole])
        active, width = np.concatenate(going), min(2 * width, AT_ONCE)
    return length


def _uncovered(runs: np.ndarray, size: int, starts: np.ndarray, distances: np.ndarray, block: int) -> np.ndarray:
    """False for hits within a known run whose period divides their distance."""
    reach = np.zeros(size, np.int64)
    np.maximum.at(reach, runs[:, 0], (runs[:, 0] + runs[:, 1]) * len(runs) + np.arange(len(runs)))
    furthest = np.maximum.accumulate(reach)[starts]
    period = runs[furthest % len(runs), 2]
    return (furthest // len(runs) < starts + distances + block) | (distances % period != 0)


def find_runs(words: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of at least ``least`` words, by start, then period.

    ``words`` are whole numbers from 0 that stand for words. Several texts can be searched
    at once if they share no number.
    """
    runs = np.zeros((0, 3), np.int64)
    if not len(words):
        return runs
    # A run holds no word that occurs only once.
    alone = np.flatnonzero(np.concatenate([[True], np.bincount(words)[words] == 1, [True]])) - 1
    begins, sizes = alone[:-1] + 1, np.diff(alone) - 1
    values = mix64(words.astype(np.uint64) + np.uint64(1)) % _P
    block = 1
    while (fitting := sizes >= max(least, 4 * block - 2)).any():
        length = sizes[fitting] + 1
        place = np.arange(length.sum()) + np.repeat(begins[fitting] - np.cumsum(length) + length, length)
        starts, distances = block_hits(np.append(values, 0)[place], block)
        starts = place[starts]
        inside = starts + distances + block <= len(words)
        starts, distances = starts[inside], distances[inside]
        if len(runs):
            new = _uncovered(runs, len(words), starts, distances, block)
            starts, distances = starts[new], distances[new]
        # Of blocks in a row at the same distance, the first one stands for all.
        order = np.lexsort([starts, distances])
        starts, distances = starts[order], distances[order]
        heads = np.ones(len(starts), bool)
        heads[1:] = (np.diff(starts) != block) | (np.diff(distances) != 0)
        right = _agree(words, starts[heads], distances[heads], 1)
        row = np.diff(np.append(np.flatnonzero(heads), len(starts)))
        if (wrong := right < row * block).any():
            # A hit in such a row was wrong, so each block is tried by itself.
            heads |= np.repeat(wrong, row)
            right = _agree(words, starts[heads], distances[heads], 1)
        starts, distances = starts[heads], distances[heads]
        left = _agree(words, starts - 1, distances, -1)
        found = np.stack([starts - left, left + right + distances, distances], axis=1)
        found = found[(right > 0) & (found[:, 1] >= np.maximum(least, 2 * distances))]
        runs = np.concatenate([runs, found])
        # The same stretch with a longer period repeats a run.
        runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
        runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
        block *= 2
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def number_words(text: bytes) -> np.ndarray:
    """A number for every word, from 0; equal words have equal numbers."""
    numbers: dict[bytes, int] = {}
    parts = [np.zeros(0, np.int64)]
    for words in word_blocks(text):
        for word in dict.fromkeys(words):
            numbers.setdefault(word, len(numbers))
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return np.concatenate(parts)


def _kept(text: bytes, dropped: np.ndarray | None) -> bytes:
    """The words that aren't dropped, joined by single spaces."""
    lines, at = [], 0
    for words in word_blocks(text):
        if dropped is not None:
            words, at = list(compress(words, ~dropped[at : at + len(words)])), at + len(words)
        if words:
            lines.append(b" ".join(words))
    return b" ".join(lines)


def periodic_runs(df: DataFrame, key: str = "doc_id", text: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """Per row the key, ``n_words``, its ``runs`` and its ``collapsed`` text.

    Words lie between ASCII white space; case counts. A run is a stretch of at least
    ``least`` words, and of two periods, that can't be extended; its period is the smallest
    one. ``runs`` lists ``start, length, period`` in words, by start, then period.
    ``collapsed`` keeps the first period of each run, unless another run repeats it, and
    all words outside of runs, joined by single spaces. A null or empty text has no words,
    no runs and an empty collapsed text. Null and repeated keys are treated like others.
    An empty table gives no rows; other columns are left out.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, 1):
            texts = [x.as_py() for x in batch.column(1)]
            numbers, next_number = [np.zeros(0, np.int64)], 0
            for x in texts:
                numbers.append(number_words(x) + next_number)
                next_number = int(numbers[-1].max(initial=next_number - 1)) + 1
            ends = np.cumsum([len(x) for x in numbers])
            runs = find_runs(np.concatenate(numbers), least)
            borders = np.searchsorted(runs[:, 0], ends)
            collapsed = []
            for i, x in enumerate(texts):
                own, dropped = runs[borders[i] : borders[i + 1]], None
                own[:, 0] -= ends[i]
                if len(own):
                    change = np.zeros(len(numbers[i + 1]) + 1, np.int64)
                    np.add.at(change, own[:, 0] + own[:, 2], 1)
                    np.add.at(change, own[:, 0] + own[:, 1], -1)
                    dropped = np.cumsum(change[:-1]) > 0
                collapsed.append(_kept(x, dropped))
            items = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(run_type))
            columns = [
                batch.column(0),
                pa.array(np.diff(ends)),
                pa.ListArray.from_arrays(pa.array(borders, pa.int32()), items),
                pa.array(collapsed, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "runs", "collapsed"])

    kind = dict(df.dtypes)[key]
    runs = "array<struct<start: long, length: long, period: long>>"
    found = df.select(key, utf8(text)).mapInArrow(described, f"key {kind}, n_words long, runs {runs}, collapsed binary")
    return found.selectExpr(f"key AS `{key}`", "n_words", "runs", "CAST(collapsed AS string) AS collapsed")
