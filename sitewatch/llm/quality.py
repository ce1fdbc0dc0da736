"""Document quality from a factorisation machine.

Features are hashed words, and the structure of a text cut into steps: length, letters,
capitals, marks, digits, repeated words and lines. The machine adds a weight for every
feature and one for every pair of features, the inner product of two short vectors.
The sum over all pairs takes linear time: half of (the squared sum less the sum of
squares) of the vectors.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.text import shared_with_tasks, utf8

WORD_FEATURES = 1 << 14
STEPS = 12
MEASURES = 12
FACTORS = 8
#: Labelled rows that the machine learns from at most, picked by a hash of the key.
LABELLED_ROWS = 12_000
_LOWER, _UPPER, _DIGITS = (bytes(range(ord(a), ord(b) + 1)) for a, b in ("az", "AZ", "09"))
_HIGH = bytes(range(0x80, 0x100))
_BLANKS = b" \t\n\r\x0b\x0c"


def measures(text: bytes, words: list[bytes], distinct: Counter) -> list[float]:
    """Structure of a text as ``MEASURES`` numbers from 0 to 1."""
    size, n = len(text) or 1, len(words) or 1

    def share(characters: bytes) -> float:
        return 1 - len(text.translate(None, characters)) / size

    lines = text.split(b"\n")
    upper, lower, digits = share(_UPPER), share(_LOWER), share(_DIGITS)
    letters = upper + lower + share(_HIGH)
    twice = sum(a == b for a, b in zip(words, words[1:]))
    return [
        min(1.0, np.log1p(len(words)) / 12),
        upper / (letters or 1),
        digits,
        max(0.0, 1 - letters - digits - share(_BLANKS)),
        len(distinct) / n,
        max(distinct.values(), default=0) / n,
        1 - len(set(lines)) / len(lines),
        min(1.0, len(lines) / n),
        min(1.0, size / n / 20),
        twice / n,
        min(1.0, sum(not w[-1:].isalnum() and w[-1] < 0x80 for w in distinct) / (len(distinct) or 1)),
        sum(len(w) == 1 for w in distinct) / (len(distinct) or 1),
    ]


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's features. Words weigh one together."""
    words = text.lower().split()
    distinct = Counter(words)
    found = measures(text, words, distinct)
    hashed = np.fromiter((zlib.crc32(w) for w in distinct), np.int64, len(distinct)) % WORD_FEATURES
    steps = [WORD_FEATURES + i * STEPS + min(STEPS - 1, int(STEPS * x**0.5)) for i, x in enumerate(found)]
    values = np.full(len(hashed) + MEASURES, 0.3)
    values[: len(hashed)] = 1 / np.sqrt(len(hashed) or 1)
    return np.concatenate([hashed, np.array(steps, np.int64)]), values


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Probability of label 1, in time linear in the number of features."""
        vectors = self.factors[index] * value[:, None]
        pairs = 0.5 * (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum()
        return 1 / (1 + np.exp(-np.clip(self.bias + self.weights[index] @ value + pairs, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, seed: int = 7) -> FactorisationMachine:
    """Fit by mini-batches with per-weight step sizes (Adagrad). Rows without both labels give a constant."""
    random = np.random.default_rng(seed)
    size = WORD_FEATURES + MEASURES * STEPS
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    weights, factors = np.zeros(size), random.normal(0, 0.05, (size, FACTORS))
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(bias, weights, np.zeros_like(factors))
    seen_w, seen_f = np.full(size, 1e-3), np.full((size, FACTORS), 1e-3)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            index = np.concatenate([rows[i][0] for i in batch])
            value = np.concatenate([rows[i][1] for i in batch])
            starts = np.cumsum([0, *(len(rows[i][0]) for i in batch[:-1])])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            vectors = factors[index] * value[:, None]
            total = np.add.reduceat(vectors, starts)
            pairs = 0.5 * (total**2 - np.add.reduceat(vectors**2, starts)).sum(axis=1)
            raw = bias + np.add.reduceat(weights[index] * value, starts) + pairs
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]
            bias -= 0.05 * error.mean()
            slope = error[owner] * value / len(batch)
            used, at = np.unique(index, return_inverse=True)
            step_w = np.bincount(at, slope) + 1e-5 * weights[used]
            slopes_f = slope[:, None] * (total[owner] - vectors)
            step_f = np.stack([np.bincount(at, column) for column in slopes_f.T], axis=1) + 1e-4 * factors[used]
            seen_w[used] += step_w**2
            seen_f[used] += step_f**2
            weights[used] -= 0.1 * step_w / np.sqrt(seen_w[used])
            factors[used] -= 0.03 * step_f / np.sqrt(seen_f[used])
    return FactorisationMachine(bias, weights.astype(np.float32), factors.astype(np.float32))


def labelled_sample(df: DataFrame, labels: DataFrame, train: Column, label: str, rows: int, key: str, text: str) -> DataFrame:
    """Key, ``_label`` and text of at most ``rows`` labelled training keys, picked by a hash of the key."""
    usable = labels.where(train & F.col(label).isNotNull() & F.col(key).isNotNull())
    picked = usable.groupBy(key).agg(F.max(label).alias("_label")).orderBy(F.xxhash64(key), key).limit(rows)
    # The number of picked rows is bounded, so they can go to every task.
    return df.select(key, text).join(F.broadcast(picked), key)


def fit_quality(
    df: DataFrame, labels: DataFrame, train: Column, label: str = "quality", key: str = "doc_id", text: str = "text", rows: int = LABELLED_ROWS
) -> FactorisationMachine:
    """Learn from at most ``rows`` labelled texts where ``train`` holds for the label's row."""

    @F.pandas_udf("struct<index: binary, value: binary>")
    def extracted(texts: pd.Series) -> pd.DataFrame:
        found = [features(bytes(t)) for t in texts]
        return pd.DataFrame({"index": [i.astype("<i4").tobytes() for i, _ in found], "value": [v.astype("<f4").tobytes() for _, v in found]})

    sample = labelled_sample(df, labels, train, label, rows, key, text).select(key, "_label", extracted(utf8(text)).alias("x"))
    found = sorted(sample.select(key, "_label", "x.index", "x.value").collect(), key=lambda r: (r[0], bytes(r[2])))
    inputs = [(np.frombuffer(r[2], "<i4").astype(np.int64), np.frombuffer(r[3], "<f4").astype(np.float64)) for r in found]
    return fit(inputs, np.array([r[1] for r in found], np.float64))


def quality_scorer(df: DataFrame, model: FactorisationMachine) -> Callable[[Column], Column]:
    """A column function from UTF-8 bytes to a score from 0 to 1; an empty text has one too."""
    shared = shared_with_tasks(df.sparkSession, model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = shared()
        for texts in batches:
            yield pd.Series([float(machine.score(*features(bytes(t)))) for t in texts], dtype=float)

    return score
