"""Toxicity of texts whose insults may be disguised.

Writers hide words behind look-alike characters ("1d10t"), spacing ("i d i o t"), inner
marks ("i.d.i.o.t") and repetition ("idiooot"), or tie them to others ("total-idiot").
That is a noisy channel: each disguised word becomes a lattice of letters it may stand for, and a Viterbi search picks the path
that is likeliest under a character trigram model of the corpus. It searches twice, as a
mark that is no letter means nothing or a word border. Restored and plain words are then
looked up in a lexicon of word beginnings learnt from labelled texts. Neighbours that
only make a word of the lexicon together ("id iot") count as that word, unless clean
texts hold them too.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.quality import labelled_sample
from sitewatch.llm.text import shared_with_tasks, utf8
from sitewatch.sources.sinks import write_table

#: Letters that digits and marks may stand for. Marks may also mean nothing.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou",
}
#: Log probabilities of the channel: a letter was replaced, a mark was put in.
SUBSTITUTION, INSERTION = -1.0, -6.0
#: Symbols of the character model: word border, a to z, and any other letter.
SYMBOLS = 28
_SYMBOL_OF = bytes(b - 96 if 97 <= b <= 122 else 27 if b >= 0x80 else 0 for b in range(256))
_SPACED = re.compile(rb"(?<!\S)[!-~](?:\s+[!-~]){2,}(?!\S)")
_DISGUISE = re.compile(r"[\W\d_]|(.)\1\1")
_EDGE = re.compile(r"^[^\w@$!|+(€£]+|[^\w@$(€£]+$|^([^\w])\1\1+|([^\w])\2\2+$")

LABELLED_ROWS = 16_000
#: Word beginnings of these lengths in characters count as signs, besides whole words.
BEGINNINGS = range(3, 10)
#: A beginning is no sign if a longer one covers this share of its toxic texts: insults
#: that start with "mor" say nothing about "more" if they all are "moron".
COVERED = 0.8
#: A sign must occur in so many labelled toxic texts.
LEAST_TEXTS = 4
SIGNS = 100_000
#: Letters that may follow a word of the lexicon that was split by gaps, as in a plural.
ENDING = 3
REMEMBERED_WORDS = 200_000


def character_model(df: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each symbol after the two before it, counted over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for x in batch.column(0):
                s = np.frombuffer(b"\0\0" + x.as_py().lower().translate(_SYMBOL_OF) + b"\0", np.uint8).astype(np.int64)
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    counts = np.zeros(SYMBOLS**3)
    for code, n in df.select(utf8(text)).mapInArrow(counted, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        counts[code] = n
    return smoothed(counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS))


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Trigram log probabilities that fall back on pairs and single symbols."""
    single = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + SYMBOLS)
    pairs = counts.sum(axis=0)
    double = (pairs + 20 * single) / (pairs.sum(axis=1, keepdims=True) + 20)
    return np.log((counts + 20 * double[None]) / (counts.sum(axis=2, keepdims=True) + 20))


class Restorer:
    """Finds the likeliest plain words behind a disguised one."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def plain(self, word: str, mark: str = "") -> str:
        """The word without edge marks; restored if marks, digits or repeats are left in it.

        ``mark`` is what a mark means that stands for no letter: nothing, or a space.
        """
        word = _EDGE.sub("", word)
        if not _DISGUISE.search(word) or not any(c.isalpha() for c in word):
            return word
        return self.decode(word, mark)

    def decode(self, word: str, mark: str = "") -> str:
        """Viterbi search through the lattice of letters; states are the last two symbols."""
        best = {(0, 0): (0.0, "")}
        for run in re.finditer(r"(.)\1*", word):
            letter, times = run[1], len(run[0])
            if letter.isalpha():
                options = [(letter, 0.0)] + [(letter * 2, 0.0)] * (times > 1)
            else:
                options = [(x * n, SUBSTITUTION) for x in LOOKALIKES.get(letter, "") for n in range(1, min(times, 2) + 1)]
                if not letter.isdigit():
                    options.append((mark, INSERTION))
            after: dict = {}
            for state, (score, path) in best.items():
                for letters, cost in options:
                    now, (a, b) = score + cost, state
                    for x in letters:
                        symbol = ord(x) - 96 if "a" <= x <= "z" else 0 if x == " " else 27
                        now, a, b = now + self.model[a][b][symbol], b, symbol
                    if now > after.get((a, b), (-math.inf,))[0]:
                        after[a, b] = (now, path + letters)
            best = after
        return max((score + self.model[a][b][0], path) for (a, b), (score, path) in best.items())[1]

    def readings(self, word: bytes) -> tuple[str, list[str]]:
        """The plain word if marks in it mean nothing, and the plain words if they are borders."""
        text = word.decode("utf-8", "replace")
        whole = self.plain(text)
        return whole, [whole] if whole in text else self.plain(text, " ").split()

    def spelled(self, text: bytes) -> set[str]:
        """Plain letters of all runs of single characters in a lower-cased text."""
        return {self.plain(re.sub(r"\s", "", m.decode())) for m in set(_SPACED.findall(text))}

    def sequences(self, text: bytes) -> list[Sequence[str]]:
        """Plain words in their order in the text, and the letters of runs of single characters."""
        text = text.lower()
        words = text.split()
        parts = {w: self.readings(w)[1] for w in set(words)}
        return [[p for w in words for p in parts[w]], *self.spelled(text)]

    def words(self, text: bytes) -> set[str]:
        """All distinct plain words; runs of single characters are one word."""
        text = text.lower()
        found = self.spelled(text)
        for word in set(text.split()):
            whole, parts = self.readings(word)
            found.update((whole, *parts))
        return found


def signs(word: str) -> list[str]:
    """What may mark a word: itself, ended by a space, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


class SplitWords:
    """Finds whole words of a lexicon that gaps or marks have split into parts."""

    def __init__(self, lexicon: Iterable[str]):
        self.whole = {s[:-1] for s in lexicon if s.endswith(" ")}
        self.starts = {w[:n] for w in self.whole for n in range(1, len(w) + 1)}

    def find(self, parts: Sequence[str]) -> set[str]:
        """Signs of words made of two or more neighbouring parts; the last may add an ending."""
        starts, found = self.starts, set()
        for i in [i for i, (a, b) in enumerate(pairwise(parts)) if a in starts and a + b[:1] in starts]:
            word = parts[i]
            for k in range(i + 1, len(parts)):
                begun, word = len(word), word + parts[k]
                ends = range(max(begun + 1, len(word) - ENDING), len(word) + 1)
                found.update(word[:n] + " " for n in ends if word[:n] in self.whole)
                if word not in starts:
                    break
        return found


@dataclass(frozen=True)
class ToxicityModel:
    characters: np.ndarray
    lexicon: dict[str, float]
    #: Weights of the lexicon's whole words where they are split.
    split: dict[str, float]
    weights: np.ndarray

    def evidence(self) -> Callable[[bytes], list[float]]:
        """A function from a text to its strongest signs; it remembers words it has met."""
        restorer, lexicon = Restorer(self.characters), self.lexicon
        split = SplitWords(self.split)
        weights: dict[bytes, float] = {}
        parts: dict[bytes, list[str]] = {}

        def weight(*words: str) -> float:
            return max(lexicon.get(s, 0.0) for w in words for s in signs(w))

        def find(text: bytes) -> list[float]:
            if len(weights) > REMEMBERED_WORDS:
                weights.clear()
                parts.clear()
            text = text.lower()
            words = text.split()
            distinct = set(words)
            for word in distinct:
                if word not in weights:
                    whole, parts[word] = restorer.readings(word)
                    weights[word] = weight(whole, *parts[word])
            spelled = restorer.spelled(text)
            joined = split.find(list(chain.from_iterable(map(parts.__getitem__, words)))).union(*map(split.find, spelled))
            found = [*map(weights.__getitem__, distinct), *map(weight, spelled), *map(self.split.__getitem__, joined)]
            top = heapq.nlargest(3, filter(None, found))
            return [1.0, *top, *[0.0] * (3 - len(top))]

        return find


def telling_signs(toxic_texts: dict[str, int]) -> set[str]:
    """The signs without those beginnings that only repeat what a longer one says."""
    longer: Counter[str] = Counter()
    for sign, n in toxic_texts.items():
        if not sign.endswith(" "):
            longer[sign[:-1]] = max(longer[sign[:-1]], n)
    return {s for s, n in toxic_texts.items() if s.endswith(" ") or longer[s] < COVERED * n}


def lexicon_weights(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Log odds, less one standard error, of each sign that is likelier in toxic texts.

    ``counts`` has the columns ``sign``, ``toxic`` and ``clean``: texts that hold it.
    """
    odds = np.log((counts["toxic"] + 0.5) / (toxic + 1)) - np.log((counts["clean"] + 0.5) / (clean + 1))
    error = np.sqrt(1 / (counts["toxic"] + 0.5) + 1 / (counts["clean"] + 0.5))
    sure = (odds - error).to_numpy()
    return {s: float(x) for s, x in zip(counts["sign"], sure) if x > 1}


def fit_logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, inputs.T @ (p - labels) + 0.1 * weights)
    return weights


def fit_toxicity(
    df: DataFrame, labels: DataFrame, train: Column, label: str = "toxic", key: str = "doc_id", text: str = "text", rows: int = LABELLED_ROWS
) -> ToxicityModel:
    """Learn from at most ``rows`` labelled texts where ``train`` holds for the label's row.

    The character model covers all texts. The lexicon's signs are counted in two halves
    of the sample, so that the final weights come from signs found in the other half.
    Without labelled toxic texts every score is low.
    """
    spark = df.sparkSession
    characters = character_model(df, text)
    sample = labelled_sample(df, labels, train, label, rows, key, text).select(
        F.pmod(F.xxhash64(key), F.lit(2)).alias("half"), (F.col("_label") > 0).alias("toxic"), utf8(text).alias("text")
    )
    sample = write_table(spark, sample, "labelled-texts")

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, counts = Restorer(characters), Counter()
        for frame in frames:
            for half, toxic, content in frame.itertuples(index=False):
                found = {s for w in restorer.words(bytes(content)) for s in signs(w)}
                counts.update((s, half, toxic) for s in found)
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["sign", "half", "toxic", "n"])

    def texts(half: int, toxic: bool) -> Column:
        return F.coalesce(F.sum(F.when((F.col("half") == half) & (F.col("toxic") == toxic), F.col("n"))), F.lit(0))

    columns = [f"{name}_{half}" for half in (0, 1) for name in ("toxic", "clean")]

    def by_sign(count: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> DataFrame:
        signs_found = sample.mapInPandas(count, "sign string, half long, toxic boolean, n long").groupBy("sign")
        return signs_found.agg(*(texts(int(c[-1]), c.startswith("toxic")).alias(c) for c in columns))

    counts = by_sign(counted)
    often = counts.where(F.col("toxic_0") + F.col("toxic_1") >= LEAST_TEXTS)
    found = often.orderBy(F.desc(F.col("toxic_0") + F.col("toxic_1")), "sign").limit(SIGNS).toPandas()
    telling = telling_signs(dict(zip(found["sign"], found["toxic_0"] + found["toxic_1"])))
    found = found[found["sign"].isin(telling)]
    sizes = {(h, t): n for h, t, n in sample.groupBy("half", "toxic").count().collect()}

    def lexicon(counts: pd.DataFrame, *halves: int) -> dict[str, float]:
        chosen = pd.DataFrame({"sign": counts["sign"]})
        for name in ("toxic", "clean"):
            chosen[name] = sum(counts[f"{name}_{h}"] for h in halves)
        return lexicon_weights(chosen, *(sum(sizes.get((h, t), 0) for h in halves) for t in (True, False)))

    whole = found[found["sign"].str.endswith(" ")]
    usable = {s for halves in ((0,), (1,), (0, 1)) for s in lexicon(whole, *halves)}

    def counted_split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer, split, counts = Restorer(characters), SplitWords(usable), Counter()
        for frame in frames:
            for half, toxic, content in frame.itertuples(index=False):
                counts.update((s, half, toxic) for s in set().union(*map(split.find, restorer.sequences(bytes(content)))))
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["sign", "half", "toxic", "n"])

    # Neighbours in clean texts that make a word by chance lower its weight where it is split.
    split_too = pd.concat([whole, by_sign(counted_split).toPandas()]).groupby("sign", as_index=False)[columns].sum()

    def model(weights: np.ndarray, *halves: int) -> ToxicityModel:
        return ToxicityModel(characters, lexicon(found, *halves), lexicon(split_too, *halves), weights)

    others = [model(np.zeros(4), 1 - half) for half in (0, 1)]

    def weighed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = [other.evidence() for other in others]
        for frame in frames:
            inputs = [find[half](bytes(content)) for half, content in zip(frame["half"], frame["text"])]
            yield pd.DataFrame({"toxic": frame["toxic"].astype(float), "inputs": inputs})

    rows_seen = sample.mapInPandas(weighed, "toxic double, inputs array<double>").orderBy("toxic", "inputs").collect()
    inputs = np.array([r[1] for r in rows_seen]).reshape(-1, 4)
    return model(fit_logistic(inputs, np.array([r[0] for r in rows_seen])), 0, 1)


def toxicity_scorer(df: DataFrame, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from UTF-8 bytes to a toxicity from 0 to 1; an empty text has one too."""
    shared = shared_with_tasks(df.sparkSession, model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        received = shared()
        find, weights = received.evidence(), received.weights
        for texts in batches:
            raw = np.array([find(bytes(t)) for t in texts]).reshape(-1, 4) @ weights
            yield pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    return score
