"""Small document tables for tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Column names that operators use for their own intermediate results.
CLASHING = ("_text", "_row", "_key", "_rank", "_cell", "_position", "_label", "_length", "word", "node", "n", "key", "part", "score")

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "one two three four",
    "Ünïcode wörds, 漢字 and an emoji \U0001f600 here",
    "null \x00 byte and\x0bvertical tab",
    "x" * 50_000,
    "many words " * 20_000,
]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Documents with the given texts, numbered from 0 unless ``ids`` are given."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def clashing(df: DataFrame) -> DataFrame:
    """The same rows with more columns, named like an operator's own."""
    return df.withColumns({name: F.lit("extra") for name in CLASHING})


def sentence(seed: int, words: int = 40) -> str:
    """Invented prose that repeats with the seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnoprstuvw", k=pick.randint(2, 8))) for _ in range(words))
