"""Token ids of a corpus in ORC files, written and read stripe by stripe.

Files hold documents in key order. ORC stores the ids with integer run-length
encoding. Its row indexes and the Bloom filters on the key let readers skip stripes
and row groups, and several tasks can read the stripes of one file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitewatch.llm.text import utf8

#: Words whose ids a task remembers at most; the memory is emptied beyond it.
REMEMBERED_WORDS = 600_000
STRIPE_BYTES = 16 << 20
INDEX_ROWS = 1_000


def word_tokenizer_file() -> str:
    """The word-based vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Encodes texts to ids, held as little-endian unsigned 32-bit integers.

    The vocabulary never joins text across white space, so each distinct word is
    encoded once and texts are put together from their words.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        vocabulary_ids = self.tokenizer.get_vocab().items()
        self.ends = np.zeros(max(i for _, i in vocabulary_ids) + 1, bool)
        self.ends[[i for token, i in vocabulary_ids if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        """Add new words. Full stops and commas after letters are always a token of their own."""
        stems, ended, other = set(), [], []
        for word in words:
            stem = word.rstrip(b".,")
            if not (stem.isalpha() or stem.decode("utf-8", "replace").isalpha()):
                other.append(word)
            elif stem == word:
                stems.add(word)
            else:
                stems.add(stem)
                ended.append((word, stem, word[len(stem) :]))
        other += {mark for *_, mark in ended}
        plain = list(stems.difference(self.known))
        # Many words are encoded as one text. It is cut where words end, if each has one end.
        for start in range(0, len(plain), 1_000):
            part = plain[start : start + 1_000]
            ids = self._ids([b" ".join(part).decode("utf-8", "replace")])[0]
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) != len(part):
                other += part
                continue
            data, cuts = ids.tobytes(), [0, *(ends * 4).tolist()]
            self.known.update((word, data[a:b]) for word, a, b in zip(part, cuts, cuts[1:]))
        for start in range(0, len(other), 10_000):
            part = other[start : start + 10_000]
            self.known.update(zip(part, (x.tobytes() for x in self._ids([w.decode("utf-8", "replace") for w in part]))))
        self.known.update((word, self.known[stem] + self.known[mark]) for word, stem, mark in ended)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # Special tokens are case-sensitive, all other text is lower-cased anyway.
        split = [t.split() if b"<|" in t else t.lower().split() for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def load_vocabulary(spark: SparkSession, tokenizer_file: str):
    """The tokenizer's definition as a broadcast, so executors need no such file."""
    return spark.sparkContext.broadcast({"definition": Path(tokenizer_file).read_text()})


def text_encoder(vocabulary: dict) -> Callable[[list[bytes]], list[bytes]]:
    """The encoder of a loaded vocabulary. A worker keeps it, and its words, for its next tasks."""
    if "encoder" not in vocabulary:
        vocabulary["encoder"] = TextEncoder(vocabulary["definition"])
    return vocabulary["encoder"].encode


def write_token_files(
    df: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, end it with ``end_id`` and write all ids to ORC in key order.

    Columns: ``part`` and ``row`` (the order of files and of rows in them), the key,
    ``n_tokens`` and ``ids``. A null text is empty and holds the end id only. Rows
    with equal keys stay together, ordered by text; null keys come first. An empty
    table gives files without rows.
    """
    vocabulary = load_vocabulary(df.sparkSession, tokenizer_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary.value)
        end = np.array([end_id], "<u4").tobytes()
        row = 0
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                ids = [x + end for x in encode(batch.column(2).to_pylist())]
                lengths = np.array([len(x) // 4 for x in ids], np.int32)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                rows = pa.array(np.arange(row, row + len(ids)))
                row += len(ids)
                columns = [batch.column(0), rows, batch.column(1), pa.array(lengths), pa.ListArray.from_arrays(offsets, values)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "row", key, "n_tokens", "ids"])

    ordered = (
        df.select(F.col(key), utf8(text).alias("_text"))
        .repartitionByRange(F.col(key))
        .sortWithinPartitions(key, "_text")
        .select(F.spark_partition_id().alias("part"), key, "_text")
    )
    schema = f"part int, row long, `{key}` {dict(df.dtypes)[key]}, n_tokens int, ids array<int>"
    (
        ordered.mapInArrow(encoded, schema)
        .write.option("compression", "zstd")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", INDEX_ROWS)
        .option("orc.bloom.filter.columns", key)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The stored documents with ``start``, the number of ids in all documents before."""
    files = spark.read.orc(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    # One row per file, so a single ordered window suffices.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return files.join(F.broadcast(offsets), "part")


def token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per stored document ``start``, ``n_tokens`` and the CRC-32 of its ids."""

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))

    earlier = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    read = read_token_files(spark, path, key).select(
        "part", "row", key, "_offset", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32")
    )
    start = F.col("_offset") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return read.select(key, start.alias("start"), "n_tokens", "ids_crc32")
