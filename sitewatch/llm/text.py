"""Words and hashes of UTF-8 text, shared by the corpus operators."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Everything but ASCII letters, digits and non-ASCII bytes becomes a space.
_ALNUM = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)

_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def utf8(column: str) -> Column:
    """The UTF-8 bytes of a text column; a null text is empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def spaced_words(text: bytes) -> list[bytes]:
    """ASCII-lower-cased words between ASCII white space (0x20, 0x09 to 0x0D)."""
    return bytes(text).lower().split()


def alnum_words(text: bytes) -> list[bytes]:
    """ASCII-lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return bytes(text).translate(_ALNUM).lower().split()


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_batches(frames: Iterator, rows: int) -> Iterator:
    """Cut the pandas frames of a partition into frames of at most ``rows`` rows."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start : start + rows]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into ones of at most ``rows`` rows, which bounds a task's memory."""
    for batch in batches:
        for start in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(start, rows)


def training_rows(df: DataFrame, key: str, folds: int, held: int) -> Column:
    """True for rows whose key, as text, isn't in the held-out fold."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)) != held


def sized_slices(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a binary column holds ``size`` bytes or one row at most."""
    for batch in batches:
        if not batch.num_rows:
            yield batch
            continue
        lengths = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        start = 0
        while start < len(ends):
            before = ends[start] - lengths[start]
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def word_blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Words between ASCII white space in turn, in lists that hold about ``size`` bytes."""
    start = 0
    while start < len(text):
        found = _WHITE_SPACE.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end].split()
        start = end


def shared_with_tasks(spark: SparkSession, value: object) -> Callable[[], object]:
    """A function that gives tasks a copy of ``value``, which may belong to a class of this package.

    Its code is sent along, so executors need not have the package installed.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)
