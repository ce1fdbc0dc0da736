"""Importance resampling: draw the documents that look most like a target collection.

Runs of consecutive words are hashed into buckets. A bucket's gain is the logarithm of how
much more often the target collection fills it than the documents do. A document's weight
is the sum of its gains. Seeded Gumbel noise turns the highest scores into a random draw
without replacement, in which likelihood follows weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.crc import crc32_of_spans
from sitewatch.llm.text import sized_slices, utf8
from sitewatch.sources.sinks import write_table

BUCKETS = 10_000
#: Gains and noise are whole thousandths.
UNIT = 1000

#: ASCII letters, lower-cased, digits and non-ASCII bytes; zero for what parts words.
_WORD_BYTES = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def word_features(texts: pa.BinaryArray, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and the buckets of all runs of 1 to ``max_words`` words with their text's index.

    The second result has the rows ``index, bucket``.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = _WORD_BYTES[data]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    data = data[inside]
    # Where words begin once everything between them is gone.
    at = starts - np.searchsorted(np.flatnonzero(~inside), starts)
    lengths = np.diff(np.append(at, len(data)))
    of = np.searchsorted(offsets, starts, side="right") - 1
    words = np.bincount(of, minlength=len(texts))
    found = [np.stack([of, crc32_of_spans(data, lengths) % buckets])] if len(starts) else []
    if max_words > 1 and len(starts):
        spaced = np.insert(data, at[1:], 0x20)
        at = at + np.arange(len(at))
        for size in range(2, max_words + 1):
            for first in range(size):
                # Runs that start ``size`` words apart don't overlap.
                run = np.arange(first, len(starts) - size + 1, size)
                run = run[of[run] == of[run + size - 1]]
                if len(run):
                    low, long = at[run], at[run + size - 1] + lengths[run + size - 1] - at[run]
                    place = np.arange(long.sum()) + np.repeat(low - np.cumsum(long) + long, long)
                    found.append(np.stack([of[run], crc32_of_spans(spaced[place], long) % buckets]))
    return words, np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)


def bucket_counts(df: DataFrame, text: str, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in sized_slices(batches, 0):
            counts += np.bincount(word_features(batch.column(0), max_words, buckets)[1][1], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "features"])

    per_task = df.select(utf8(text)).mapInArrow(counted, "bucket long, features long")
    out = np.zeros(buckets, np.int64)
    for bucket, features in per_task.groupBy("bucket").agg(F.sum("features")).collect():
        out[bucket] = features
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed shares in both collections, in whole units."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    ratios = ((int(t) + 1) * (all_source + n) / ((int(s) + 1) * (all_target + n)) for s, t in zip(source, target))
    return np.array([math.floor(UNIT * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(df: DataFrame, key: str, text: str, gains: np.ndarray, max_words: int) -> DataFrame:
    """Per row ``key, n_words, n_features`` and ``weight``, the sum of its features' gains."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, 1):
            words, (of, buckets) = word_features(batch.column(1), max_words, len(gains))
            weights = np.zeros(batch.num_rows, np.int64)
            np.add.at(weights, of, gains[buckets])
            columns = [batch.column(0), pa.array(words), pa.array(np.bincount(of, minlength=batch.num_rows)), pa.array(weights)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "n_features", "weight"])

    kind = dict(df.dtypes)[key]
    return df.select(key, utf8(text)).mapInArrow(weighed, f"key {kind}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in whole units that depends on the seed and the key as text only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-UNIT * F.log(-F.log(uniform)))


def number_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``, from 0 in the given order over all rows, without one task for all.

    Rows are dealt out by ranges of the order and numbered within their range. Only the
    size of each range is gathered.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = write_table(spark, dealt.withColumn("_place", F.monotonically_increasing_id()), "ranges")
    range_of, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = sorted(map(tuple, dealt.groupBy(range_of).count().collect()))
    first, starts = 0, []
    for part, rows in sizes:
        starts.append((part, first))
        first += rows
    # One row for each range, so at most as many as shuffle partitions.
    ranges = spark.createDataFrame(starts, "_range long, _first long")
    numbered = dealt.withColumn("_range", range_of).join(F.broadcast(ranges), "_range")
    return numbered.withColumn("position", F.col("_first") + place).drop("_place", "_range", "_first")


def draw_like(
    df: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the texts with ``min_words`` words, those like ``target`` more likely.

    Returns for every row the key, ``n_features``, ``weight``, ``score`` and ``rank``: from
    1 by highest score, then smallest key, and null for rows that aren't drawn. A null text
    is empty; a text without words has no features and weight 0. A row with a null key has
    no score and isn't drawn. Repeated rows count and are drawn like others. An empty table
    gives no rows; an empty ``target`` prefers rare words. Other columns are left out.
    ``df`` is read twice and must return the same rows.
    """
    gains = bucket_gains(bucket_counts(df, text, max_words, buckets), bucket_counts(target, text, max_words, buckets))
    scored = weigh(df, key, text, gains, max_words).withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed))
    able = F.col("key").isNotNull() & (F.col("n_words") >= min_words)
    ranked = number_rows(scored.withColumn("_able", able), F.desc("_able"), F.desc("score"), F.col("key"))
    drawn = ranked.where("_able").count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))
