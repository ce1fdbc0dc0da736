"""Padding-free-as-possible batches from optimal length buckets.

Every document of a bucket is padded to the bucket's longest one. Dynamic programming
over the corpus-wide histogram of lengths picks the bucket boundaries with the least
padding. Within a bucket, documents fill batches up to a budget of padded tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.llm.text import utf8
from sitewatch.llm.token_files import load_vocabulary, text_encoder

#: Rows whose order within a bucket one task works out.
ROWS_PER_RUN = 100_000


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` buckets with the least total padded length.

    ``lengths`` are distinct and ascending. ``best[i]`` is the least padded length of
    the first ``i`` of them; each round allows one bucket more. The last bucket of a
    longer range never starts earlier, so the middle one's start halves the search.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)])
    best = np.full(n + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(n_buckets, n)):
        cost, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        cost[0] = 0
        ranges = [(1, n, 0, n - 1)]
        while ranges:
            first, last, low, high = ranges.pop()
            if first > last:
                continue
            i = (first + last) // 2
            starts = slice(low, min(high, i - 1) + 1)
            options = best[starts] + (rows[i] - rows[starts]) * lengths[i - 1]
            at = int(np.argmin(options))
            cut[i], cost[i] = low + at, options[at]
            ranges += [(first, i - 1, low, low + at), (i + 1, last, low + at, high)]
        best = cost
        cuts.append(cut)
    bounds, end = [], n
    for cut in reversed(cuts):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(cut[end])
    return sorted(bounds)


def token_lengths(df: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of token ids of each text, with one for its end; a null text has one."""
    vocabulary = load_vocabulary(df.sparkSession, tokenizer_file)

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = text_encoder(vocabulary.value)
        for texts in batches:
            parts = [encode(list(texts[i : i + 1_000])) for i in range(0, len(texts), 1_000)]
            yield pd.Series([len(x) // 4 + 1 for part in parts for x in part], dtype="int64")

    return df.withColumn(name, lengths(utf8(text)))


def pack_batches(
    df: DataFrame, key: str = "doc_id", length: str = "n_tokens", n_buckets: int = 16, batch_tokens: int = 65_536
) -> DataFrame:
    """Put every row into a batch: ``bucket``, ``padded_length``, ``batch``, ``position``.

    A batch holds ``batch_tokens // padded_length`` rows of one bucket, at least one:
    a document longer than the budget is a batch of its own and never cut. ``batch``
    counts from 0 in its bucket, ``position`` from 0 in its batch. Null lengths count
    as 0. Repeated rows are packed each; an empty table stays empty. ``df`` is read
    three times and must return the same rows, so pass a stored table.
    """
    rows = df.select(key, F.coalesce(F.col(length), F.lit(0)).cast("long").alias("_length"))
    histogram = sorted(map(tuple, rows.groupBy("_length").count().collect()))
    if not histogram:
        histogram = [(0, 0)]
    lengths, counts = (np.array(x, np.int64) for x in zip(*histogram))
    bounds = optimal_boundaries(lengths, counts, n_buckets)
    bucket = F.lit(None).cast("int")
    for i in reversed(range(len(bounds))):
        bucket = F.when(F.col("_length") <= bounds[i], i).otherwise(bucket)
    runs = int(counts.sum()) // ROWS_PER_RUN + 1
    placed = rows.withColumn("bucket", bucket).withColumn("_run", F.pmod(F.xxhash64(key, "_length"), F.lit(runs)))
    # Buckets are split into runs of hashed rows; each run starts where the one before ends.
    sizes = placed.groupBy("bucket", "_run").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("bucket").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", "_run", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("bucket", "_run").orderBy("_length", key)
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1).join(starts, ["bucket", "_run"])
    padded = F.element_at(F.array(*map(F.lit, bounds)), F.col("bucket") + 1).cast("long")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(padded, F.lit(1))))
    place = F.col("_start") + F.col("_rank")
    return ranked.select(
        key,
        F.col("_length").alias("n_tokens"),
        "bucket",
        padded.alias("padded_length"),
        F.floor(place / per_batch).alias("batch"),
        (place % per_batch).alias("position"),
    )
