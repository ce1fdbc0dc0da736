"""Ordered per-key sequences split into balanced, contiguous chunks.

Most features of a sensor series are defined over the rows of one station in
time order: fills, lags, trailing row windows, running state.  Written as a
plain ``Window.partitionBy('station_id')`` each of them puts a whole station in
one task, and one busy station can carry a large share of all readings.

``KeyedSequence`` removes that bottleneck.  It range-partitions the rows on
``(key, order...)`` so every partition (a *chunk*) holds a contiguous slice of
the global order and has about the same size whatever the key skew, even when
many rows share one timestamp.  A chunk is then processed with ordinary window
functions partitioned by ``(key, chunk)``, and what crosses chunk borders goes
through small per-chunk summary tables:

* positions: the number of rows of the key in earlier chunks (``offsets``);
* carries: the last non-null value before a chunk, the first one after it, or
  any other fold over earlier chunks (``summary`` plus a window over it);
* halos: copies of the last ``H`` rows before a chunk, for trailing windows of
  at most ``H + 1`` rows (``with_halo``).

The number of chunks grows with the rows, so a task's sorts and windows need the
same memory however long the table is.

The chunked rows are written once, as a table bucketed by ``(key, chunk)`` in
the reliable checkpoint folder.  That fixes the chunk assignment (range
boundaries come from sampling) and cuts the lineage like a checkpoint, so lost
executors re-read stored rows; unlike a checkpoint, the bucketed read keeps the
hash partitioning on ``(key, chunk)``, so later window passes and chunk summaries
run without another exchange of the rows.  Halo copies are added to the same
table, so windows that need them run without one too.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitewatch.session import checkpoint_dir, scratch_path

CHUNK = "_chunk"
LIDX = "_lidx"
HALO = "_halo"
COUNT = "_n"
OFFSET = "_offset"
POS = "_pos"

# A summary table of at most this many rows is broadcast; beyond it the join
# falls back to a shuffle of the summary side only.
SUMMARY_BROADCAST_ROWS = 2_000_000

# Rows that a chunk holds at most, about.
CHUNK_ROWS = 250_000


def chunk_count(rows: DataFrame) -> int:
    """Partitions for these rows, so that a task's memory doesn't grow with the table."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(rows.count() / CHUNK_ROWS))


def size_checked_broadcast(df: DataFrame, max_rows: int = SUMMARY_BROADCAST_ROWS) -> DataFrame:
    """Materialise a small derived table and broadcast it only if it is small.

    The table is checkpointed first, so counting it and joining it read the
    same stored rows instead of recomputing it twice.
    """
    checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def store_chunked(df: DataFrame, key: str, partitions: int) -> str:
    """Write chunked rows as a table bucketed by ``(key, chunk)``, and return its name.

    The rows should already be hash-partitioned on ``(key, chunk)`` into
    ``partitions`` partitions, so every task writes exactly one bucket file.
    The table lives under the session's checkpoint folder and is registered
    under a unique name in the session catalog, which is where the bucket
    layout is recorded.
    """
    spark = df.sparkSession
    name = f"sitewatch_chunks_{uuid.uuid4().hex}"
    own = df.withColumn(HALO, F.lit(0))
    own.write.bucketBy(partitions, key, CHUNK).option("path", scratch_path(spark, name)).saveAsTable(name)
    return name


class KeyedSequence:
    """Rows of many keyed series, totally ordered within each key, in chunks.

    ``table`` is the stored table of the rows. Its column ``_halo`` is 0 for the rows
    themselves, and the lookback for copies made for it.
    """

    def __init__(self, spark: SparkSession, table: str, key: str, order: Sequence[str], partitions: int):
        self.spark = spark
        self.table = table
        self.rows = spark.table(table).filter(F.col(HALO) == 0).drop(HALO)
        self.key = key
        self.order = list(order)
        self.partitions = partitions
        self._offsets: DataFrame | None = None
        self._lookbacks: set[int] = set()

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        *,
        distinct_on: str | None = None,
        num_chunks: int | None = None,
    ) -> KeyedSequence:
        """Chunk ``df`` by ``(key, *order)``.

        ``order`` must be a total order within a key (end it with a unique id).
        With ``distinct_on``, exact copies that share the whole sort key are
        kept once; they are adjacent after the sort, so no extra shuffle runs.
        """
        spark = df.sparkSession
        checkpoint_dir(spark)
        parts = num_chunks or chunk_count(df)
        sort_cols = [F.col(key)] + [F.col(c) for c in order]
        ranged = df.repartitionByRange(parts, *sort_cols).withColumn(
            CHUNK, F.spark_partition_id()
        )
        hashed = ranged.repartition(parts, key, CHUNK)
        w = Window.partitionBy(key, CHUNK).orderBy(*order)
        if distinct_on is not None:
            prev = F.col("_prev_id")
            hashed = (
                hashed.withColumn("_prev_id", F.lag(distinct_on).over(w))
                .filter(prev.isNull() | (prev != F.col(distinct_on)))
                .drop("_prev_id")
            )
        rows = hashed.withColumn(LIDX, F.row_number().over(w))
        return cls(spark, store_chunked(rows, key, parts), key, order, parts)

    # ------------------------------------------------------------------ windows
    def chunk_window(self) -> Window:
        """Rows of one key inside one chunk, in sequence order."""
        return Window.partitionBy(self.key, CHUNK).orderBy(*self.order)

    def reverse_chunk_window(self) -> Window:
        """Rows of one key inside one chunk, newest first.

        Frames that look ahead are written as running frames over this order:
        Spark evaluates a running frame in one pass, but recomputes a frame
        that ends at 'unbounded following' for every row.
        """
        return Window.partitionBy(self.key, CHUNK).orderBy(*[F.col(c).desc() for c in self.order])

    def summary_window(self) -> Window:
        """Chunk summaries of one key, in chunk order."""
        return Window.partitionBy(self.key).orderBy(CHUNK)

    # ---------------------------------------------------------------- summaries
    def summary(self, *aggs: Column, source: DataFrame | None = None) -> DataFrame:
        """Per ``(key, chunk)``: row count, offset and the given aggregates.

        The aggregation runs on the chunked partitioning, so it adds no shuffle
        of the rows; only the small result is exchanged for the offset window.
        """
        src = self.rows if source is None else source
        s = src.groupBy(self.key, CHUNK).agg(F.count(F.lit(1)).alias(COUNT), *aggs)
        before = self.summary_window().rowsBetween(Window.unboundedPreceding, -1)
        return s.withColumn(OFFSET, F.coalesce(F.sum(COUNT).over(before), F.lit(0)))

    @property
    def offsets(self) -> DataFrame:
        if self._offsets is None:
            self._offsets = size_checked_broadcast(self.summary())
        return self._offsets

    def with_positions(self) -> DataFrame:
        """Rows with ``_pos``, the 0-based position of the row within its key."""
        off = self.offsets.select(self.key, CHUNK, OFFSET)
        return self.rows.join(off, [self.key, CHUNK]).withColumn(
            POS, F.col(OFFSET) + F.col(LIDX) - F.lit(1)
        ).drop(OFFSET)

    # -------------------------------------------------------------------- halos
    def with_halo(self, lookback: int) -> DataFrame:
        """Rows plus copies of the ``lookback`` rows that precede each chunk.

        Copies carry ``_halo = true`` and the chunk they are copied into. They
        are added to the stored table, so a window partitioned by ``(key, chunk)``
        needs no exchange.  A chunk shorter than ``lookback`` rows is handled:
        the rows may come from several earlier chunks.
        """
        if lookback not in self._lookbacks:
            self._store_halo(lookback)
            self._lookbacks.add(lookback)
        rows = self.spark.table(self.table).filter(F.col(HALO).isin(0, lookback))
        return rows.withColumn(HALO, F.col(HALO) != 0)

    def _store_halo(self, lookback: int) -> None:
        key = self.key
        off = self.offsets
        prev = F.collect_list(F.struct(F.col(CHUNK).alias("c"), F.col(OFFSET).alias("o"), F.col(COUNT).alias("n")))
        prev = prev.over(self.summary_window().rowsBetween(-lookback, -1))
        pairs = off.select(
            key,
            F.col(CHUNK).alias("_target"),
            F.col(OFFSET).alias("_target_offset"),
            prev.alias("_prev"),
        ).select(
            key,
            "_target",
            "_target_offset",
            F.explode(
                F.filter("_prev", lambda p: p["o"] + p["n"] > F.col("_target_offset") - F.lit(lookback))
            ).alias("_src"),
        ).select(
            key,
            "_target",
            "_target_offset",
            F.col("_src.c").alias(CHUNK),
            F.col("_src.o").alias("_src_offset"),
            F.col("_src.n").alias("_src_n"),
        )
        pairs = size_checked_broadcast(pairs)
        halo = (
            self.rows.join(pairs, [key, CHUNK])
            .filter(F.col(LIDX) > F.col("_src_n") - F.lit(lookback))
            .filter(
                F.col("_src_offset") + F.col(LIDX) - F.lit(1)
                >= F.col("_target_offset") - F.lit(lookback)
            )
            .withColumn(LIDX, F.col("_src_offset") + F.col(LIDX) - F.col("_target_offset") - F.lit(1))
            .withColumn(CHUNK, F.col("_target"))
            .drop("_target", "_target_offset", "_src_offset", "_src_n")
            .withColumn(HALO, F.lit(lookback))
            .repartition(self.partitions, key, CHUNK)
        )
        halo.select(*self.spark.table(self.table).columns).write.insertInto(self.table)

    # ------------------------------------------------------------------ carries
    def carries(
        self,
        last: Sequence[str] = (),
        first: Sequence[str] = (),
        very_first: Sequence[str] = (),
        last_non_zero: Sequence[str] = (),
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Per chunk, values carried across chunk borders, in one summary pass.

        ``_before_<c>``: last non-null ``c`` of the key in earlier chunks;
        ``_after_<c>``: first non-null ``c`` in later chunks;
        ``_first_<c>``: first non-null ``c`` of the key in any chunk;
        ``_before_nz_<c>``: last non-null, non-zero ``c`` in earlier chunks.
        """
        src = self.rows if source is None else source
        lidx = F.col(LIDX)
        aggs = []
        for c in last:
            aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), lidx)).alias(f"_l_{c}"))
        for c in {**dict.fromkeys(first), **dict.fromkeys(very_first)}:
            aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), lidx)).alias(f"_f_{c}"))
        for c in last_non_zero:
            ok = F.col(c).isNotNull() & (F.col(c) != 0)
            aggs.append(F.max_by(F.col(c), F.when(ok, lidx)).alias(f"_lnz_{c}"))
        s = self.summary(*aggs, source=src)
        before = self.summary_window().rowsBetween(Window.unboundedPreceding, -1)
        after = Window.partitionBy(self.key).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
        cols = [self.key, CHUNK]
        cols += [F.last(f"_l_{c}", ignorenulls=True).over(before).alias(f"_before_{c}") for c in last]
        cols += [F.last(f"_f_{c}", ignorenulls=True).over(after).alias(f"_after_{c}") for c in first]
        whole = self.summary_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        cols += [F.first(f"_f_{c}", ignorenulls=True).over(whole).alias(f"_first_{c}") for c in very_first]
        cols += [
            F.last(f"_lnz_{c}", ignorenulls=True).over(before).alias(f"_before_nz_{c}")
            for c in last_non_zero
        ]
        return s.select(*cols)

    def derive(self, rows: DataFrame) -> KeyedSequence:
        """A sequence with the same chunks over rows computed chunk by chunk.

        ``rows`` must hold the same rows as this sequence, with its key, chunk
        and ``_lidx`` columns, so the chunk offsets carry over; it is stored
        bucketed like the original rows, so later passes read it directly.
        The sequence's own rows are stored already.
        """
        if rows is self.rows:
            return self
        table = store_chunked(rows, self.key, self.partitions)
        out = KeyedSequence(self.spark, table, self.key, self.order, self.partitions)
        out._offsets = self._offsets
        return out
