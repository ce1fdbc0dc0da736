"""Exact top-k inner products from a bit-sliced index.

Vectors are quantised to integers. A block of rows stores one bitmap per dimension
and bit. A query adds these slices, weighted by its own components, with bitmap
arithmetic: carry-save adders turn three bitmaps of one weight into one of that weight
and one of the next, until one bitmap per bit of the score is left. The best rows are
then picked from the most significant slice downward. Rows that tie at the boundary
are resolved by their ids, and the few picked rows get their exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of an index block, and queries that meet a block together.
BLOCK_ROWS = 16_384
QUERY_ROWS = 128


def quantise(vectors: pd.Series, scale: int) -> np.ndarray:
    """Vectors as rows of floor(scale * component); shorter ones end in zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = np.floor(scale * np.asarray(v, np.float64))
    return out


class SlicedBlock:
    """The bitmaps of one block. Rows are in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        self.low = self.values.min(axis=0)
        shifted = self.values - self.low
        self.bits = max(1, int(shifted.max(initial=0)).bit_length())
        self.slices = np.stack([_bitmap((shifted >> b & 1).T) for b in range(self.bits)], axis=1)
        self.all = _bitmap(np.ones((1, len(ids)), np.int64))[0]

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of every row's score less the block's constant, least bit first.

        Negative components use inverted slices, so that only sums are needed.
        """
        by_weight: dict[int, list[np.ndarray]] = {}
        for bit in range(int(np.abs(query).max(initial=0)).bit_length()):
            set_here = np.abs(query) >> bit & 1 == 1
            plus, minus = self.slices[set_here & (query > 0)], self.slices[set_here & (query < 0)]
            for b in range(self.bits):
                by_weight.setdefault(bit + b, []).extend((plus[:, b], ~minus[:, b]))
        out, weight, carried = [], 0, np.zeros((0, len(self.all)), np.uint64)
        while weight in by_weight or len(carried):
            column, carries = np.concatenate([carried, *by_weight.get(weight, [])]), []
            while len(column) > 2:
                a, b, c = (column[i : len(column) // 3 * 3 : 3] for i in range(3))
                either = a ^ b
                carries.append(a & b | c & either)
                column = np.concatenate([either ^ c, column[len(column) // 3 * 3 :]])
            if len(column) == 2:
                carries.append(column[:1] & column[1:])
                column = column[:1] ^ column[1:]
            out.append(column[0] if len(column) else np.zeros_like(self.all))
            carried = np.concatenate(carries) if carries else carried[:0]
            weight += 1
        return out

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but those with id ``own``; ties to smaller ids."""
        query = np.pad(query, (0, max(0, self.values.shape[1] - len(query))))[: self.values.shape[1]]
        lo, hi = np.searchsorted(self.ids, [own, own + 1])
        open_rows = self.all.copy()
        for row in range(lo, hi):
            open_rows[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        chosen = np.zeros_like(open_rows)
        for bitmap in reversed(self.score_slices(query)):
            ones = open_rows & bitmap
            n = int(np.bitwise_count(chosen | ones).sum())
            if n > k:
                open_rows = ones
            else:
                chosen, open_rows = chosen | ones, open_rows & ~bitmap
        rows = _rows(chosen)
        rows = np.concatenate([rows, _rows(open_rows)[: k - len(rows)]])
        return self.ids[rows], self.values[rows] @ query


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Rows of zeros and ones packed into 64-bit words, the first row in the lowest bit."""
    packed = np.packbits(np.ascontiguousarray(bits, np.uint8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _packed(prefix: str, scale: int, most: int):
    """Partitions of (id, vector) rows as packs of at most ``most`` quantised rows."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []

        def packs(rows: pd.DataFrame) -> pd.DataFrame:
            ints = quantise(rows["vector"], scale)
            columns = {"ids": rows["id"].to_numpy(np.int64).tobytes(), "width": ints.shape[1], "values": ints.tobytes()}
            return pd.DataFrame([{"_block": int(rows["_block"].iloc[0])} | {f"{prefix}_{k}": v for k, v in columns.items()}])

        for frame in frames:
            kept.append(frame)
            while sum(map(len, kept)) >= most:
                rows = pd.concat(kept)
                yield packs(rows.iloc[:most])
                kept = [rows.iloc[most:]]
        if sum(map(len, kept)):
            yield packs(pd.concat(kept))

    return pack


def top_inner_products(
    df: DataFrame, is_query, k: int, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query`` holds.

    Returns ``query_id, rank, <key>, score``, ranks from 1, ties to the smaller id.
    A row is no candidate for its own id. Rows whose id or vector is null, or whose
    vector holds a null or non-finite component, take no part. Missing components
    of shorter vectors count as 0. Copies of a row are candidates each, but one query.
    An empty table gives no rows. Scores must fit into 63 bits.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = usable.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    queries = usable.where(is_query).groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    layout = "_block long, {0}_ids binary, {0}_width int, {0}_values binary"
    blocks = (
        rows.repartition(n_blocks)
        .withColumn("_block", F.spark_partition_id())
        .mapInPandas(_packed("row", scale, BLOCK_ROWS), layout.format("row"))
    )
    # Every pack of queries goes to every block: a stated query set against all rows.
    packs = (
        queries.withColumn("_block", F.lit(0))
        .mapInPandas(_packed("query", scale, QUERY_ROWS), layout.format("query"))
        .withColumn("_block", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")))
    )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, block_ids = None, None
        for frame in frames:
            for pair in frame.itertuples():
                if pair.row_ids != block_ids:
                    block_ids, ids = pair.row_ids, np.frombuffer(pair.row_ids, np.int64)
                    block = SlicedBlock(ids, np.frombuffer(pair.row_values, np.int64).reshape(len(ids), pair.row_width))
                ids = np.frombuffer(pair.query_ids, np.int64)
                found = []
                for own, query in zip(ids, np.frombuffer(pair.query_values, np.int64).reshape(len(ids), pair.query_width)):
                    others, scores = block.best(query, int(own), k)
                    found.append(pd.DataFrame({"query_id": own, "id": others, "score": scores}))
                yield pd.concat(found)

    partial = blocks.join(packs, "_block").mapInPandas(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
