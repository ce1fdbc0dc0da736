"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Keys and virtual nodes hash onto one ring. A key belongs to the next virtual node
clockwise. A shard that has reached its bound takes no more keys: they go on
clockwise to the next virtual node of a shard with room. So loads are bounded by
construction, and a change in the number of shards moves few keys.

The ring has a fixed number of cells. Only the row count of each cell reaches the
driver, which walks the ring once and cuts the cells into pieces, each with its
shard and first slot. Rows then find their piece by cell and rank.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 16
CELLS = 1 << RING_BITS


def ring_nodes(n_shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all virtual nodes in clockwise order, and the shard of each."""
    nodes = sorted(
        (int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big"), s)
        for s in range(n_shards)
        for v in range(virtual_nodes)
    )
    return np.array([h >> (64 - RING_BITS) for h, _ in nodes]), np.array([s for _, s in nodes])


def shard_bounds(total: int, n_shards: int, slack: float) -> list[int]:
    """Most rows of each shard. Without slack they add up to ``total`` exactly."""
    if slack > 0:
        return [int(np.ceil(total * (1 + slack) / n_shards))] * n_shards
    return [total // n_shards + (s < total % n_shards) for s in range(n_shards)]


def place_cells(
    counts: np.ndarray, n_shards: int, virtual_nodes: int = 64, slack: float = 0.0
) -> pd.DataFrame:
    """Cut the ring's cells into pieces of cell, lowest and end rank, shard and first slot.

    Ranks from the lowest to before the end form a piece. Cells fill their own shard
    first; what overflows then moves on clockwise, in ring order.
    """
    where, owner = ring_nodes(n_shards, virtual_nodes)
    room = shard_bounds(int(counts.sum()), n_shards, slack)
    used = [0] * n_shards
    home = np.searchsorted(where, np.arange(len(counts))) % len(where)
    waiting = [(int(c), 0, int(counts[c]), int(home[c])) for c in np.flatnonzero(counts)]
    pieces = []
    while waiting:
        overflow = []
        for cell, lo, hi, node in waiting:
            shard = int(owner[node])
            take = min(hi - lo, room[shard] - used[shard])
            if take:
                pieces.append((cell, lo, lo + take, shard, used[shard]))
                used[shard] += take
            if lo + take < hi:
                overflow.append((cell, lo + take, hi, (node + 1) % len(owner)))
        waiting = overflow
    return pd.DataFrame(pieces, columns=["_of", "_lo", "_hi", "_shard", "_first"]).astype("int64")


def assign_shards(
    df: DataFrame, key: str, n_shards: int, virtual_nodes: int = 64, slack: float = 0.0
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) to every row.

    Without ``slack`` row counts differ by one at most; with it a shard holds up
    to ``1 + slack`` times the mean, and fewer keys move when shards are added.
    Rows with a null key are spread by their other columns. Equal keys share a
    ring position and rank by their other columns. An empty table stays empty.
    Columns named ``shard`` or ``slot`` are replaced. ``df`` must return the same
    rows when it is read twice.
    """
    df = df.drop("shard", "slot")
    rows = df.select(F.struct("*").alias("_row"), F.col(key).alias("_key"))
    hashed = [f"_row.{c}" for c, kind in df.dtypes if not kind.startswith(("map", "variant"))]
    position = F.when(F.col("_key").isNull(), F.xxhash64(*hashed)).otherwise(F.xxhash64("_key"))
    placed = rows.withColumn("_position", position).withColumn(
        "_cell", F.shiftrightunsigned("_position", 64 - RING_BITS)
    )
    counts = np.zeros(CELLS, np.int64)
    for cell, n in placed.groupBy("_cell").count().collect():
        counts[cell] = n
    if not counts.any():
        return df.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    pieces = df.sparkSession.createDataFrame(place_cells(counts, n_shards, virtual_nodes, slack))
    order = Window.partitionBy("_cell").orderBy("_position", "_key", F.xxhash64(*hashed))
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1)
    # The pieces are bounded by the ring's cells and its virtual nodes.
    found = ranked.join(
        F.broadcast(pieces),
        (F.col("_cell") == F.col("_of")) & (F.col("_rank") >= F.col("_lo")) & (F.col("_rank") < F.col("_hi")),
    )
    return found.select(
        "_row.*", F.col("_shard").cast("int").alias("shard"), (F.col("_first") + F.col("_rank") - F.col("_lo")).alias("slot")
    )
