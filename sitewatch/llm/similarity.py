"""Near-duplicate documents: an exact Jaccard join on word shingles.

Texts become sets of hashed shingles, and equal sets are one node from the start. Two
similar sets share a shingle among the first few of each in any fixed order, so tiles
hold the sets that share such a shingle. The order goes by how many texts have a shingle,
the rarest first, which keeps tiles small where thousands of documents quote one passage.

Within a tile, pairs of similar size meet if what follows the shared shingle in both sets
is enough for the overlap that they need. Bitmap signatures bound that overlap from above
by counting bits: short ones in the tile, then ones that grow with the set. Whole texts are
shuffled only for pairs that may still be similar; their sets are compared exactly, as
sorted arrays. In large groups of near copies all pairs are similar, too many to list. So
each set is first tried with a few neighbours in its tiles; after that only pairs that
aren't connected yet are compared. No pair is skipped for any other reason.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sitewatch.llm.components import connected_components
from sitewatch.llm.text import mix64, slices, utf8
from sitewatch.sources.sinks import write_table

WORDS = 5
#: Similarity as a fraction: links have intersection * 100 >= 80 * union.
SIMILARITY = (80, 100)
#: Counters that estimate in how many texts a shingle occurs. Shingles that share one only
#: change their order, so this costs speed, never results.
COUNTERS = 1 << 20
#: Rounds in which each set is tried with others of its tiles that it isn't connected to.
#: Each costs some tens of small shuffles and leaves fewer pairs to the last comparison.
NEIGHBOUR_ROUNDS = 1
#: Sets that each one is tried with in a round.
NEIGHBOURS = 16
#: Bytes of a text that are hashed at once.
PIECE = 1 << 20
SIGNATURE_LONGS = 4
#: Bits of a shingle's hash that name its tile. Two shingles in one tile cost time only.
TILE_BITS = 48
#: Bits of the filter that picks the texts whose whole sets are needed.
FILTER_BITS = 1 << 26

_BYTES = mix64(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Shingler:
    """Sets of hashed word shingles, each as a sorted array without repeats."""

    def __init__(self, width: int = WORDS):
        self.width = width
        self.places = mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def words(self, text: bytes) -> np.ndarray:
        """A 64-bit hash of every ASCII-lower-cased word, from prefix sums over the bytes."""
        text, parts, start = bytes(text), [np.zeros(0, np.uint64)], 0
        while start < len(text):
            found = _WHITE_SPACE.search(text, start + PIECE)
            end = found.start() if found else len(text)
            parts.append(self._hashed(text[start:end].lower()))
            start = end
        return np.concatenate(parts)

    def _hashed(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        if len(data) >= len(self.powers):
            factors = np.full((2, 2 * len(data) + 2), [[_BASE], [_INVERSE]], np.uint64)
            factors[:, 0] = 1
            self.powers, self.inverses = np.cumprod(factors, axis=1, dtype=np.uint64)
        gaps = np.ones(len(data) + 2, np.int8)
        gaps[1:-1] = _SPACE[data]
        edges = np.flatnonzero(np.diff(gaps))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.powers[: len(data)], out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def shingles(self, text: bytes) -> np.ndarray:
        """Hashes of all shingles; of the whole sequence if it has fewer words than one."""
        words = self.words(text)
        width = min(self.width, len(words))
        if not width:
            return words
        count = len(words) - width + 1
        total = np.full(count, width, np.uint64)
        for i in range(width):
            total += words[i : i + count] * self.places[i]
        return np.unique(mix64(total))


def prefix_size(n: int) -> int:
    """So many first shingles of a set hold one of any similar set's first ones."""
    part, whole = SIMILARITY
    return n + part * -n // whole + 1


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit identity of a set."""
    return int(mix64(np.array([mix64(shingles ^ np.uint64(_BASE)).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def signature(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap with the bit of every shingle set, as 64-bit integers; ``bits`` is a power of two."""
    found = np.zeros(bits, np.uint8)
    found[(shingles >> np.uint64(32)) % np.uint64(bits)] = 1
    return np.packbits(found, bitorder="little").view(np.int64)


def long_signature(shingles: np.ndarray) -> bytes:
    """A bitmap with 8 to 16 bits per shingle, so that few shingles share one."""
    return signature(shingles, max(64, 8 << len(shingles).bit_length())).tobytes()


def most_shared(a: bytes, n_a: int, b: bytes, n_b: int) -> int:
    """An upper bound of two sets' overlap, from their long signatures and sizes.

    Every bit that only one signature has stands for a shingle that only its set has.
    """
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) > len(y):
        x = x[: len(x) // 2] | x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] | y[len(y) // 2 :]
    return min(n_a - int(np.bitwise_count(x & ~y).sum()), n_b - int(np.bitwise_count(y & ~x).sum()))


def describe_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per row the key, and its shingle set's size, identity and signatures."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches):
            sets = [shingler.shingles(x.as_py()) for x in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([signature(s, 64 * SIGNATURE_LONGS) for s in sets], pa.list_(pa.int64())),
                pa.array([long_signature(s) for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "node", "bits", "long_bits"])

    kind = dict(df.dtypes)[key]
    return df.select(key, utf8(text)).mapInArrow(described, f"key {kind}, n long, node long, bits array<long>, long_bits binary")


def shingle_counts(df: DataFrame, text: str) -> np.ndarray:
    """In how many texts the shingles of each counter occur, over all texts."""
    size = COUNTERS // 64

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, counts = Shingler(), np.zeros(COUNTERS, np.int32)
        for batch in slices(batches):
            found = np.concatenate([np.zeros(0, np.uint64), *(shingler.shingles(x.as_py()) for x in batch.column(0))])
            counts += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
        if counts.any():
            parts = [counts[i : i + size].tobytes() for i in range(0, COUNTERS, size)]
            yield pa.RecordBatch.from_arrays([pa.array(range(64)), pa.array(parts)], ["part", "counts"])

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(size, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, np.int32)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    out = np.zeros((64, size), np.int64)
    for part, counts in df.select(utf8(text)).mapInArrow(counted, schema).groupBy("part").applyInPandas(summed, schema).collect():
        out[part] = np.frombuffer(counts, np.int64)
    return out.ravel()


def tiles(df: DataFrame, text: str, counts: np.ndarray) -> DataFrame:
    """Rows ``shingle, node, n, rest``: the sets whose first shingles include one of another set.

    ``rest`` is how many shingles of the set follow this one, itself included.
    """
    shared = df.sparkSession.sparkContext.broadcast(np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, counts = Shingler(), shared.value
        for batch in slices(batches):
            firsts, nodes, sizes, rests = [np.zeros(0, np.uint64)], [], [], []
            for x in batch.column(0):
                found = shingler.shingles(x.as_py())
                if not len(found):
                    continue
                size = prefix_size(len(found))
                # Shingles are sorted by hash, so a stable sort orders equal counts by it.
                order = np.argsort(counts[(found % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
                firsts.append(found[order[:size]] >> np.uint64(64 - TILE_BITS))
                nodes.append(np.full(size, set_id(found)))
                sizes.append(np.full(size, len(found)))
                rests.append(len(found) - np.arange(size))
            columns = [np.concatenate(firsts).view(np.int64), *(np.concatenate([np.zeros(0, np.int64), *x]) for x in (nodes, sizes, rests))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "node", "n", "rest"])

    rows = df.select(utf8(text)).mapInArrow(placed, "shingle long, node long, n long, rest long")
    # Copies of a text repeat its rows; one row of each set stays.
    rows = rows.repartition("shingle")
    several = rows.groupBy("shingle").agg(F.min("node").alias("_least"), F.max("node").alias("_most")).where("_least < _most")
    return rows.join(several.select("shingle"), "shingle", "left_semi").groupBy("shingle", "node", "n").agg(F.max("rest").alias("rest"))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits that holds the hash of every ``key``."""
    place = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        out[(part - 1) * len(bits) :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def packed_texts(df: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """``key, node, text`` of the rows with a ``wanted`` key, and of few others.

    Compressed texts are much smaller than their sets of shingles.
    """
    shared = df.sparkSession.sparkContext.broadcast(key_filter(wanted))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, found = Shingler(), shared.value
        for batch in slices(batches):
            place = batch.column(0).to_numpy()
            batch = batch.filter(pa.array(found[place // 8] >> (place % 8).astype(np.uint8) & 1 == 1))
            texts = batch.column(2).to_pylist()
            nodes = pa.array([set_id(shingler.shingles(x)) for x in texts], pa.int64())
            packed = pa.array([zstandard.compress(x) for x in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(1), nodes, packed], ["key", "node", "text"])

    kind = dict(df.dtypes)[key]
    texts = df.where(F.col(key).isNotNull()).select(F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)), key, utf8(text))
    return texts.mapInArrow(listed, f"key {kind}, node long, text binary")


def _are_similar(shared: int, n_a: int, n_b: int) -> bool:
    part, whole = SIMILARITY
    return whole * shared >= part * (n_a + n_b - shared)


@F.pandas_udf(BooleanType())
def may_be_similar(a: pd.Series, n_a: pd.Series, b: pd.Series, n_b: pd.Series) -> pd.Series:
    """Whether long signatures and sizes allow that two sets are similar."""
    rows = zip(a, n_a, b, n_b)
    return pd.Series([_are_similar(most_shared(a, n_a, b, n_b), n_a, n_b) for a, n_a, b, n_b in rows], dtype=bool)


@F.pandas_udf(BooleanType())
def similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two packed texts have similar sets, compared as sorted arrays of shingles."""
    shingler = Shingler()

    @lru_cache(maxsize=100)
    def unpacked(text: bytes) -> np.ndarray:
        return shingler.shingles(zstandard.decompress(text))

    def test(x: np.ndarray, y: np.ndarray) -> bool:
        return _are_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))

    return pd.Series([test(unpacked(bytes(a)), unpacked(bytes(b))) for a, b in zip(left, right)], dtype=bool)


def _is_enough(overlap: Column) -> Column:
    """Whether sets of ``n_a`` and ``n_b`` shingles with this overlap are similar."""
    part, whole = SIMILARITY
    return (whole + part) * overlap >= part * (F.col("n_a") + F.col("n_b"))


def _may_follow() -> Column:
    """Whether enough shingles follow the tile's one, if it is the first that both sets share."""
    return _is_enough(F.least("rest_a", "rest_b"))


def _may_meet() -> Column:
    """A condition on ``n`` and ``bits`` of two rows of a tile: both allow similar sets."""

    def alone(x: str, y: str) -> Column:
        pairs = ((F.col(f"bits_{x}")[i], F.col(f"bits_{y}")[i]) for i in range(SIGNATURE_LONGS))
        return sum(F.bit_count(a.bitwiseAND(F.bitwise_not(b))) for a, b in pairs)

    most = F.least(F.col("n_a") - alone("a", "b"), F.col("n_b") - alone("b", "a"))
    return _is_enough(most)


def similar_pairs(df: DataFrame, key: str, text: str, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those ``a, b`` pairs whose sets are similar: by bit counts first, then exactly."""
    for side in "ab":
        names = {"node": side, "key": f"key_{side}", "n": f"n_{side}", "long_bits": f"bits_{side}"}
        pairs = pairs.join(sketches.select(*(F.col(x).alias(y) for x, y in names.items())), side)
    pairs = pairs.where(may_be_similar("bits_a", "n_a", "bits_b", "n_b")).select("a", "b", "key_a", "key_b")
    pairs = write_table(df.sparkSession, pairs, "candidates")
    texts = packed_texts(df, key, text, pairs.select(F.explode(F.array("key_a", "key_b")).alias("key")))
    for side in "ab":
        names = {"node": side, "key": f"key_{side}", "text": f"text_{side}"}
        pairs = pairs.join(texts.select(*(F.col(x).alias(y) for x, y in names.items())), [side, f"key_{side}"])
    return pairs.where(similar("text_a", "text_b")).select("a", "b")


def neighbour_pairs(tiled: DataFrame, components: DataFrame | None, turn: int) -> DataFrame:
    """For each set up to ``NEIGHBOURS`` that follow it in its tiles and may be similar, most often first.

    Each tile has an order of its own, another one each turn, so that large groups mix. Only
    sets that ``components`` doesn't connect count.
    """
    rows = _with_components(tiled, components) if components else tiled.withColumn("component", F.col("node"))
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("node", "shingle", F.lit(turn)))
    names = ("node", "n", "rest", "component")
    both = rows.select(*(F.col(c).alias(f"{c}_a") for c in names), *(F.lead(c).over(order).alias(f"{c}_b") for c in names))
    following = both.where((F.col("component_a") != F.col("component_b")) & _may_follow())
    times = following.groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b")).count()
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), F.xxhash64("a", "b")))
    return times.withColumn("_place", place).where(F.col("_place") <= NEIGHBOURS).select("a", "b")


def _with_components(tiled: DataFrame, components: DataFrame) -> DataFrame:
    found = tiled.join(components.select("node", "component"), "node", "left")
    return found.select(*tiled.columns, F.coalesce("component", "node").alias("component"))


def unconnected_pairs(tiled: DataFrame, sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs within a tile that may be similar and aren't connected yet.

    A tile is split into bands of size. Similar sets are at most half a band apart, so
    each set meets its own band and the nearer one next to it.
    One side of each pair lies outside the tile's main component, so a tile that is
    connected already costs nothing.
    """
    part, whole = SIMILARITY
    found = write_table(tiled.sparkSession, _with_components(tiled, components), "tile-components")
    sizes = found.groupBy("shingle", "component").count().groupBy("shingle")
    open_tiles = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("_parts"))
    members = found.join(open_tiles.where("_parts > 1").drop("_parts"), "shingle").join(sketches.select("node", "bits"), "node")
    # A little over two, so that rounding can't part sets at a border.
    place = F.log(F.col("n")) / (2.001 * np.log(whole / part))
    members = members.withColumn("band", F.floor(place))
    outside = members.where("component != main").withColumn(
        "band", F.explode(F.array("band", F.when(place - F.col("band") < 0.5, F.col("band") - 1).otherwise(F.col("band") + 1)))
    )

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        names = {"node": name, "component": f"in_{name}"} | {c: f"{c}_{name}" for c in ("n", "rest", "bits")}
        return rows.select("shingle", "band", *more, *(F.col(x).alias(y) for x, y in names.items()))

    left, right = side(outside, "a"), side(members, "b", "main")
    once = (F.col("in_b") == F.col("main")) | (F.col("a") < F.col("b"))
    tile = (left["shingle"] == right["shingle"]) & (left["band"] == right["band"])
    pairs = left.join(right, tile & (F.col("in_a") != F.col("in_b")) & once & _may_follow() & _may_meet())
    return pairs.select("a", "b").distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are linked by near-duplicates, directly or over others.

    Returns the key, ``n_shingles`` and ``component_id``, the smallest key that a row
    reaches. A text with fewer than five words is one shingle. One without words, or
    null, has none and is linked with nothing. Rows with a null key are linked with
    nothing and have a null component. Repeated rows share a component. An empty table
    gives no rows; other columns are left out. ``df`` is read several times and must
    return the same rows.
    """
    spark = df.sparkSession
    described = write_table(spark, describe_texts(df, key, text), "shingle-sets")
    keyed = described.where(F.col("key").isNotNull() & F.col("node").isNotNull())
    rows = df.where(F.col(key).isNotNull())
    tiled = write_table(spark, tiles(rows, text, shingle_counts(rows, text)), "tiles")
    in_tiles = keyed.join(tiled.select("node").distinct(), "node", "left_semi").groupBy("node", "n")
    signatures = (F.first(c).alias(c) for c in ("bits", "long_bits"))
    sketches = write_table(spark, in_tiles.agg(F.min("key").alias("key"), *signatures), "sketches")
    links = components = None
    for turn in range(NEIGHBOUR_ROUNDS):
        found = similar_pairs(df, key, text, neighbour_pairs(tiled, components, turn), sketches)
        found = write_table(spark, found, "similar")
        links = found if links is None else links.union(found)
        if found.isEmpty():
            break
        components = connected_components(links)
    more = unconnected_pairs(tiled, sketches, connected_components(links))
    components = connected_components(links.union(similar_pairs(df, key, text, more, sketches)))
    grouped = keyed.join(components, "node", "left").select("key", F.coalesce("component", "node").alias("group"), "node")
    smallest = grouped.groupBy("group").agg(F.min("key").alias("component_id"))
    group_of = components.select("node", F.col("component").alias("group"))
    rows = described.select("key", "n", "node").join(group_of, "node", "left").withColumn("group", F.coalesce("group", "node"))
    found = rows.join(smallest, "group", "left")
    own = F.when(F.col("node").isNull() | F.col("key").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def without_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest key, with all columns.

    Null keys come first. Rows without words stay. Of rows that repeat both key and
    text, one stays. Rows with equal keys but different texts are told apart.
    """
    rows = df.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("_id"), F.struct("*").alias("_row"))
    groups = near_duplicates(rows.select("_id", F.col(f"_row.{text}").alias("text")), "_id", "text")
    groups = write_table(df.sparkSession, groups, "near-duplicates")
    kept = rows.join(groups.where(F.col("component_id") != F.col("_id")).select("_id").distinct(), "_id", "left_anti")
    repeated = groups.groupBy("_id").count().where("count > 1").select("_id")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_id", "left_semi").dropDuplicates(["_id"])
        kept = kept.join(repeated, "_id", "left_anti").union(once)
    return kept.select("_row.*")
