"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint holds the majority of each bit over the hashes of a text's word shingles, so
similar texts get fingerprints that differ in few bits. Equal fingerprints are one node.

Fingerprints are cut into a ring of segments. If two of them differ in at most ``DISTANCE``
bits, then from some segment on, every chain of the next segments keeps within its share
of that budget: here, no difference in two segments, one in four, two in seven. So four
whole segments at known places of the chain agree. These are the join key; the chain's
budgets then discard candidates before all bits are compared.

Large groups of near copies have more links than can be listed. Fingerprints that differ
only within the same four bits are linked first, with one link each. What is then
connected isn't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.components import connected_components
from sitewatch.llm.text import sized_slices, utf8, word_blocks
from sitewatch.sources.sinks import write_table

WORDS = 4
SEED = 42
BITS = 64
#: Most differing bits of linked fingerprints.
DISTANCE = 4
SEGMENTS = 10
#: Segments of a chain, counted from its start, of which one group agrees wholly.
AGREEING = ((0, 1, 2, 3), (0, 1, 4, 5), (0, 1, 4, 6), (0, 1, 5, 6))
#: Chain lengths whose budget is checked before all bits are.
CHAINS = (4, 7)
#: Copies of one text from which on its group is looked up by every task.
HOT_COPIES = 100_000


def fingerprint(text: bytes, width: int = WORDS) -> int:
    """Bits set in over half the hashes of all word shingles, repeats included.

    Fewer words than ``width`` are one shingle; without words no bit is set.
    """
    ones, count, last = np.zeros(BITS, np.int64), 0, []
    for words in word_blocks(bytes(text).lower()):
        words = last + words
        last = words[-(width - 1) :] if width > 1 else []
        if len(words) < width:
            continue
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans]
        ones += bit_sums(np.array(hashes, "<u8"))
        count += len(hashes)
    if not count and last:
        ones, count = bit_sums(np.array([xxhash.xxh64_intdigest(b" ".join(last), SEED)], "<u8")), 1
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """In how many hashes each bit is set."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprints(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key, node`` of every row; the node is the fingerprint as a signed integer."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, 1):
            nodes = pa.array([fingerprint(x.as_py()) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), nodes], ["key", "node"])

    return df.select(key, utf8(text)).mapInArrow(described, f"key {dict(df.dtypes)[key]}, node long")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _segments(start: int, places: tuple[int, ...] | range) -> int:
    """A mask of the segments at these places of the chain from segment ``start``."""
    borders = [s * BITS // SEGMENTS for s in range(SEGMENTS + 1)]
    ring = ((start + p) % SEGMENTS for p in places)
    return _signed(sum((1 << borders[s + 1]) - (1 << borders[s]) for s in ring))


def chain_masks() -> list[tuple[int, ...]]:
    """Per join key the mask of its segments, and those of the chains to check."""
    return [
        (_segments(start, places), *(_segments(start, range(length)) for length in CHAINS))
        for start in range(SEGMENTS)
        for places in AGREEING
    ]


def _masked(node: str, masks: list[int]) -> Column:
    """One entry per mask, ``slot`` and the node's bits under it."""
    return F.explode(F.array(*(F.struct(F.lit(i).alias("slot"), F.col(node).bitwiseAND(m).alias("part")) for i, m in enumerate(masks))))


def close_links(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` among nodes that differ only within four bits, one for each node and place.

    Every bit belongs to two groups of four: neighbours, and bits 16 apart. Nodes that
    agree outside such a group are at most 16, and all linked.
    """
    groups = [0xF << (4 * i) for i in range(16)] + [0x0001000100010001 << i for i in range(16)]
    parts = nodes.select("node", _masked("node", [_signed(~g & ((1 << BITS) - 1)) for g in groups]).alias("m"))
    found = parts.groupBy("m.slot", "m.part").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    return found.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a < b").distinct()


def chain_links(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` between components: for each pair that has links, at least one.

    ``nodes`` has ``node`` and ``component``. Where a join key's nodes are all connected,
    they cost nothing; elsewhere only those outside the key's largest component look for
    partners.
    """
    masks = chain_masks()
    keyed = nodes.select("node", "component", _masked("node", [m[0] for m in masks]).alias("m"))
    keyed = keyed.select("node", "component", "m.slot", "m.part").repartition("slot", "part")
    sizes = keyed.groupBy("slot", "part", "component").count().groupBy("slot", "part")
    mixed = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("_n"))
    members = keyed.join(mixed.where("_n > 1").drop("_n"), ["slot", "part"])
    outside = members.where("component != main").select("slot", "part", F.col("node").alias("a"), F.col("component").alias("in_a"))
    others = members.select("slot", "part", F.col("node").alias("b"), F.col("component").alias("in_b"), "main")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differing) <= DISTANCE
    for i, length in reversed(list(enumerate(CHAINS, 1))):
        chain = F.element_at(F.array(*(F.lit(m[i]) for m in masks)), F.col("slot") + 1)
        within = (F.bit_count(differing.bitwiseAND(chain)) <= length * DISTANCE // SEGMENTS) & within
    once = (F.col("in_b") == F.col("main")) | (F.col("in_a") < F.col("in_b"))
    pairs = outside.join(others, ["slot", "part"]).where((F.col("in_a") != F.col("in_b")) & once & within)
    return pairs.groupBy("in_a", "in_b").agg(F.min(F.struct("a", "b")).alias("link")).select("link.*")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose fingerprints differ in at most four bits, directly or over others.

    Returns the key, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``, the
    smallest key that a row reaches. A null text is empty; texts without words share the
    fingerprint zero and are linked like others. Rows with a null key keep their
    fingerprint, link nothing and have a null component. Repeated rows share a component.
    An empty table gives no rows; other columns are left out.
    """
    spark = df.sparkSession
    described = write_table(spark, fingerprints(df, key, text), "fingerprints")
    keyed = described.where(F.col("key").isNotNull())
    nodes = write_table(spark, keyed.groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("copies")), "nodes")
    close = write_table(spark, close_links(nodes), "close-links")
    grouped = nodes.join(connected_components(close), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    links = chain_links(write_table(spark, grouped, "close-groups"))
    group_of = connected_components(close.union(links))
    grouped = nodes.join(group_of, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("key").alias("component_id"))
    found = write_table(spark, grouped.join(smallest, "component").select("node", "component_id", "copies"), "node-groups")
    # At most one in HOT_COPIES rows; their copies stay where they are.
    hot = found.where(F.col("copies") >= HOT_COPIES).select("node", F.col("component_id").alias("_hot"))
    rows = described.join(F.broadcast(hot), "node", "left")
    is_hot = F.col("_hot").isNotNull()
    rest = rows.where(~is_hot).join(found.select("node", "component_id"), "node", "left")
    rows = rows.where(is_hot).select("key", "node", F.col("_hot").alias("component_id")).union(rest.select("key", "node", "component_id"))
    own = F.when(F.col("key").isNotNull(), F.col("component_id"))
    digits = F.lpad(F.lower(F.hex("node")), 16, "0")
    return rows.select(F.col("key").alias(key), digits.alias("fingerprint"), own.alias("component_id"))
