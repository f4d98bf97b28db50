"""Benchmark decontamination: find benchmark items inside documents.

Every document is searched for windows of an item's own size. A first pass finds where
documents and items share a shingle, as no other window can be similar. Windows lined up on
these places are cut out in a second pass over the documents concerned. Windows and items get
SimHash fingerprints of a few wide blocks. Of two fingerprints within the radius, at least one
block differs in no more than its share of the bits. So an index holds all values that near to
each item's blocks, and every window looks up its own blocks. The pairs found are verified on
their full shingles, weighted by how often each occurs.

Everything is DataFrame expressions. The benchmark's shingles, the index and the places found
are broadcast when a count shows them to be few, and joined by shuffle otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.words import with_shingles
from kestrel.session import checkpoint_dir

#: Blocks of a fingerprint, and bits of each.
BLOCKS, WIDTH = 8, 16
#: Bits in which a block may differ to be looked up: 697 of 65,536 values are that near.
SHARE = 3
#: All fingerprints that differ in so many bits are found. Texts of similarity 0.8 differ in 19 of 128 on average, and in more than 31 in about one of 700 cases.
RADIUS = BLOCKS * (SHARE + 1) - 1
#: Most benchmark shingles, index entries or places that are sent to every executor (about 50 bytes each).
MOST_BROADCAST = 2_000_000


def weighted_shingles(shingles: Column) -> Column:
    """Shingles numbered by occurrence, so that a set of them keeps how often each occurs."""
    return F.transform(shingles, lambda s, i: F.xxhash64(s, i - F.array_position(shingles, s)))


def fingerprint(shingles: Column) -> Column:
    """SimHash as an array of blocks: each bit is set when most shingles have it set.

    A 64-bit hash has the bits of half the blocks, so the others come from a second hash.
    """
    halves = F.array(shingles, F.transform(shingles, lambda s: F.xxhash64(s)))

    def block(half: Column, first: int) -> Column:
        has = lambda bit: F.size(F.filter(half, lambda s: F.call_function("getbit", s, F.lit(first) + bit) == 1))
        return F.aggregate(F.sequence(F.lit(0), F.lit(WIDTH - 1)), F.lit(0), lambda value, bit: 2 * value + (2 * has(bit) > F.size(half)).cast("int"))

    return F.flatten(F.transform(halves, lambda half: F.array(*(block(half, first) for first in range(0, 64, WIDTH)))))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)


def _lookup_key(n: Column, block: Column, value: Column) -> Column:
    """One number for a block's place and value, and for the size of the window."""
    return (n.cast("long") * BLOCKS + block) * (1 << WIDTH) + value


def near_blocks(n: Column, print_: Column) -> Column:
    """Look-up keys of all values that are within a block's share of the radius."""
    changes = F.filter(F.sequence(F.lit(0), F.lit((1 << WIDTH) - 1)), lambda change: F.bit_count(change) <= SHARE)
    return F.flatten(F.transform(print_, lambda value, block: F.transform(changes, lambda change: _lookup_key(n, block, value.bitwiseXOR(change)))))


def _fingerprinted(df: DataFrame) -> DataFrame:
    """Add ``weighted``, ``print`` from ``shingles`` sorted by value."""
    return (
        df.withColumn("ordered", F.sort_array("shingles"))
        .withColumn("weighted", weighted_shingles(F.col("ordered")))
        .withColumn("print", fingerprint(F.col("weighted")))
        .drop("ordered", "shingles")
    )


def _broadcast_if(few: bool):
    return F.broadcast if few else (lambda df: df)


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, item_id, similarity``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. A document contains an item when a window of the item's size has weighted
    ``size``-word shingle similarity of at least ``similarity``. Each pair appears once, with
    its best window; documents that share a doc_id are taken together. Null texts and items
    of fewer than ``size`` words contain and match nothing.
    """
    checkpoint_dir(docs.sparkSession)
    of_items = (
        with_shingles(items.select("item_id", "text"), size).checkpoint()
        .withColumn("n", F.size("shingles")).where("n > 0")
    )
    small = _broadcast_if((of_items.agg(F.sum("n")).first()[0] or 0) <= MOST_BROADCAST)

    text_hash = F.xxhash64("text").alias("key")
    anchors = of_items.select("n", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    places = (
        with_shingles(docs.where("text is not null").select("text", text_hash), size)
        .select("key", F.posexplode_outer("shingles").alias("at", "shingle"))  # plain posexplode also filters, and hashes twice for it
        .join(small(anchors), "shingle").select("key", "n", (F.col("at") - F.col("offset")).alias("start")).distinct()
        .groupBy("key").agg(F.collect_list(F.struct("n", "start")).alias("places")).checkpoint()
    )
    found = _broadcast_if((places.agg(F.sum(F.size("places"))).first()[0] or 0) <= MOST_BROADCAST)(places)
    every = F.col("every")
    cut = lambda p: F.struct(p["n"].alias("n"), F.slice(every, F.greatest(F.lit(0), F.least(p["start"], F.size(every) - p["n"])) + 1, p["n"]).alias("shingles"))
    windows = _fingerprinted(
        with_shingles(docs.select("doc_id", "text", text_hash).join(found, "key"), size, "every")
        .select("doc_id", F.explode(F.transform("places", cut)).alias("window")).select("doc_id", "window.*")
    )

    # Items are told apart by their shingles, as ids may be missing or repeated.
    judged = _fingerprinted(of_items).select(
        "item_id", "n", F.col("weighted").alias("item_weighted"), F.col("print").alias("item_print"), F.xxhash64("weighted").alias("content")
    ).distinct().checkpoint()
    entries = judged.count() * BLOCKS * sum(math.comb(WIDTH, bits) for bits in range(SHARE + 1))
    index = judged.select("content", F.explode(near_blocks(F.col("n"), F.col("item_print"))).alias("place")).distinct()
    own_blocks = F.transform("print", lambda value, block: _lookup_key(F.col("n"), block, value))
    pairs = (
        windows.select("*", F.explode(own_blocks).alias("place")).drop("n")
        .join(_broadcast_if(entries <= MOST_BROADCAST)(index), "place").join(small(judged), "content")
        .where(distance(F.col("print"), F.col("item_print")) <= RADIUS)
    )
    shared = F.size(F.array_intersect("weighted", "item_weighted"))
    score = shared / (F.size("weighted") + F.size("item_weighted") - shared)
    return pairs.select("doc_id", "item_id", score.alias("similarity")).where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
