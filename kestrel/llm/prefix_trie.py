"""Conversation prefix trie: which conversations begin alike, and what sharing that start saves.

A node is a distinct sequence of first turns. Training and serving can store or compute each
node once, so the trie tells how many tokens repeat and where conversations branch.

Every prefix has a 128-bit digest. A count-min sketch of all digests never estimates too low,
so an estimate of one proves that a prefix belongs to a single conversation. From there on the
conversation is alone, and its nodes are written where it lies. Only prefixes that may be
shared are shuffled and grouped exactly. The sketch has a size limit. Beyond it more prefixes
are shuffled than need be, but the result stays the same.

Sums over subtrees need no walk through the tree. A conversation is the smallest member of its
nodes from some depth on. Its turns before that depth repeat an earlier conversation, and it
adds its unshared words to each of its nodes. The same holds for leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from kestrel.llm.words import words_of
from kestrel.session import checkpoint_dir

#: Counters of a row of the sketch for each prefix, and their limit: 2 rows of 8 MB in each task.
COUNTERS_A_PREFIX, MOST_COUNTERS = 8, 2**26
#: Bytes of a piece in which sketches are merged.
PIECE = 2**16
ALONE_FROM_HERE, ALONE = 1, 2


def _prefixes(turns: DataFrame, more: DataFrame | None) -> DataFrame:
    """Every prefix of every conversation, the empty one included, in order of depth.

    Texts stay where they are: only two hashes and the word count of a turn are shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("part"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.size(words_of(text)).cast("long").alias("words"),
    )
    ids = hashed.select("conv_id") if more is None else hashed.select("conv_id").unionByName(more.select(F.col("conv_id").cast("long")).dropna())
    rows = hashed.unionByName(ids.distinct().select("conv_id", F.lit(0).alias("part"), F.lit(0).alias("words")), allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy("part", "turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select("*", (F.row_number().over(order) - 1).cast("long").alias("depth"), F.lead("part").over(order).isNull().alias("last"))
    marked = placed.select("conv_id", "depth", "last", "words", "part", "turn", "a", "b", *(F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64("depth", h)).alias(f"turn_{h}") for h in "ab"))
    summed = marked.select("conv_id", "depth", "last", "words", "turn_a", "turn_b", (F.sum("words").over(so_far) - F.col("words")).alias("before"), *(F.bit_xor(f"turn_{h}").over(so_far).alias(h) for h in "ab"))
    parent = F.struct(*(F.col(h).bitwiseXOR(F.col(f"turn_{h}")).alias(h) for h in "ab"))
    return summed.select("conv_id", "depth", "last", "words", "before", F.struct("a", "b").alias("node"), F.when(F.col("depth") > 0, parent).alias("parent")).sortWithinPartitions("conv_id", "depth")


def _counters(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Places of each digest in the two rows of the sketch."""
    halves = (batch.column(h).to_numpy(zero_copy_only=False).view(np.uint64) for h in "ab")
    return [(half % np.uint64(width)).astype(np.int64) + row * width for row, half in enumerate(halves)]


def _count(width: int):
    """Sketch one partition. Counters stop at two, so two bits hold each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, 2 * width // 8), np.uint8)
        for batch in batches:
            for places in _counters(batch, width):
                places, n = np.unique(places, return_counts=True)
                byte, bit = places >> 3, (1 << (places & 7)).astype(np.uint8)
                again = (n > 1) | (once[byte] & bit > 0)
                np.bitwise_or.at(twice, byte[again], bit[again])
                np.bitwise_or.at(once, byte, bit)
        for at in range(0, len(once), PIECE):
            if once[at : at + PIECE].any():
                yield pa.RecordBatch.from_pydict({"at": [at], "once": [once[at : at + PIECE].tobytes()], "twice": [twice[at : at + PIECE].tobytes()]})

    return count


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of all partitions, piece by piece."""
    pieces: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = (np.frombuffer(row[c], np.uint8) for c in ("once", "twice"))
            held = pieces.setdefault(row["at"], np.zeros((2, len(once)), np.uint8))
            held[1] |= twice | (held[0] & once)
            held[0] |= once
    for at, (_, twice) in pieces.items():
        yield pa.RecordBatch.from_pydict({"at": [at], "twice": [twice.tobytes()]})


def _screen(sketch, width: int):
    """Mark where a conversation is proven to be alone: 1 for the first such prefix, 2 after it."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(sketch.value, np.uint8)
        current, was_alone = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, depth = (batch.column(c).to_numpy() for c in ("conv_id", "depth"))
            digests = pa.RecordBatch.from_struct_array(batch.column("node"))
            single = ~np.logical_and.reduce([twice[p >> 3] & (1 << (p & 7)) > 0 for p in _counters(digests, width)]) & (depth > 0)
            starts = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
            lengths = np.diff(np.r_[starts, len(conv)])
            n = np.cumsum(single)
            n -= np.repeat(n[starts] - single[starts], lengths)
            if conv[0] == current and was_alone:
                n[: lengths[0]] += 2
            alone = np.where(n == 0, 0, np.where((n == 1) & single, ALONE_FROM_HERE, ALONE))
            current, was_alone = conv[-1], n[-1] > 0
            yield batch.append_column("alone", pa.array(alone, pa.int32()))

    return screen


def _join_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids of each node as comma-separated pieces of bounded length."""
    for frame in frames:
        rows = [(a, b, ids.iloc[0], ",".join(map(str, ids))) for (a, b), ids in frame.groupby(["a", "b"], sort=False)["conv_id"]]
        yield pd.DataFrame(rows, columns=["a", "b", "first", "ids"])


def _digest_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's pieces, which arrive in order, as if they were one text."""
    node, digest = None, None
    for frame in frames:
        done = []
        for a, b, ids in zip(frame["a"], frame["b"], frame["ids"]):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(shared: DataFrame) -> DataFrame:
    """Digest of the conversations that end at a node.

    Ids are sorted and joined over many tasks, even if a third of all conversations are equal.
    The last task of a node reads only the joined pieces.
    """
    ends = shared.where("last").select("node.a", "node.b", "conv_id")
    pieces = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInPandas(_join_ids, "a long, b long, first long, ids string")
    digests = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInPandas(_digest_ids, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def build_trie(turns: DataFrame, more_conversations: DataFrame | None = None, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are read in the order of
    ``turn``, null first; turns with an equal number stand in an order fixed by their role and
    text. A null role or text is empty. Rows without ``conv_id`` are left out, other columns
    are ignored. ``more_conversations`` (``conv_id``) adds conversations that may have no turn.
    An empty table gives no row. Turns of one conversation are numbered in one task, as a
    stream that spills to disk.

    Columns: ``conv_id`` (smallest member) and ``depth``, which name a node; ``parent_conv_id``
    (null for the root); ``n_convs``, conversations that begin so; ``n_children``; ``n_leaves``
    below, the node itself included; ``saved_tokens``, words that the subtree need not repeat;
    ``ends_sha256``, digest of the ids of conversations that end here, ascending and joined by
    commas.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    prefixes = _prefixes(turns, more_conversations).checkpoint()
    width = min(most_counters, max(64, 1 << (COUNTERS_A_PREFIX * prefixes.count()).bit_length()))
    counted = prefixes.where("depth > 0").select("node.a", "node.b").mapInArrow(_count(width), "at long, once binary, twice binary")
    twice = bytearray(2 * width // 8)
    for row in counted.repartition("at").mapInArrow(_merge, "at long, twice binary").toLocalIterator():
        twice[row["at"] : row["at"] + len(row["twice"])] = row["twice"]
    sketch = spark.sparkContext.broadcast(bytes(twice))
    screened = prefixes.mapInArrow(_screen(sketch, width), StructType([*prefixes.schema, StructField("alone", IntegerType())])).checkpoint()

    shared, tops = screened.where("alone = 0"), screened.where(f"alone = {ALONE_FROM_HERE}")
    nodes = shared.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("before").alias("before"), F.every("last").alias("childless"),
    ).checkpoint()
    # Words of a conversation that stand in an earlier one, and whether it stands for a leaf.
    repeated = (
        nodes.select("conv_id", F.col("before").alias("repeated"), F.col("childless").alias("leaf"))
        .unionByName(tops.select("conv_id", F.col("before").alias("repeated"), F.lit(True).alias("leaf")))
        .unionByName(shared.where("last").select("conv_id", (F.col("before") + F.col("words")).alias("repeated"), F.lit(False).alias("leaf")))
        .groupBy("conv_id").agg(F.min("repeated").alias("repeated"), F.max("leaf").cast("long").alias("n_leaves"))
    )
    below = shared.select("conv_id", "node", "before").join(repeated, "conv_id")
    parts = below.select("node", "n_leaves", F.greatest(F.col("repeated") - F.col("before"), F.lit(0)).alias("saved_tokens"), F.lit(0).alias("n_children"))
    children = nodes.select("parent").unionByName(tops.select("parent")).where("parent is not null")
    parts = parts.unionByName(children.select(F.col("parent").alias("node"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.lit(1).alias("n_children")))
    sums = parts.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))

    ended, open_end = F.sha2(F.col("conv_id").cast("string"), 256), F.sha2(F.lit(""), 256)
    grouped = nodes.join(sums, "node").join(_ends(shared), "node", "left").select(
        "conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", open_end).alias("ends_sha256"),
    )
    single = (F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.when(F.col("last"), ended).otherwise(open_end).alias("ends_sha256"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = grouped.unionByName(tops.select("conv_id", "depth", "parent", *single)).join(parents, "parent", "left").drop("parent")
    tails = screened.where(f"alone = {ALONE}").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single)
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return joined.select(*names).unionByName(tails.select(*names))
