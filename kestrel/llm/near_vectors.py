"""Near-duplicate vectors by iterative quantisation.

A rotation is learned that brings the vectors of a sample close to the corners of a cube, so
that the signs of the rotated components are balanced bits which near vectors share. Each code
is cut into blocks, and each block is looked up in a table of its own, as written and with its
least certain bit turned. Vectors that meet in a table are compared by their exact cosine.

The number of tables is not fixed. Rotations are added until partners made up at exactly the
least cosine would be met with the required probability, whatever the number of vectors.

A bucket with many vectors is cut into blocks, and each pair of blocks is compared in a task
of its own by matrix products. Tasks return sums and a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.vectors import is_finite, matrix_of, one_row_per_id
from kestrel.session import checkpoint_dir

#: Vectors that the rotations are learned from, and the most bits of a code.
MOST_SAMPLED, CODE_BITS = 10_000, 64
#: Probability of meeting a partner at exactly the least cosine.
RECALL = 0.97
#: Vectors of a bucket that one task compares with as many others, and rows of a matrix product.
BLOCK, ROWS = 4096, 256
#: What names a set of vectors that are compared: a bucket, and two of its blocks.
ORDER = ("key", "size", "low", "high")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; none may be zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass
class Codes:
    """Learned rotations, and how their bits are cut into table keys."""

    mean: np.ndarray
    rotations: list[np.ndarray]
    block: int

    @property
    def tables(self) -> int:
        return len(self.rotations) * (self.rotations[0].shape[1] // self.block)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Two keys per vector and table: its block of bits, and the same with one bit turned."""
        found = []
        width = len(self.mean)
        vectors = np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))
        place = 1 << np.arange(self.block, dtype=np.int64)
        for rotation in self.rotations:
            turned = (vectors - self.mean) @ rotation
            for at in range(0, turned.shape[1] - self.block + 1, self.block):
                part = turned[:, at : at + self.block]
                value = (part > 0) @ place
                found += [value, value ^ place[np.abs(part).argmin(axis=1)]]
        return np.stack(found, axis=1) + (np.arange(len(found)) // 2 << self.block)


def _rotation(centred: np.ndarray, axes: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """Rotate the main axes until signs fit the components as well as they can."""
    main = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(main.T @ np.where(main @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return axes @ turn


def learn_codes(sample: np.ndarray, n_vectors: int, least: float, recall: float = RECALL) -> Codes:
    """Learn from one half of the unit vectors, and judge by the other half.

    Blocks have 8 to 16 times as many values as there are vectors.
    """
    learned, sample = sample[::2], sample[1::2] if len(sample) > 1 else sample
    mean = learned.mean(axis=0)
    axes = np.linalg.eigh(np.cov(learned.T, bias=True).reshape(sample.shape[1], -1))[1][:, ::-1][:, :CODE_BITS]
    noise = np.random.default_rng(0).normal(size=sample.shape)
    noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
    length = np.linalg.norm(noise, axis=1, keepdims=True)
    partners = least * sample + np.sqrt(1 - least**2) * noise / np.where(length > 1e-9, length, 1.0)
    codes = Codes(mean, [], min(axes.shape[1], n_vectors.bit_length() + 3, 40))
    met = np.zeros(len(sample), bool)
    while met.mean() < recall:
        codes.rotations.append(_rotation(learned - mean, axes, len(codes.rotations)))
        last = Codes(mean, codes.rotations[-1:], codes.block)
        ours, theirs = last.keys(sample), last.keys(partners)
        for at in range(0, ours.shape[1], 2):
            met |= (ours[:, at : at + 2, None] == theirs[:, None, at : at + 2]).any(axis=(1, 2))
    return codes


def _entries(codes):
    """Rows of the tables: vector, place among its keys, key."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = codes.value.keys(unit(matrix_of(batch.column("embedding"))))
                ids, sizes = batch.column("vec_id").to_numpy(), batch.column("embedding").value_lengths().to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": np.repeat(ids, keys.shape[1]), "size": np.repeat(sizes, keys.shape[1]),
                    "place": np.tile(np.arange(keys.shape[1], dtype=np.int32), len(keys)), "key": keys.ravel(),
                })

    return entries


def _join(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked rows the same root, the smallest of all rows that they reach."""
    while len(i):
        a, b = roots[i], roots[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _parts(rows: pa.Table) -> np.ndarray:
    """Number of the run of rows that are compared with each other."""
    changes = [np.diff(rows[c].to_numpy()) != 0 for c in ORDER]
    return np.cumsum(np.r_[0, np.logical_or.reduce(changes)])


def _links_in(rows: pa.Table, n_keys: int, least: float) -> pa.RecordBatch:
    """Links within the buckets of sorted rows: sums per vector, and one link to its root.

    A pair is counted in the first bucket that its vectors share. Rows of a bucket that was cut
    are compared across its two blocks only, or within the one.
    """
    columns = {name: rows[name].combine_chunks() for name in rows.column_names}
    vec, key, own, low, high = (columns[c].to_numpy() for c in ("vec_id", "key", "own", "low", "high"))
    copies = columns["copies"].to_numpy().astype(np.float64)
    units = unit(matrix_of(columns["embedding"]))
    held = columns["held"].flatten()
    keys = np.full((len(vec), n_keys), -1, np.int64)
    keys[np.repeat(np.arange(len(vec)), columns["held"].value_lengths().to_numpy()), held.field("place").to_numpy()] = held.field("key").to_numpy()
    part = _parts(rows)
    end = np.searchsorted(part, part, side="right")
    crossing = low != high
    links, roots = np.zeros(len(vec)), np.arange(len(vec))
    for at in range(0, len(vec), ROWS):
        here, there = slice(at, at + ROWS), slice(at, end[min(at + ROWS, len(vec)) - 1])
        near = np.triu(units[here] @ units[there].T >= least, 1)
        near &= part[here, None] == part[there]
        near &= ~crossing[here, None] | (own[here, None] != own[there])
        if not near.any():
            continue
        for a in range(n_keys):
            for b in (a, a ^ 1):
                near &= ~((keys[here, a, None] == keys[there, b]) & (keys[there, b] >= 0) & (keys[there, b] < key[there]))
        links[here] += near @ copies[there]
        links[there] += copies[here] @ near
        i, j = np.nonzero(near)
        _join(roots, i + at, j + at)
    linked = links > 0
    return pa.RecordBatch.from_pydict({"vec_id": vec[linked], "root": vec[roots[linked]], "n_links": links[linked].astype(np.int64)})


def _compare(n_keys: int, least: float):
    """Read sorted table rows as a stream and hand on whole buckets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in filter(len, batches):
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            part = _parts(held)
            whole = int(np.searchsorted(part, part[-1]))
            if whole:
                yield _links_in(held.slice(0, whole), n_keys, least)
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield _links_in(held, n_keys, least)

    return compare


def link_vectors(vectors: DataFrame, least: float = 0.95, block: int = BLOCK) -> DataFrame:
    """Links between vectors whose cosine is at least ``least``, and what they connect.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other columns are ignored.
    Returns ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (smallest id that
    links reach) and ``kept`` (whether it is that one). Vectors that are null, zero or hold a
    null or non-finite component have no link, nor have vectors of different lengths. Rows that
    share an id count as one vector, the greatest; rows without id are left out.

    Equal vectors are compared once, however many copies there are. No link below the limit is
    returned. A link at the limit is found with the probability :data:`RECALL`, nearer ones
    more often.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    has_direction = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    same = F.when(has_direction, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    rows = one_row_per_id(vectors).withColumn("same", same).checkpoint()
    copies = rows.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    different = rows.join(copies.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id").select("vec_id", "embedding", "copies")

    sample = different.select("embedding").orderBy(F.xxhash64("vec_id")).limit(MOST_SAMPLED).toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    codes = learn_codes(unit(matrix_of(sample)), copies.count(), least)
    entries = different.select("vec_id", "embedding").mapInArrow(_entries(spark.sparkContext.broadcast(codes)), "vec_id long, size long, place int, key long").checkpoint()
    # Buckets with one vector hold no pair; of buckets with the same vectors one is enough.
    members = (F.count("*").alias("n"), F.bit_xor(F.xxhash64("vec_id")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "vec_id")).alias("b"))
    buckets = entries.groupBy("size", "key").agg(*members).where("n > 1").groupBy("n", "a", "b").agg(F.min(F.struct("size", "key")).alias("bucket"))
    met = entries.join(buckets.select("bucket.*", "n"), ["size", "key"])
    held = met.groupBy("vec_id", "size").agg(F.collect_list(F.struct("place", "key", "n")).alias("held"))
    placed = different.join(held, "vec_id").select("*", F.explode("held").alias("bucket")).select(
        "vec_id", "copies", "embedding", "size", "bucket.key", F.transform("held", lambda h: F.struct(h["place"].alias("place"), h["key"].alias("key"))).alias("held"),
        F.ceil(F.col("bucket.n") / block).alias("blocks"),
    )
    own = placed.withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
    cut = own.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    parts = cut.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "blocks")
    links = parts.repartition(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(_compare(2 * codes.tables, least), "vec_id long, root long, n_links long").checkpoint()

    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    results = (
        copies.withColumnRenamed("first_id", "vec_id").join(counted, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    return rows.select("vec_id", "same").join(results, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
