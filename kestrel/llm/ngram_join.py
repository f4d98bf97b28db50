"""N-gram Jaccard join: MinHash bands propose pairs of texts, full n-gram sets decide.

Equal texts first become one entry with a count, so copies never meet each other. The
MinHash signatures of different texts are cut into bands, and the join shuffles on band
hashes. Texts that agree in a band belong to one candidate group; chains of agreeing texts
are followed to the end, so no candidate pair is split. Each group is then compared on its
complete n-gram sets, in blocks of bounded size, and only counts and links to one member
leave a block. Even a group with very many different texts is thus never held in one
task, nor are its pairs ever written out.

Texts are identified by a 64-bit hash: among a hundred million different texts the chance
that any two share one is below one in a thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.words import A_WORD, hashes_of, words_of
from kestrel.session import checkpoint_dir

#: Different texts compared at once; a larger group is cut into blocks of about this many.
BLOCK = 1000
#: Shingles whose occurrences are multiplied at once while a block is compared.
SLICE = 4096


def band_plan(similarity: float, recall: float = 0.999, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find pairs of this similarity with the wanted recall.

    Takes the longest bands (fewest false candidates) that ``most_hashes`` hashes allow.
    """
    for rows in range(most_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError(f"no plan reaches recall {recall} at similarity {similarity} with {most_hashes} hashes")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingle_hashes(words: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in one flat array, and their counts.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.concatenate([*words, np.zeros(size, dtype=np.int64)]).view(np.uint64)
    n = len(flat) - size
    place = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place  # words from here to the end of the text
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, flat[k : k + n], np.uint64(0))
    keep = (left >= size) | (place == 0)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return _mix(out[keep]), sizes


def signatures(shingles: np.ndarray, sizes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band, over the band's number and its ``rows`` MinHash values.

    ``sizes`` must be positive.
    """
    starts = np.cumsum(sizes) - sizes
    seeds = np.random.default_rng(20).integers(1, 2**63, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sizes), 1))
    for i, seed in enumerate(seeds):
        lowest = np.minimum.reduceat(shingles * seed, starts)
        out[:, i // rows] = _mix(out[:, i // rows] + lowest)
    return out.view(np.int64)


def _hashed_words(docs: DataFrame) -> DataFrame:
    """``key`` (hash of the text) and word hashes of each document that has a word."""
    return docs.where(F.col("text").rlike(A_WORD)).select(F.xxhash64("text").alias("key"), hashes_of(words_of(F.col("text"))).alias("words"))


def _bands(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``key, bucket`` of every text and band."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                found = signatures(*shingle_hashes(part["words"].tolist(), size), bands, rows)
                yield pd.DataFrame({"key": part["key"].array, "buckets": list(found)})

    signed = _hashed_words(docs).mapInPandas(sign, "key long, buckets array<long>")
    return signed.select("key", F.explode("buckets").alias("bucket")).distinct()


def _members(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Each different text of a group, with its words, once for each pair of blocks it is in.

    Copies are dropped within each task, before any text is sent to its group.
    """
    different = docs.where(F.col("text").rlike(A_WORD)).groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        different.join(placed, "key").withColumn("words", hashes_of(words_of(F.col("text")))).select("*", other)
        .select("key", "component", "copies", "block", "words", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )


def shared_counts(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of shingles that each two texts share; ``shingles`` are distinct within a text."""
    n = len(sizes)
    text = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    use = times[column] > 1
    text, column = text[use], column[use]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    shared = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE):
        a, b = np.searchsorted(column, [start, start + SLICE])
        part = np.zeros((n, SLICE), dtype=np.float32)
        part[text[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row of a symmetric matrix of links."""
    root = np.arange(len(linked))
    while True:
        nearest = np.where(linked, root, len(root)).min(axis=1, initial=len(root))
        lower = np.minimum(root, nearest)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare_block(frame: pd.DataFrame, size: int, similarity: float) -> pd.DataFrame:
    """Links within a block, or between two blocks, as a count and one linked text per text."""
    frame = frame.sort_values("key")
    flat, counts = shingle_hashes(frame["words"].tolist(), size)
    sets = [np.unique(part) for part in np.split(flat, np.cumsum(counts)[:-1])]
    counts = np.array([len(x) for x in sets])
    shared = shared_counts(np.concatenate(sets), counts)
    linked = shared >= similarity * (counts[:, None] + counts[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    block = frame["block"].to_numpy()
    if frame["first"].iloc[0] != frame["second"].iloc[0]:
        linked &= block[:, None] != block[None, :]
    keys = frame["key"].to_numpy()
    return pd.DataFrame({"a": keys, "b": keys[_roots(linked)], "n": linked @ frame["copies"].to_numpy()})


def link_documents(docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """Class of near-equal documents and number of links, for every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two documents are linked
    when the Jaccard similarity of their sets of ``size``-word shingles is at least
    ``similarity``; a pair of exactly this similarity is found with probability ``recall``,
    a closer one more often. Classes are connected by links. Returns one row per input row:
    ``doc_id, class_id`` (smallest doc_id of the class) and ``n_links`` (other documents it is
    linked to, copies included). A document without words is alone in its class; a null
    doc_id keeps its row and never names a class that has other ids.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", F.when(F.col("text").rlike(A_WORD), F.xxhash64("text")).alias("key"))
    texts = keyed.where("key is not null").groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")).checkpoint()

    members = _bands(docs, size, *band_plan(similarity, recall))
    hubs = members.groupBy("bucket").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub <> last")
    groups = connected_components(members.join(hubs, "bucket").select(F.col("key").alias("a"), F.col("hub").alias("b")))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (
        groups.join(sizes, "component").join(texts, groups["node"] == texts["key"])
        .select("key", "component", "copies", "blocks", F.pmod(F.hash("key"), F.col("blocks")).alias("block"))
    )
    compared = (
        _members(docs, placed).groupBy("component", "first", "second")
        .applyInPandas(lambda frame: _compare_block(frame, size, similarity), "a long, b long, n long").checkpoint()
    )
    classes = connected_components(compared)
    links = compared.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    known = (
        texts.join(links, "key", "left").join(classes.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "first_id", F.coalesce("component", "key").alias("component"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    )
    names = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return keyed.join(known.join(names, "component"), "key", "left").select(
        "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
