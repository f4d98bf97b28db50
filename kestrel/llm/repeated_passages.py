"""Substring deduplication by content-defined chunks.

A gear rolling hash over the last characters decides where a text is cut, so equal passages
are cut at equal places wherever they stand, and an insertion only changes the chunks around
it. Each pair of neighbouring chunks is identified by a digest. Chunks are joined to a passage
only where they are neighbours elsewhere too, so that short pieces which occur in different
places form none. Short passages are chance and are left alone.

Only digests and places are shuffled, never texts. A digest that very many documents share
is counted by partial sums, and matched in a join that Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from kestrel.session import checkpoint_dir

#: Characters that decide on a cut.
REACH = 16
#: Of the hash of these, so many bits must be zero: every 32nd place is a candidate.
ZERO_BITS = 5
#: Candidates nearer than this to the candidate before are no cut; longer chunks are cut up.
SHORTEST, LONGEST = 16, 256
PASSAGES = "doc_id long, repeated_chars long, removed_chars long, passages array<struct<start:int,end:int,removed:boolean>>"


def cuts(chars: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a text, given as an array of code points.

    The gear hash adds a random value for each character and shifts left by one at each
    step, so a character has left a hash of ``REACH`` bits after as many steps. Doubling the
    span of the sums gives all hashes at once.
    """
    if not len(chars):
        return np.zeros(0, dtype=np.int64)
    gear = ((chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.uint16)
    span = 1
    while span < REACH:
        gear[span:] += gear[:-span] << np.uint16(span)
        span *= 2
    found = np.flatnonzero(gear >> np.uint16(REACH - ZERO_BITS) == 0) + 1
    found = found[np.diff(found, prepend=-SHORTEST) >= SHORTEST]
    ends = np.unique(np.append(found, len(chars)))
    starts = np.concatenate([[0], ends[:-1]])
    pieces = -(-(ends - starts) // LONGEST)
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces) + 1
    return np.minimum(np.repeat(starts, pieces) + step * LONGEST, np.repeat(ends, pieces))


def chunk_digests(text: str) -> tuple[np.ndarray, np.ndarray]:
    """End of each chunk of a text, and the 64-bit digest of each with its next; one chunk stands alone."""
    data = text.encode("utf-32-le")
    ends = cuts(np.frombuffer(data, dtype=np.uint32))
    view, places = memoryview(data), [0, *(4 * ends).tolist()]
    digests = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(places, places[2:] or places[1:])), dtype=np.uint64)
    return ends.astype(np.int32), digests.view(np.int64)


def _chunked(docs: DataFrame) -> DataFrame:
    """``doc_id, ends, digests`` of every document."""

    def chunk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                ends, digests = zip(*map(chunk_digests, part["text"]))
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ends": ends, "digests": digests})

    has_id = F.coalesce("doc_id", F.lit(-(2**63)).cast("long")).alias("doc_id")
    chunks = docs.where("text <> ''").select(has_id, "text").mapInPandas(chunk, "doc_id long, ends array<int>, digests array<long>")
    return chunks.withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))


def _passages(start: np.ndarray, middle: np.ndarray, end: np.ndarray, removed: np.ndarray, least: int) -> list[dict]:
    """Join pairs that share a chunk to passages of at least ``least`` characters.

    A chunk is removed if every pair that holds it is.
    """
    after = np.flatnonzero(middle < end)
    starts, which = np.unique(np.concatenate([start, middle[after]]), return_inverse=True)
    ends, kept, tied = np.zeros_like(starts), np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    ends[which] = np.concatenate([middle, end[after]])
    np.logical_or.at(kept, which, ~np.concatenate([removed, removed[after]]))
    tied[which[len(start) :]] = True
    start, end, removed, apart = starts, ends, ~kept, ~tied
    passage = np.cumsum(apart) - 1
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(start)) - 1
    long_enough = (end[last] - start[first] >= least)[passage]
    change = np.flatnonzero(apart | np.concatenate([[True], removed[1:] != removed[:-1]]))
    stop = np.append(change[1:], len(start)) - 1
    return [{"start": int(start[a]), "end": int(end[b]), "removed": bool(removed[a])} for a, b in zip(change, stop) if long_enough[a]]


def find_repeated_passages(docs: DataFrame, min_chars: int = 100) -> DataFrame:
    """Documents with passages that stand elsewhere too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row for each
    input row that has such a passage: ``doc_id, repeated_chars, removed_chars`` and
    ``passages`` (``start, end`` in code points, and whether it is ``removed``). The
    occurrence with the smallest doc_id and place stays, all others are to be removed. Null
    and empty texts have no passage.
    """
    checkpoint_dir(docs.sparkSession)
    chunks = _chunked(docs).checkpoint().withColumn("row", F.monotonically_increasing_id())
    end_at = lambda place: F.get("ends", place)
    places = chunks.select("row", "doc_id", F.posexplode("digests").alias("i", "digest"), "ends").select(
        "row", "doc_id", "digest", F.coalesce(end_at(F.col("i") - 1), F.lit(0)).alias("start"), end_at(F.col("i")).alias("middle"),
        F.coalesce(end_at(F.col("i") + 1), end_at(F.col("i"))).alias("end"),
    )
    place = F.struct("doc_id", "row", "start")
    shared = places.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    repeats = places.join(shared, "digest").select("row", "doc_id", F.struct("start", "middle", "end", (place != F.col("first")).alias("removed")).alias("chunk"))

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [_passages(*map(np.asarray, spans), min_chars) for spans in zip(*(frame[c] for c in ("starts", "middles", "ends", "removed")))]
            size = lambda spans, all_: sum(s["end"] - s["start"] for s in spans if all_ or s["removed"])
            out = pd.DataFrame({"doc_id": frame["doc_id"].array, "repeated_chars": [size(x, True) for x in found], "removed_chars": [size(x, False) for x in found], "passages": found})
            yield out[out["repeated_chars"] > 0]

    by_row = repeats.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.collect_list("chunk").alias("chunks"))
    return by_row.select("doc_id", F.col("chunks.start").alias("starts"), F.col("chunks.middle").alias("middles"), F.col("chunks.end").alias("ends"), F.col("chunks.removed").alias("removed")).mapInPandas(join, PASSAGES)
