"""SentencePiece BPE encoding and decoding in NumPy, one Arrow batch at a time.

A text is cut into words (leading spaces and what follows up to the next space), each
different word is encoded once, and the ids of all texts are gathered from that table.
New words of a batch are merged together: their characters lie in one flat array, and in
each round every word applies its best-ranked merge at all places at once, leftmost
first, until no pair can merge.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_RANK = np.iinfo(np.int32).max
#: Different words whose ids a worker keeps before it starts the table anew.
WORDS_KEPT = 150_000


class PieceModel:
    """Merge table, byte pieces and piece texts of a SentencePiece BPE model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        pieces = [model.id_to_piece(i) for i in range(self.size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(self.size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        self.surface = [
            b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.is_byte = np.zeros(self.size, dtype=bool)
        for value, i in enumerate(self.byte_ids):
            self.surface[i], self.is_byte[i] = bytes([value]), True
        self._merge_table([p for p, s in zip(pieces, special) if not s], model)

    def _merge_table(self, pieces: list[str], model) -> None:
        """Ranks of all pairs of symbols that form a piece; better scores have lower ranks.

        Characters that are no piece get ids above the vocabulary and never merge.
        """
        pairs = [
            (self.ids[left] * self.size + self.ids[right], self.ids[piece])
            for piece in pieces for cut in range(1, len(piece))
            if (left := piece[:cut]) in self.ids and (right := piece[cut:]) in self.ids
        ]
        keys, merged = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T
        self.keys = keys.astype(np.int32 if self.size**2 < 2**31 else np.int64)
        self.merged = merged.astype(np.int32)
        scores = np.array([model.get_score(int(i)) for i in self.merged])
        self.ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pieces_of_rank = np.unique(np.stack([self.ranks, self.merged]), axis=1)[0]
        self.shared = np.bincount(pieces_of_rank) > 1

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of neighbouring symbols; ``NO_RANK`` where they form no piece."""
        pieces = (left < self.size) & (right < self.size)
        key = np.where(pieces, left, 0).astype(self.keys.dtype) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = (self.keys[at] == key) & pieces
        return np.where(hit, self.ranks[at], NO_RANK), self.merged[at]

    def _next_merges(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging the symbols at ``at`` with the next one of their word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, merged = self.pair_ranks(symbols[at], symbols[after])
        rank[(word[at] != word[after]) | (at == after)] = NO_RANK
        return rank, merged

    def _leftmost(self, take: np.ndarray, rank: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Which of the chosen merges go first.

        Of merges that share a symbol with the one before, every other goes, leftmost first.
        Where several pieces share a rank (runs of spaces), a merge can make the next-best
        one, so each word does only its leftmost.
        """
        place = np.arange(len(take))
        begins = take & ~np.append(False, take[:-1])
        alternate = (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
        chosen = np.flatnonzero(take)
        later = chosen[1:][word[chosen[1:]] == word[chosen[:-1]]]
        alternate[later[self.shared[rank[later]]]] = False
        return alternate

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one flat array, and how many each word has."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        distinct, which = np.unique(chars, return_inverse=True)
        known = np.array([self.ids.get(chr(c), self.size + i) for i, c in enumerate(distinct)], dtype=np.int32)
        symbols, word = known[which], np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        rank, merged = self._next_merges(symbols, word, np.arange(len(symbols)))
        done_symbols, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(rank, starts)
            ready = np.repeat(lowest == NO_RANK, sizes)  # nothing left to merge in these words
            done_symbols.append(symbols[ready])
            done_words.append(word[ready])
            take = (rank == np.repeat(lowest, sizes)) & ~ready
            take &= self._leftmost(take, rank, word)
            symbols[take] = merged[take]
            keep = ~np.append(False, take[:-1]) & ~ready
            after = np.append(take, [False, False])
            changed = take | after[1:-1] | after[2:]
            symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
            at = np.flatnonzero(changed[keep])
            rank[at], merged[at] = self._next_merges(symbols, word, at)
        flat, owner = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(flat[order], owner[order], distinct, len(words))

    def _with_bytes(self, flat: np.ndarray, owner: np.ndarray, distinct: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
        rare = flat >= self.size
        if rare.any():
            coded = [np.frombuffer(chr(c).encode("utf-8", "replace"), dtype=np.uint8) for c in distinct[flat[rare] - self.size]]
            times = np.ones(len(flat), dtype=np.int64)
            times[rare] = [len(b) for b in coded]
            rare, flat, owner = np.repeat(rare, times), np.repeat(flat, times), np.repeat(owner, times)
            flat[rare] = self.byte_ids[np.concatenate(coded)]
        return flat, np.bincount(owner, minlength=n)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that form no character give one replacement character each."""
        body = b"".join(map(self.surface.__getitem__, ids.tolist()))
        try:
            text = body.decode()
        except UnicodeDecodeError:
            text = "".join(self._runs(ids))
        return text[1:] if text.startswith(" ") else text

    def _runs(self, ids: np.ndarray) -> Iterator[str]:
        """Decode runs of byte pieces on their own, so that their faults touch no other piece."""
        flags = self.is_byte[ids]
        for part in np.split(ids, np.flatnonzero(flags[1:] != flags[:-1]) + 1):
            data = b"".join(map(self.surface.__getitem__, part.tolist()))
            yield _decode_bytes(data) if self.is_byte[part[0]] else data.decode()


def _decode_bytes(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        out, at = [], 0
        while at < len(data):
            for width in (1, 2, 3, 4):
                try:
                    out.append(data[at : at + width].decode())
                    break
                except UnicodeDecodeError:
                    continue
            else:
                width = 1
                out.append("�")
            at += width
        return "".join(out)


class PieceEncoder:
    """Encodes texts through a table of words already seen."""

    def __init__(self, model: PieceModel, words_kept: int = WORDS_KEPT):
        self.model, self.words_kept = model, words_kept
        self._clear()

    def _clear(self) -> None:
        self.places: defaultdict[str, int] = defaultdict(count().__next__)  # a new word gets the next place
        self.flat = np.empty(0, dtype=np.int32)
        self.offsets = np.zeros(1, dtype=np.int64)

    def _places_of(self, words: Iterable[str]) -> np.ndarray:
        """Place of each word in the table, where new words are encoded and added."""
        known = len(self.places)
        at = np.fromiter(map(self.places.__getitem__, words), dtype=np.int64)
        if len(self.places) > known:
            flat, counts = self.model.encode_words(list(islice(self.places, known, None)))
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(counts)])
        return at

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, between the begin and end ids."""
        if len(self.places) > self.words_kept:
            self._clear()
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        at = self._places_of(chain.from_iterable(split))
        sizes = self.offsets[at + 1] - self.offsets[at]
        ends = np.cumsum(sizes)
        flat = self.flat[np.repeat(self.offsets[at] - ends + sizes, sizes) + np.arange(sizes.sum())]
        cuts = np.append(0, ends)[np.cumsum([0, *map(len, split)])]
        begin, end = np.int32([self.model.begin]), np.int32([self.model.end])
        return [np.concatenate([begin, flat[a:b], end]) for a, b in pairwise(cuts)]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def _in_slices(frames: Iterator[pd.DataFrame], chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches into runs of rows whose texts together have about ``chars`` characters."""
    for frame in frames:
        part = (frame["text"].str.len().cumsum() // chars).to_numpy()
        for _, rows in frame.groupby(part, sort=True):
            yield rows


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every document's whole text: ``doc_id, n_tokens, ids``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, repeated rows stay
    repeated, and a null text is encoded as an empty one (begin and end ids only).
    ``model_path`` is a SentencePiece BPE model file that every executor can open.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(PieceModel(model_path))
        for rows in _in_slices(frames):
            ids = encoder.encode(rows["text"].tolist())
            yield pd.DataFrame({"doc_id": rows["doc_id"].array, "n_tokens": [len(i) for i in ids], "ids": ids})

    schema = StructType([StructField("doc_id", LongType()), StructField("n_tokens", LongType()), StructField("ids", ArrayType(IntegerType(), False))])
    return _texts(docs).mapInPandas(encode, schema)


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every document, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: hex digests of the ids as
    little-endian unsigned 32-bit integers and of the decoded text in UTF-8.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = PieceModel(model_path)
        encoder = PieceEncoder(model)
        for rows in _in_slices(frames):
            ids = encoder.encode(rows["text"].tolist())
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].array,
                "n_tokens": [len(i) for i in ids],
                "ids_sha256": [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(model.decode(i).encode()).hexdigest() for i in ids],
            })

    schema = StructType([StructField("doc_id", LongType()), StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return _texts(docs).mapInPandas(digest, schema)


def default_model_path() -> str:
    """``piece_bpe_32k.model`` in the folder that the setting TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
