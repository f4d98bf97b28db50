"""Chat formatting: conversations cut into training windows of bounded length.

Prefix sums of turn tokens choose where a window ends, always between turns. Each window
repeats the system turn and some of the latest history, so that its new turns have their
context. The loss mask covers new assistant texts only: a repeated answer is never learned
twice. Turns are marked by control strings, which texts cannot forge as they are escaped.

A conversation is read in order as a stream. Only one window is held at a time, however
long the conversation is.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

HEAD, TAIL = "### ", "</turn>\n"
#: A marked turn: escaped role, escaped text.
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)
#: What counts as a token when no other count is given.
TOKEN = r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]"
WINDOWS = "conv_id long, window long, text string, n_tokens long, n_repeated int, loss array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Budget:
    """Tokens of a window, and how many of them may repeat earlier turns."""

    window: int = 2048
    history: int = 512


def escape(text: str) -> str:
    """The text with control strings broken up by backslashes."""
    return re.sub("#(?=##)", r"#\\", text.replace("\\", "\\\\")).replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _format(turns: list[dict], n_repeated: int) -> dict:
    """Text, loss mask and token count of the turns of one window."""
    parts, loss, at = [], [], 0
    for i, turn in enumerate(turns):
        head = f"{HEAD}{escape(turn['role']).replace(':', '\\:')}: "
        body = escape(turn["text"])
        if i >= n_repeated and turn["role"] == "assistant" and body:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, TAIL]
        at += len(head) + len(body) + len(TAIL)
    return {"text": "".join(parts), "n_tokens": sum(t["n_tokens"] for t in turns), "n_repeated": n_repeated, "loss": loss}


def windows_of(turns: Iterable[dict], budget: Budget = Budget()) -> Iterator[dict]:
    """Cut one conversation, given in order, into windows.

    A turn that exceeds the budget by itself still gets a window, without history.
    """
    system: list[dict] = []
    held: list[dict] = []  # history, then new turns
    sums = [0]  # prefix sums of their tokens
    n_history = 0

    def window() -> dict:
        return _format([*system, *held], len(system) + n_history) if started else _format(held, 0)

    started = False  # whether the system turn was already written
    for place, turn in enumerate(turns):
        room = budget.window - (system[0]["n_tokens"] if system else 0)
        if len(held) > n_history and sums[-1] + turn["n_tokens"] > room:
            yield window()
            if not started and held[0].get("leads"):
                system, room = [held[0]], budget.window - held[0]["n_tokens"]
                held, sums = held[1:], [s - sums[1] for s in sums[1:]]
            started = True
            allowed = min(budget.history, room - turn["n_tokens"])
            first = bisect_left(sums, sums[-1] - allowed) if allowed > 0 else len(held)
            held = held[first:]
            sums = [s - sums[first] for s in sums[first:]]
            n_history = len(held)
        elif n_history and len(held) == n_history and sums[-1] + turn["n_tokens"] > room:
            first = bisect_right(sums, sums[-1] + turn["n_tokens"] - room)
            held, sums, n_history = held[first:], [s - sums[min(first, len(held))] for s in sums[first:]] or [0], max(0, n_history - first)
        held.append(turn | {"leads": place == 0 and turn["role"] == "system"})
        sums.append(sums[-1] + turn["n_tokens"])
    if len(held) > n_history:
        yield window()


def format_conversations(turns: DataFrame, budget: Budget = Budget(), count_tokens: Callable = lambda text: F.regexp_count(text, F.lit(TOKEN))) -> DataFrame:
    """Training windows of every conversation, the windows of one conversation together in order.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Null roles and
    texts count as empty, rows without a conv_id form one conversation, and turns with equal
    numbers are ordered by role and text; repeated rows stay. Returns ``conv_id, window, text,
    n_tokens``, ``n_repeated`` (turns at the start that an earlier window has) and ``loss``
    (spans of ``text`` to learn from, in code points).
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), count_tokens(text).cast("long").alias("n_tokens"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for part in range(0, len(batch), 500) for row in batch.slice(part, 500).to_pylist())
        for conv_id, own in groupby(stream, lambda row: row["conv_id"]):
            for number, found in enumerate(windows_of(own, budget)):
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "window": number} | found], schema=schema)

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("n_repeated", pa.int32()), ("loss", spans)])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, WINDOWS)


def read_turns(text: str, n_repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of the new turns of a window."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)[n_repeated:]]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back and sum up each conversation.

    ``windows`` comes straight from :func:`format_conversations`, in its order. Returns
    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed of each turn),
    ``loss_chars, loss_sha256`` (text under the loss mask) and ``formatted_chars``.
    """
    columns = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for part in range(len(batch)) for row in batch.slice(part, 1).to_pylist())
        for conv_id, own in groupby(stream, lambda row: row["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted = n_windows = 0
            for window in own:
                for role, text in read_turns(window["text"], window["n_repeated"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in window["loss"]:
                    learned = unescape(window["text"][span["start"] : span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                formatted += len(window["text"])
                n_windows += 1
            row = (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted, n_windows)
            yield pa.RecordBatch.from_pylist([dict(zip((c for c, _ in columns), row))], schema=pa.schema(columns))

    return windows.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long")
