"""Pack tokenised documents into training sequences with bounded-space online packing.

Each task keeps a fixed number of open windows.  A document's ids fill whole
windows first; what remains goes to the open window that it fills best.  When
no window has room, the fullest is topped up with the head of the piece and
emitted, so emitted windows have no padding.  What is left open at the end of a
task is merged there down to one window, and those last windows of all tasks
are merged with each other.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.token_ids import encoder
from hourglass.session import materialize

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
# Last windows of so many tasks are merged together.
MERGED_TASKS = 1024

_PIECES = "array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"
_SCHEMA = f"sequence_id long, n_tokens long, tokens binary, pieces {_PIECES}"
_ARROW_PIECES = pa.list_(pa.struct([(c, pa.int64()) for c in ("doc_id", "start", "length", "offset", "doc_tokens")]))


class Packer:
    """Places pieces (doc_id, start, ids as bytes, doc_tokens) into windows of ``size`` tokens."""

    def __init__(self, size: int = SEQUENCE_TOKENS, limit: int = OPEN_WINDOWS):
        self.size, self.limit = size, limit
        self.windows: dict[int, list] = {}
        self.room: list[tuple[int, int]] = []  # (free tokens, window), ascending
        self.next = 0

    def add(self, doc: int, ids: bytes) -> Iterator[list]:
        """Take a document; yields the windows that became full."""
        total, at = len(ids) // 4, 0
        while total - at >= self.size:
            yield [(doc, at, ids[4 * at : 4 * (at + self.size)], total)]
            at += self.size
        yield from self.place(doc, at, ids[4 * at :], total)

    def place(self, doc: int, start: int, ids: bytes, total: int) -> Iterator[list]:
        while ids:
            n = len(ids) // 4
            spot = bisect_left(self.room, (n, -1))
            if spot < len(self.room):
                free, window = self.room.pop(spot)
            elif len(self.room) < self.limit:
                free, window = self.size, self.next
                self.windows[window], self.next = [], self.next + 1
            else:
                free, window = self.room.pop(0)
                n = free
            self.windows[window].append((doc, start, ids[: 4 * n], total))
            start, ids = start + n, ids[4 * n :]
            if free > n:
                insort(self.room, (free - n, window))
            else:
                yield self.windows.pop(window)

    def finish(self) -> Iterator[list]:
        """Merge the open windows: the emptiest are dealt out to the others; at most one stays part full."""
        while len(self.room) > 1:
            _, window = self.room.pop()
            self.limit = len(self.room)
            for piece in self.windows.pop(window):
                yield from self.place(*piece)
        yield from self.windows.values()


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    A document's tokens are its text's ids by the vocabulary file and ``end_id``;
    a null or empty text has the end id alone.  Returns one row per sequence:
    ``sequence_id``, ``n_tokens``, ``tokens`` (little-endian unsigned 32-bit ids,
    padded with ``end_id`` to ``size``) and ``pieces``, which documents' tokens
    stand where.  Each token of a document lies in exactly one piece.  Extra
    columns are ignored and repeated rows are packed as often as they occur.
    """
    end = end_id.to_bytes(4, "little")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer = encoder(vocabulary), Packer(size)
        number, full = TaskContext.get().partitionId() << 33, []
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), own.encode_all(texts)):
                full += packer.add(doc, ids + end)
                if len(full) >= 1000:
                    yield _rows(full, number)
                    number, full = number + len(full), []
        full += packer.finish()
        yield _rows(full, number)

    done = materialize(docs.mapInArrow(packed, _SCHEMA), "packed-sequences")
    last = done.filter(F.col("n_tokens") < size)
    task = F.shiftright("sequence_id", 33)
    merged = last.groupBy(F.floor(task / MERGED_TASKS).alias("tasks")).applyInPandas(lambda rows: _merge(rows, size, end), _SCHEMA)
    return done.filter(F.col("n_tokens") == size).union(merged)


def _rows(windows: list[list], number: int) -> pa.RecordBatch:
    pieces = []
    for window in windows:
        at, own = 0, []
        for doc, start, ids, total in window:
            own.append({"doc_id": doc, "start": start, "length": len(ids) // 4, "offset": at, "doc_tokens": total})
            at += len(ids) // 4
        pieces.append(own)
    tokens = [b"".join(x[2] for x in window) for window in windows]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(range(number, number + len(windows)), pa.int64()),
            pa.array([len(x) // 4 for x in tokens], pa.int64()),
            pa.array(tokens, pa.binary()),
            pa.array(pieces, _ARROW_PIECES),
        ],
        names=["sequence_id", "n_tokens", "tokens", "pieces"],
    )


def _merge(rows: pd.DataFrame, size: int, end: bytes) -> pd.DataFrame:
    """Join part-full windows without cutting them: each, from the largest, into the window it fills best."""
    rows = rows.sort_values(["n_tokens", "sequence_id"], ascending=[False, True])
    merged: list[list] = []  # [tokens used, sequence id, ids, pieces]
    room: list[tuple[int, int]] = []
    for number, used, ids, pieces in rows[["sequence_id", "n_tokens", "tokens", "pieces"]].itertuples(index=False):
        spot = bisect_left(room, (used, -1))
        if spot == len(room):
            merged.append([0, number, b"", []])
            free, target = size, len(merged) - 1
        else:
            free, target = room.pop(spot)
        window = merged[target]
        window[3] += [{**p, "offset": p["offset"] + window[0]} for p in pieces]
        window[0], window[2] = window[0] + used, window[2] + ids
        insort(room, (free - used, target))
    return pd.DataFrame(
        [(number, used, ids + end * (size - used), pieces) for used, number, ids, pieces in merged],
        columns=["sequence_id", "n_tokens", "tokens", "pieces"],
    )
