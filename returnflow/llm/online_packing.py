"""Packing token sequences as documents stream by, with few windows open.

Each task holds a fixed number of open windows and reads its documents once.  A
document, or what is left of it, goes whole into the window where it leaves the
least room.  If it fits into none, a new window opens; once all are open, it is
cut so that its first part fills the fullest one, which is then emitted.  So
every emitted window is full, memory has a bound, and ids are never gathered by
length or document.

What the open windows hold in the end is merged: the tasks of the next level read
the leftovers of 64 tasks each in the same way, until one task is left.  It fills
one window after the other and cuts the last tokens at powers of two, the lengths
that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .tokens import default_vocabulary, token_ids

SEQUENCE = 2048
OPEN_WINDOWS = 32
FAN_IN = 64
END_OF_DOCUMENT = 1
BATCH_BYTES = 4 << 20

# A piece: doc_id, where it starts in its document, its ids, and the document's ids in all.
Piece = tuple[int | None, int, np.ndarray, int]


class Windows:
    """At most ``most`` open windows of ``size`` ids; ``full`` collects the emitted ones."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.open: list[list[Piece]] = []
        self.room: list[int] = []
        self.full: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        doc, start, ids, tokens = piece
        while len(ids):
            fits = [(room, i) for i, room in enumerate(self.room) if room >= len(ids)]
            if fits:
                room, at = min(fits)
            elif len(self.open) < self.most or len(ids) >= self.size:
                self.open.append([])
                self.room.append(self.size)
                room, at = self.size, len(self.open) - 1
            else:
                room, at = min((room, i) for i, room in enumerate(self.room))
            part, ids = ids[:room], ids[room:]
            self.open[at].append((doc, start, part, tokens))
            self.room[at] -= len(part)
            start += len(part)
            if not self.room[at]:
                self.full.append(self.open.pop(at))
                self.room.pop(at)


def powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """The window's pieces cut into windows whose lengths are powers of two, longest first."""
    length = sum(len(piece[2]) for piece in window)
    out = []
    for bit in reversed(range(length.bit_length())):
        if length >> bit & 1:
            part = Windows(1 << bit, 1)
            rest = []
            for doc, start, ids, tokens in window:
                took = 0 if part.full else min(len(ids), part.room[0] if part.room else part.size)
                part.add((doc, start, ids[:took], tokens))
                if took < len(ids):
                    rest.append((doc, start + took, ids[took:], tokens))
            out += part.full
            window = rest
    return out


def packed_online(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """All documents' token ids, packed into sequences of at most ``size``.

    A document is its text's ids and one end-of-document id; null counts as
    empty.  Returns a row per piece: ``doc_id``, ``start`` (its document's ids
    before it), ``length``, ``ids`` (unsigned little-endian 32-bit numbers),
    ``doc_tokens`` (ids of the whole document), ``sequence_id``, and ``offset``,
    its place there.  Sequences have no gaps, and each is full or as long as a
    power of two.  Rows that repeat a ``doc_id`` are documents of their own.
    Other columns are not read, and an empty table gives an empty result.
    ``vocabulary`` is that of ``tokens.token_ids``; every executor must be able
    to open it.
    """
    vocabulary = vocabulary or default_vocabulary()
    kind = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, leftover boolean"
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    names = [field.split()[0] for field in kind.split(", ")]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        end = np.array([END_OF_DOCUMENT], "<u4")
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", vocabulary), end)
                yield doc, 0, ids, len(ids)

    def leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc, start, ids, tokens in zip(*(column.to_pylist() for column in batch.columns)):
                yield doc, start, np.frombuffer(ids, "<u4"), tokens

    def packer(pieces_of, level: int, last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = (level << 56) + (TaskContext.get().partitionId() << 32)
            rows: list[tuple] = []
            held = 0

            def write(windows: list[list[Piece]], leftover: bool = False) -> None:
                nonlocal number, held
                for window in windows:
                    offset = 0
                    for doc, start, ids, tokens in window:
                        rows.append((doc, start, len(ids), ids.tobytes(), tokens, number, offset, leftover))
                        offset += len(ids)
                    held += 4 * offset
                    number += 1

            def batch_of() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

            windows = Windows(size, 1 if last else open_windows)
            for piece in pieces_of(batches):
                windows.add(piece)
                write(windows.full)
                windows.full.clear()
                if held > BATCH_BYTES:
                    yield batch_of()
                    rows.clear()
                    held = 0
            for window in windows.open:
                write(powers_of_two(window) if last else [window], not last)
            if rows:
                yield batch_of()

        return pack

    level, last = 0, False
    done: DataFrame | None = None
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packer(texts, 0, False), kind), "online-sequences")
    while True:
        full = rows.where("not leftover").drop("leftover")
        done = full if done is None else done.unionByName(full)
        if last:
            return done
        rest = rows.where("leftover")
        tasks = -(-rest.select(F.shiftright("sequence_id", 32)).distinct().count() // FAN_IN)
        level, last = level + 1, tasks <= 1
        rest = rest.select("doc_id", "start", "ids", "doc_tokens").repartition(max(tasks, 1))
        rows = stored(rest.mapInArrow(packer(leftovers, level, last), kind), "online-sequences")
