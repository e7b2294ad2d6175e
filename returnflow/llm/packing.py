"""Packing tokenized documents into training sequences by best fit.

Every task packs its own pieces by best fit, longest first.  Full and nearly
full sequences are done; the emptiest go up one level of a merge tree, where
eight tasks' leftovers meet in one and are packed again, now as items.  A task
sends up at most one in eight of its sequences, so no task ever receives more
than a first-level task did, however the lengths are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .tokens import default_vocabulary, token_ids

SEQUENCE = 2048
FAN_IN = 8
END_OF_TEXT = 0
TASK_PIECES = 50_000


def cuts(tokens: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter."""
    first = tokens % longest or longest
    return [(0, min(first, tokens))] + [(at, longest) for at in range(first, tokens, longest)]


def token_pieces(docs: DataFrame, vocabulary: str | None = None, longest: int = SEQUENCE) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every piece.

    A document is its text's token ids and one end-of-text id; null counts as
    empty.  ``ids`` holds them as unsigned little-endian 32-bit numbers.
    ``vocabulary`` is that of ``tokens.token_ids``; every executor must be able
    to open it.
    """
    vocabulary = vocabulary or default_vocabulary()
    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py() or "", vocabulary).tobytes() + end
                for piece, (start, length) in enumerate(cuts(len(ids) // 4, longest)):
                    rows.append((doc, piece, start, length, ids[4 * start : 4 * (start + length)]))
                held += len(ids)
                if held > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where least is left."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a bin has r left
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[item]
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room[room - need].append(at)
        rooms |= 1 << (room - need)
    return bins


def packed(pieces: DataFrame, size: int = SEQUENCE, nearly_full: float = 0.99) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``, their place in it.

    ``pieces`` has a ``length`` from 1 to ``size``; its columns come back in a
    struct ``piece``.  Every piece is placed, whole, and sequences have no gaps.
    An empty table gives an empty result.
    """
    length = F.col("length").cast("long")
    inner = F.struct(F.struct("*").alias("piece"), length.alias("length"), F.lit(0).cast("long").alias("offset"))
    items = pieces.select(length.alias("filled"), F.array(inner).alias("items"))
    kind = items.withColumn("up", F.lit(False)).schema

    def packer(last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if len(b)]
            if not held:
                return
            filled = [n for b in held for n in b.column(0).to_pylist()]
            bins = best_fit(filled, size)
            sums = np.array([sum(filled[i] for i in b) for b in bins], np.int64)
            up = np.zeros(len(bins), bool)
            if not last:
                emptiest = np.argsort(sums, kind="stable")[: -(-len(bins) // FAN_IN)]
                up[emptiest] = sums[emptiest] < nearly_full * size
            order = np.concatenate([np.array(b, np.int64) for b in bins])
            inside = pa.concat_arrays([b.column(1) for b in held]).take(pa.array(order))
            flat = inside.flatten()
            item_ends = np.append(0, np.cumsum(inside.value_lengths().to_numpy(zero_copy_only=False)))
            ends = item_ends[np.append(0, np.cumsum([len(b) for b in bins]))]
            lengths = flat.field("length").to_numpy()
            at = np.cumsum(lengths) - lengths
            at -= np.repeat(at[ends[:-1]], np.diff(ends))
            flat = pa.StructArray.from_arrays([flat.field("piece"), flat.field("length"), pa.array(at)], ["piece", "length", "offset"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            yield from pa.Table.from_arrays([pa.array(sums), lists, pa.array(up)], ["filled", "items", "up"]).to_batches(5_000)

        return pack

    tasks = -(-pieces.count() // TASK_PIECES)
    items = items.repartition(max(tasks, 1))
    done: list[DataFrame] = []
    while True:
        level = stored(items.mapInArrow(packer(tasks <= 1), kind), "packed-sequences")
        done.append(level.where("not up").select("items"))
        if tasks <= 1:
            break
        tasks = -(-tasks // FAN_IN)
        items = level.where("up").select("filled", "items").repartition(tasks)
    sequences = done[0]
    for part in done[1:]:
        sequences = sequences.unionByName(part)
    return sequences.withColumn("sequence_id", F.monotonically_increasing_id()).select(
        "sequence_id", F.explode("items").alias("item")
    ).select("item.piece", "sequence_id", "item.offset")


def packed_tokens(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """The rows of ``pieces``, all columns unchanged, with their place as ``packed`` gives it.

    Only lengths go through the packing, so tasks hold no ids.  A key of its own
    leads each piece back to its ids, also where documents repeat.
    """
    keyed = stored(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "token-pieces")
    places = packed(keyed.select("piece_key", "length"), size).select("piece.piece_key", "sequence_id", "offset")
    return keyed.join(places, "piece_key").drop("piece_key")
