"""Repair of conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation is nothing, or an optional system turn and then pairs of a
user's and an assistant's turn.  Its turns are kept (K), given another role (R),
deleted (D), or empty ones are inserted (I), at the least total cost.  Of equally
cheap repairs the one whose audit, the string of these letters, comes first in
ASCII order is taken.

Costs run backwards over the places before each turn and the four states a repair
can be in there.  Every edit that lies on a cheapest repair is then a node of a
graph whose arcs lead to the edit after it.  Nodes are ranked by their audits'
first letter, then by two, four, eight letters, and so on: the rank of twice the
length follows from the node's own and that of the node so many edits on, which
doubled pointers name.  The least rank where a conversation starts picks its
repair, and the same pointers list its edits.

Only one letter per turn, and where the turn is stored, meets the other turns of
its conversation in one task; texts are joined to the repair afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored

BLANKS = " \t\n\x0b\f\r"
FAULTS = ["none", "blank", "duplicate", "truncated"]
INITIALS = ["", "s", "u", "a"]
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, KEEP, RELABEL = range(4)
ROLES = np.array([None, None, "user", "assistant"], object)

# States of a repair: nothing said, system, user or assistant said last.
# The state after a turn that gets the role due, and after one that keeps its own.
DUE = np.array([2, 2, 3, 2])
KEPT = np.full((4, 4), -1)
KEPT[1, 0], KEPT[2, [0, 1, 3]], KEPT[3, 2] = 1, 2, 3
FAR = np.int32(1 << 28)
SURCHARGE = np.array([0, FAR, FAR, 1], np.int32)
SOUND = np.zeros((4, 4), bool)
SOUND[1, 2] = SOUND[2, 3] = SOUND[3, 2] = True

CELLS = 1 << 16
WINDOW = 1 << 12


def _prices(codes: np.ndarray, here: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is left to pay with each edit (last axis, D I K R) from each state, and the state it leads to.

    ``codes`` are turns as fault * 4 + initial; ``here`` and ``after`` hold the
    cost from each state before and after the turn to the end.
    """
    extra = SURCHARGE[codes >> 2][..., None]
    own = KEPT[codes & 3]
    due = np.broadcast_to(DUE, own.shape)
    kept = np.where(own >= 0, np.take_along_axis(after, np.maximum(own, 0), -1), FAR) + extra
    paid = np.stack([after + 3, here[..., DUE] + 2, kept, after[..., DUE] + 2 + extra], -1)
    return paid, np.stack([np.broadcast_to(np.arange(4), own.shape), due, own, due], -1)


def _costs_to_end(codes: np.ndarray) -> np.ndarray:
    """The least cost from each place and state; the column after the last is out of reach."""
    n, places = codes.shape
    left = np.full((n, places + 1, 4), FAR, np.int32)
    for i in range(places - 1, -1, -1):
        here = np.tile(np.array([0, FAR, FAR, 0], np.int32), (n, 1)) if i == places - 1 else (
            _prices(codes[:, i], left[:, i], left[:, i + 1])[0].min(-1)
        )
        user, assistant = np.minimum(here[:, 2], here[:, 3] + 2), np.minimum(here[:, 3], here[:, 2] + 2)
        left[:, i] = np.stack([np.minimum(here[:, 0], user + 2), np.minimum(here[:, 1], user + 2), user, assistant], -1)
    return left


def _least_audits(codes: np.ndarray, left: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters (4: none) and the states after them, one row per conversation.

    ``codes`` ends with a column for the place after the last turn.  The graph is
    built for a window of places at a time, so its size has a bound.
    """
    n, places = codes.shape
    state = np.zeros(n, np.int64)
    letters, states = [], []
    for low in range(0, places, WINDOW):
        width = min(WINDOW, places - low)
        paid, to = _prices(codes[:, low : low + width], left[:, low : low + width], left[:, low + 1 : low + width + 1])
        edits = np.flatnonzero(paid == left[:, low : low + width, :, None])
        letter, to = edits & 3, to.reshape(-1)[edits]
        place = edits >> 4
        node = (place + place // width) * 4 + (edits >> 2 & 3)
        target = (place + place // width + (letter != INSERT)) * 4 + to
        none = len(edits)
        first = np.full(n * (width + 1) * 4, none)
        first[node[::-1]] = np.arange(none)[::-1]
        ahead = np.append(first[target], none)
        rank = np.append(letter + 1, 0)
        hops = []
        while (ahead != none).any():
            hops.append(ahead)
            rank = np.unique(rank * (none + 5) + rank[ahead], return_inverse=True)[1]
            ahead = ahead[ahead]

        began = starts < low + width
        root = np.full(n * (width + 1) * 4, -1)
        root[((np.arange(n) * (width + 1) + np.maximum(starts - low, 0)) * 4 + state)[began]] = np.flatnonzero(began)
        openers = np.flatnonzero(root[node] >= 0)
        openers = openers[np.argsort(-rank[openers], kind="stable")]
        path = np.full(n, none)
        path[root[node[openers]]] = openers
        path = path[:, None]
        for hop in hops:
            path = np.concatenate([path, hop[path]], 1)
        letters.append(np.append(letter, 4)[path])
        states.append(np.append(to, 0)[path])
        steps = (path != none).sum(1)
        state = np.where(steps > 0, states[-1][np.arange(n), np.maximum(steps - 1, 0)], state)
    return np.concatenate(letters, 1), np.concatenate(states, 1)


def cheapest_repairs(turns: pa.Array) -> pa.Table:
    """The repair of each conversation, given as a string with a letter per turn.

    The letter is ``A`` plus 4 times the turn's fault plus its role's initial, by
    their places in ``FAULTS`` and ``INITIALS``.  Returns the ``blank``,
    ``duplicate`` and ``truncated`` turns, the ``illegal`` pairs of neighbours,
    ``cost``, ``audit`` and the repaired ``turns``: where each comes from
    (``source``, null if inserted) and its new ``role`` (null if kept).
    """
    ends = np.frombuffer(turns.buffers()[1], np.int32)[turns.offset : turns.offset + len(turns) + 1].astype(np.int64)
    raw = np.frombuffer(turns.buffers()[2], np.uint8) - 65 if ends[-1] else np.zeros(0, np.uint8)
    lengths = np.diff(ends)
    order = np.argsort(lengths, kind="stable")
    tables, at = [], 0
    while at < len(order):
        to = at + 1
        while to < len(order) and (to + 1 - at) * (lengths[order[to]] + 1) <= CELLS:
            to += 1
        here = order[at:to]
        longest = lengths[here[-1]]
        # Aligned to the right: all conversations end in the same column.
        starts = longest - lengths[here]
        there = np.arange(longest + 1) >= starts[:, None]
        there[:, longest] = False
        codes = np.zeros(there.shape, np.uint8)
        codes[there] = np.concatenate([raw[ends[c] : ends[c + 1]] for c in here])
        left = _costs_to_end(codes)
        letters, states = _least_audits(codes, left, starts)
        edits = letters < 4
        counts = edits.sum(1)
        source = np.cumsum(edits & (letters != INSERT), 1) - 1
        kept = edits & (letters != DELETE)
        pairs = there[:, :-1] & there[:, 1:]
        rows = pa.StructArray.from_arrays(
            [pa.array(source[kept], pa.int32(), mask=letters[kept] == INSERT),
             pa.array(np.where(letters[kept] == KEEP, None, ROLES[states[kept]]), pa.string())], ["source", "role"],
        )
        bounds = lambda sizes: pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        tables.append(pa.table({
            **{fault: ((codes >> 2 == k) & there).sum(1) for k, fault in enumerate(FAULTS) if k},
            "illegal": (pairs & ~SOUND[codes[:, :-1] & 3, codes[:, 1:] & 3]).sum(1),
            "cost": left[np.arange(len(here)), starts, 0].astype(np.int64),
            "audit": pa.StringArray.from_buffers(len(here), bounds(counts).buffers()[1], pa.py_buffer(LETTERS[letters[edits]].tobytes())),
            "turns": pa.ListArray.from_arrays(bounds(kept.sum(1)), rows),
        }))
        at = to
    return pa.concat_tables(tables).take(pa.array(np.argsort(order)))


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and its turns once repaired.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  Turns are taken by number (null first), then role and text.  A
    turn's first fault counts: without text but blanks; role and text said
    before in its conversation; text not ended by ``.``, ``!`` or ``?``.
    Keeping a turn costs nothing, another role 2, deleting 3, inserting 2, and
    each truncated turn that stays 1; blank and repeated turns must go.

    Returns (``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``,
    ``illegal``, ``cost``, ``audit``), ``gaps`` being the turn numbers that miss
    between the first and the last, and (``conv_id``, ``at``, ``role``,
    ``text``), ``at`` counting from 0.  Null roles and texts are empty, turns
    without a ``conv_id`` form one conversation, and no turns give no rows.
    """
    empty = F.lit("")
    rows = stored(
        turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
        .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id()),
        "ordered-turns",
    )
    said = F.md5(F.concat(F.coalesce(F.col("conv_id").cast("string"), empty), F.lit(":"), F.length("role").cast("string"), F.lit(":"), "role", "text"))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.array_position(F.array(*map(F.lit, INITIALS[1:])), F.left("role", F.lit(1)))
    marks = rows.select("conv_id", "turn", "place", said.alias("said"), last.alias("last"), initial.alias("initial"))
    again = marks.groupBy("said").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    fault = F.when(F.col("last") == "", 1).when(F.col("place") > F.col("first"), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    listed = marks.join(again, "said", "left").select("conv_id", F.struct("place", "turn", F.char(65 + 4 * fault + F.col("initial")).alias("code")).alias("row"))
    gathered = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    known = F.array_distinct(F.array_compact("rows.turn"))
    whole = gathered.select(
        "conv_id", F.col("rows.place").alias("places"), F.array_join("rows.code", "").alias("codes"),
        F.coalesce(F.array_max(known) - F.array_min(known) + 1 - F.size(known), F.lit(0)).cast("long").alias("gaps"),
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = pa.Table.from_batches([batch]).drop_columns("codes")
                fixed = cheapest_repairs(batch.column("codes"))
                for name in fixed.column_names:
                    found = found.append_column(name, fixed[name])
                yield from found.combine_chunks().to_batches()

    kind = T.StructType([f for f in whole.schema if f.name != "codes"])
    for name in [*FAULTS[1:], "illegal", "cost"]:
        kind = kind.add(name, "long")
    kind = kind.add("audit", "string").add("turns", T.ArrayType(T.StructType().add("source", "integer").add("role", "string")))
    repairs = stored(whole.mapInArrow(repair, kind), "conversation-repairs")

    taken = F.transform("turns", lambda t: F.struct(F.get("places", t["source"]).alias("place"), t["role"].alias("new_role")))
    edited = repairs.select("conv_id", F.posexplode(taken).alias("at", "edit")).select("conv_id", "at", "edit.*")
    kept = edited.where("place is not null").join(rows.select("place", "role", "text"), "place").select(
        "conv_id", "at", F.coalesce("new_role", "role").alias("role"), "text"
    )
    added = edited.where("place is null").select("conv_id", "at", F.col("new_role").alias("role"), empty.alias("text"))
    return repairs.drop("places", "turns"), kept.unionByName(added)
