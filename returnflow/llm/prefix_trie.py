"""The trie of turn sequences with which conversations begin.

Many conversations share their first turns.  A node of the trie is a distinct
sequence of first turns; its members are the conversations that begin with it.

Conversations are sorted by their sequence and dealt into shards, so a prefix that
a third of them share spans as many shards as it needs.  A shard numbers its
distinct turns and packs its trie into a double array: the child of node ``s`` by
turn ``t`` lies at ``BASE[s] + t``, where ``CHECK`` holds ``s``.  Walking all
conversations through the arrays counts members, and running back along ``CHECK``
sums up subtrees.

Two neighbouring shards share only nodes on the last sequence of one and the first
of the other.  Those nodes' counts are added up over all shards, less what both
have counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16
SHARD_TURNS = 200_000
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class DoubleArray:
    """BASE and CHECK of a trie whose nodes are added level by level; the root is 0."""

    def __init__(self, cells: int):
        self.base = np.zeros(cells, np.int64)
        self.check = np.full(cells, -1)
        self.used = np.zeros(cells, bool)
        self.used[0] = True
        self.free = 1

    def _room(self, cells: int) -> None:
        more = cells - len(self.used)
        if more > 0:
            more = max(more, len(self.used))
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))
            self.used = np.append(self.used, np.zeros(more, bool))

    def _places(self, count: int) -> np.ndarray:
        """The first free cells; only a stretch as long as needed is searched."""
        width = count
        while True:
            width = 2 * width + 64
            self._room(self.free + width)
            places = self.free + np.flatnonzero(~self.used[self.free : self.free + width])
            if len(places) >= count:
                return places[:count]

    def add(self, nodes: np.ndarray, turns: np.ndarray) -> None:
        """Give each node its children; ``nodes`` is sorted and lists a node once per child."""
        heads = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        sizes = np.diff(np.append(heads, len(nodes)))
        # The search moves on from node to node; cells it leaves free go to nodes with one child.
        at = self.free
        for head, size in zip(heads[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            children = turns[head : head + size]
            span = int(children[-1] - children[0]) + 1
            while True:
                self._room(at + span)
                if not self.used[at + children - children[0]].any():
                    break
                at += 1
            self._place(nodes[head : head + 1], children, at - children[:1])
        only = heads[sizes == 1]
        self._place(nodes[only], turns[only], self._places(len(only)) - turns[only])
        self.free = int(self._places(1)[0])

    def _place(self, nodes: np.ndarray, turns: np.ndarray, base: np.ndarray) -> None:
        self.base[nodes] = base
        self.used[base + turns] = True
        self.check[base + turns] = nodes

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        found = self.base[nodes] + turns
        assert (self.check[found] == nodes).all()
        return found


def shard_nodes(convs: np.ndarray, paths: list[bytes], words: np.ndarray) -> dict[str, np.ndarray | pa.Array | list]:
    """All nodes of sorted conversations, with counts over this shard alone.

    ``paths`` holds the digests of a conversation's turns end to end, ``words``
    the words of all turns, one conversation after the other.
    """
    lengths = np.array([len(p) // DIGEST for p in paths])
    starts = np.cumsum(lengths) - lengths
    depths = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    # Turns are numbered as they first appear level by level, so siblings get neighbouring numbers.
    levels = np.argsort(depths, kind="stable")
    _, first, number = np.unique(np.frombuffer(b"".join(paths), f"S{DIGEST}")[levels], return_index=True, return_inverse=True)
    turns = np.empty(len(depths), np.int64)
    turns[levels] = np.argsort(np.argsort(first))[number]
    distinct = len(first) + 1

    trie = DoubleArray(2 * distinct + 2)
    at = np.zeros(len(paths), np.int64)
    slots, members, least, size = [np.zeros(1, np.int64)], [np.array([len(paths)])], [convs.min(keepdims=True)], [np.zeros(1, np.int64)]
    edges = [(0, 0)]
    # A node's hash goes on from its parent's, so long conversations are hashed once.
    hashes = {0: hashlib.md5()}
    keys, parents = [hashes[0].hexdigest()], [None]
    live = np.arange(len(paths))
    for depth in range(int(lengths.max(initial=0))):
        live = live[lengths[live] > depth]
        here = turns[starts[live] + depth]
        pairs = np.unique(at[live] * distinct + here)
        trie.add(pairs // distinct, pairs % distinct)
        at[live] = trie.child(at[live], here)
        level, one, of = np.unique(at[live], return_index=True, return_inverse=True)
        low = np.full(len(level), np.iinfo(np.int64).max)
        np.minimum.at(low, of, convs[live])
        above, hashes = hashes, {}
        for slot, parent, conv in zip(level.tolist(), trie.check[level].tolist(), live[one].tolist()):
            parents.append(above[parent].hexdigest())
            hashes[slot] = above[parent].copy()
            hashes[slot].update(paths[conv][DIGEST * depth : DIGEST * (depth + 1)])
            keys.append(hashes[slot].hexdigest())
        slots.append(level)
        members.append(np.bincount(of))
        least.append(low)
        size.append(words[starts[live[one]] + depth])
        edges.append(tuple(int(at[c]) if lengths[c] > depth else -1 for c in (0, -1)))

    children, leaves, saved = (np.zeros(len(trie.used), np.int64) for _ in range(3))
    for level in slots[1:]:
        np.add.at(children, trie.check[level], 1)
    for depth in range(len(slots) - 1, -1, -1):
        level = slots[depth]
        leaves[level] += children[level] == 0
        saved[level] += (members[depth] - 1) * size[depth]
        if depth:
            np.add.at(leaves, trie.check[level], leaves[level])
            np.add.at(saved, trie.check[level], saved[level])

    depth = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    slot = np.concatenate(slots)
    return {
        "node": keys, "parent": pa.array(parents, pa.string()),
        "conv_id": np.concatenate(least), "depth": depth, "words": np.concatenate(size),
        "n_convs": np.concatenate(members), "n_children": children[slot], "n_leaves": leaves[slot], "saved_tokens": saved[slot],
        "opens": slot == np.array([e[0] for e in edges])[depth], "closes": slot == np.array([e[1] for e in edges])[depth],
        "ends": (slot == np.array([e[1] for e in edges])[depth]) & (depth == lengths[-1]),
    }


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conv_ids`` lists
    the conversations, those without turns included.  Turns are taken by number
    (null first), those with equal numbers in a fixed order of their own.  Null
    roles and texts are empty, null ``conv_id`` are left out, other columns are
    not read.

    Nodes have ``node`` (a hash of the sequence), ``parent`` (null for the root,
    the empty sequence), ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    of the subtree) and ``saved_tokens``: the words that the subtree's members
    repeat of each other.  Ends are ``conv_id`` and ``node``.  Without
    conversations there are no nodes.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    said = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    none = F.array().cast("array<long>")
    paths = conv_ids.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(listed, "conv_id", "left").select(
        "conv_id", F.coalesce(F.unhex(F.array_join("turns.said", "")), F.lit(b"")).alias("path"), F.coalesce("turns.words", none).alias("words")
    )

    flags = ["opens", "closes", "ends"]
    kind = f"shard long, node string, parent string, conv_id long, depth long, words long, {', '.join(f'{c} long' for c in SUMS)}, {', '.join(f'{c} boolean' for c in flags)}"

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        convs, keys, words, held = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            found = shard_nodes(np.array(convs, np.int64), keys, np.concatenate(words).astype(np.int64))
            table = pa.table({"shard": np.full(len(found["node"]), shard), **found})
            yield from table.select([c.split()[0] for c in kind.split(", ")]).to_batches(50_000)

        for batch in batches:
            for conv, key, sizes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if held and held + len(sizes) > SHARD_TURNS:
                    yield from packed()
                    convs, keys, words, held = [], [], [], 0
                    shard += 1
                convs.append(conv)
                keys.append(key)
                words.append(sizes.values.to_numpy(zero_copy_only=False))
                held += len(sizes) + 1
        if convs:
            yield from packed()

    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = stored(in_order.mapInArrow(nodes_of, kind), "trie-shards")

    following = found.where("depth = 0").select("shard", F.lead("shard").over(Window.orderBy("shard")).alias("after"))
    opening = found.where("opens").select(F.col("shard").alias("after"), "node")
    both = found.where("closes").select("shard", "node", "words", "depth", "ends").join(following, "shard").join(opening, ["after", "node"])
    deeper = Window.partitionBy("shard").orderBy(F.desc("depth"))
    twice = both.select(
        "node", F.lit(0).alias("n_convs"), F.when(F.row_number().over(deeper) > 1, -1).otherwise(0).alias("n_children"),
        (-F.max(F.col("ends").cast("int")).over(deeper)).alias("n_leaves"), F.sum("words").over(deeper).alias("saved_tokens"),
    )
    edge = F.col("opens") | F.col("closes")
    columns = ["node", "parent", "conv_id", "depth", *SUMS]
    shared = found.where(edge).select(columns).unionByName(twice, allowMissingColumns=True).groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in SUMS)
    )
    nodes = stored(found.where(~edge).select(columns).unionByName(shared), "trie-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").select(*columns[:4], "parent_conv_id", *SUMS), paths.select("conv_id", F.md5("path").alias("node"))
