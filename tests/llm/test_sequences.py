"""Conversation repair, online packing and the prefix trie, against plain versions.

All conversations and documents below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from returnflow.llm import digests, online_packing, packing, prefix_trie, repair, tokens

TURNS = "conv_id long, turn long, role string, text string, audit string"


@lru_cache(None)
def _cheapest(turns, at=0, state="", inserted=0):
    """Cost and audit of the best repair from one place on, by trying every edit."""
    due = "a" if state == "u" else "u"
    found = [(0, "")] if at == len(turns) and state in ("", "a") else []
    add = lambda cost, letter, rest: found.append((cost + rest[0], letter + rest[1]))
    if inserted < 2:
        add(2, "I", _cheapest(turns, at, due, inserted + 1))
    if at < len(turns):
        fault, role = turns[at]
        add(3, "D", _cheapest(turns, at + 1, state))
        if fault not in (1, 2):
            if role == due or role == "s" and not state:
                add(fault == 3, "K", _cheapest(turns, at + 1, role))
            add(2 + (fault == 3), "R", _cheapest(turns, at + 1, due))
    return min(found, default=(10**6, ""))


@pytest.mark.parametrize("window", [4096, 3])
def test_repairs_are_the_cheapest_and_first_of_all(monkeypatch, window):
    monkeypatch.setattr(repair, "WINDOW", window)
    rng = random.Random(1)
    convs = [tuple((rng.choice([0, 0, 0, 1, 2, 3]), rng.choice(["", "s", "u", "u", "a", "a"])) for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 13])))
             for _ in range(400)]
    codes = ["".join(chr(65 + 4 * fault + repair.INITIALS.index(role)) for fault, role in c) for c in convs]
    got = repair.cheapest_repairs(pa.array(codes)).to_pylist()
    assert [(r["cost"], r["audit"]) for r in got] == [_cheapest(c) for c in convs]


def test_repaired_turns_and_faults(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes.", "x"), (1, 1, "assistant", "Yes.", "x"), (1, 4, "user", "And", "x"),
        (2, None, "user", " ", "x"), (3, 0, None, None, None), (3, 1, "system", "Be kind.", "x"), (3, 2, "assistant", "Ok!", "x"), (None, 0, "user", "Hm?", "x"),
    ]
    report, turns = repair.repaired_conversations(spark.createDataFrame(rows, TURNS))
    assert {tuple(r) for r in report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()} == {
        (1, 2, 0, 1, 1, 1, 6, "KKDD"), (2, 0, 1, 0, 0, 0, 3, "D"),
        (3, 0, 1, 0, 0, 2, 5, "DKIK"), (None, 0, 0, 0, 0, 0, 2, "KI"),
    }
    found = defaultdict(list)
    for r in turns.orderBy("conv_id", "at").collect():
        found[r.conv_id].append((r.role, r.text))
    assert found == {
        1: [("user", "Hi."), ("assistant", "Yes.")], 3: [("system", "Be kind."), ("user", ""), ("assistant", "Ok!")], None: [("user", "Hm?"), ("assistant", "")],
    }
    report, turns = repair.repaired_conversations(spark.createDataFrame([], TURNS))
    assert report.count() == turns.count() == 0


def _nodes(convs):
    """Every distinct beginning with its members, counted one by one."""
    members = defaultdict(list)
    for conv, said in convs.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items()
    )


@pytest.mark.parametrize("shard", [200_000, 4])
def test_trie_equals_counting_every_beginning(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    rng = random.Random(7)
    convs = {c: tuple((rng.choice(["user", ""]), rng.choice(["a", "b c", ""])) for _ in range(rng.choice([0, 1, 2, 2, 5]))) for c in range(150)}
    rows = [(c, t, role or None, text or None, "x") for c, said in convs.items() for t, (role, text) in enumerate(said)]
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    nodes, ends = prefix_trie.prefix_nodes(spark.createDataFrame(rows, TURNS), ids)
    got = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").na.fill(-1).collect()
    assert sorted(map(tuple, got)) == _nodes(convs)
    assert ends.count() == len(convs)


def test_a_trie_without_conversations_is_empty(spark):
    nodes, ends = prefix_trie.prefix_nodes(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long"))
    assert nodes.count() == ends.count() == 0


def test_hashes_of_joined_texts(spark):
    rows = [(k, i, f"é{i}" if i else None) for k in (1, 2, None) for i in range(5)]
    got = {r.k: r.sha256 for r in digests.joined_sha256(spark.createDataFrame(rows, "k long, i long, t string"), "k", "i", "t", ",").collect()}
    assert got == dict.fromkeys((1, 2, None), hashlib.sha256(",é1,é2,é3,é4".encode()).hexdigest())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [None, "", "a <|endoftext|> b<|endoftext|>", " " * 1_000_000 + "x", "word " * 5_000]
    return odd + ["".join(rng.choice("ab é\n ") for _ in range(rng.randrange(200))) for _ in range(300)]


def test_token_ids_are_those_of_the_tokenizers_library(texts):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in texts:
        assert tokens.token_ids(text or "", tokens.default_vocabulary()).tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_online_packing_keeps_every_id_and_pads_nothing(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    for size, windows in ((2048, 32), (64, 2)):
        docs, sequences = defaultdict(list), defaultdict(list)
        for r in online_packing.packed_online(frame, size=size, open_windows=windows).collect():
            ids = np.frombuffer(r.ids, "<u4")
            assert len(ids) == r.length
            docs[r.doc_id].append((r.start, r.doc_tokens, ids))
            sequences[r.sequence_id].append((r.offset, r.length))
        for doc, text in enumerate(texts):
            pieces = sorted(docs[doc], key=lambda p: p[0])
            ids = np.concatenate([p[2] for p in pieces])
            assert ids.tolist() == [*tokens.token_ids(text or "", tokens.default_vocabulary()).tolist(), online_packing.END_OF_DOCUMENT]
            assert all(p[1] == len(ids) for p in pieces) and [p[0] for p in pieces] == np.cumsum([0, *(len(p[2]) for p in pieces[:-1])]).tolist()
        for parts in sequences.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at == size or at < size and at & (at - 1) == 0
    assert online_packing.packed_online(frame.where("false")).count() == 0


def test_best_fit_merges_leftovers_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 100)
    rng = random.Random(8)
    lengths = [rng.randrange(1, 65) for _ in range(2_500)]
    rows = packing.packed(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long"), size=64).collect()
    assert sorted(r.piece.doc_id for r in rows) == list(range(len(lengths)))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.piece.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts[:-1])]).tolist() and sum(parts[-1]) <= 64
    assert len(sequences) <= 1.06 * sum(lengths) / 64
