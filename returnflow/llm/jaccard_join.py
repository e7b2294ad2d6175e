"""Exact n-gram Jaccard join, grouped into components of linked documents.

Two documents link when their sets of word shingles overlap by at least
``percent`` percent of the union.  Sorting every set by one global token order
shows that linked sets share a token among the first few of each (the prefix).
One order still lets many unrelated pairs through, so candidates must pass
several:

* rare tokens first: pairs come from tokens that two prefixes share;
* hashed ranks: how many tokens each document has in 64 sections of this order
  bounds the overlap, and these counts are small enough to be joined to all pairs;
* rare classes first, and plain random ranks: the prefixes under both must share
  a token, too.

Only pairs that pass every order are verified on their whole sets.

No group of copies is expanded into pairs:

* documents with equal sets are one class, of which one stands in for all;
* classes that share their first token in a random order are first compared
  with one leader of that bucket, which joins most near copies in linear work;
* the prefix join then only looks at pairs whose components still differ.

The token frequencies behind the rare-first orders come from one pass over all
texts into a fixed number of counters.  They decide how many candidates there
are, never which links are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .bloom import reduced, without
from .shingles import mixed, shingle_sets, slices, window_hashes, word_hashes
from ..session import discard, numbered, small_batches, stored

CELLS_LOG2 = 20
PARTS = 64
ORDERS = 4
SECTIONS_LOG2 = 6


def token_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Occurrences of shingles over all texts, in 2**20 counters (4 MB)."""
    cells = 1 << CELLS_LOG2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                found = window_hashes(word_hashes(texts)[0], size) >> np.uint64(64 - CELLS_LOG2)
                total += np.bincount(found.astype(np.int64), minlength=cells)
        if total.any():
            parts = np.minimum(total, 2**32 - 1).astype("<u4").reshape(PARTS, -1)
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "counts": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(sums, pa.int32()),
            "counts": pa.array([np.minimum(c, 2**32 - 1).astype("<u4").tobytes() for c in sums.values()], pa.binary()),
        })

    kind = "part int, counts binary"
    sums = docs.select("text").mapInArrow(count, kind).repartition(PARTS, "part").mapInArrow(add, kind)
    out = np.zeros((PARTS, cells // PARTS), "<u4")
    with small_batches(docs.sparkSession):
        for row in sums.toLocalIterator():
            out[row["part"]] = np.frombuffer(row["counts"], "<u4")
    return out.reshape(-1)


def prefix_length(n: int, percent: int) -> int:
    """How many first tokens two linked sets of at least n tokens must share one of."""
    return n + (-percent * n // 100) + 1


def _often(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts[(found >> np.uint64(64 - CELLS_LOG2)).astype(np.int64)].astype(np.uint64)


def _signatures(docs: DataFrame, counts: Broadcast, size: int, percent: int) -> DataFrame:
    """Per document: set size, set digest, tokens in each section, rare-first prefix, first random tokens."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                rows = []
                for found in shingle_sets(texts, size):
                    n = len(found)
                    if not n:
                        rows.append((0, 0, 0, 0, [], [], []))
                        continue
                    often = _often(found, counts.value)
                    rare = (np.minimum(often, np.uint64(2**32 - 1)) << np.uint64(32)) | (found & np.uint64(2**32 - 1))
                    order = np.argsort(rare, kind="stable")[: prefix_length(n, percent)]
                    scrambled = mixed(found)
                    rows.append((
                        n, int(found.sum(dtype=np.uint64).view(np.int64)), int(scrambled.sum(dtype=np.uint64).view(np.int64)),
                        int(often.min()), np.bincount((scrambled >> np.uint64(64 - SECTIONS_LOG2)).astype(np.int64), minlength=1 << SECTIONS_LOG2),
                        found[order].view(np.int64),
                        [int((mixed(found, k + 1) if k else scrambled).min().view(np.int64)) for k in range(ORDERS)],
                    ))
                columns = list(zip(*rows))
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, longs) for c in columns[4:])],
                    ["doc_id", "n", "sum_a", "sum_b", "rarest", "sections", "rare_first", "firsts"],
                )

    kind = "doc_id long, n long, sum_a long, sum_b long, rarest long, sections array<long>, rare_first array<long>, firsts array<long>"
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, kind), "shingle-signatures")


def _verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame, counts: Broadcast, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that pass the other orders and overlap enough as sets."""

    def prefixes(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks = mixed(found, ORDERS)
        classed = (np.log2(_often(found, counts.value) + 1.0).astype(np.uint64) << np.uint64(58)) | (ranks >> np.uint64(6))
        keep = prefix_length(len(found), percent)
        return tuple(found[np.argpartition(order, keep - 1)[:keep]] if keep < len(found) else found for order in (classed, ranks))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                found = list(shingle_sets(texts, size))
                columns = [*zip(*map(prefixes, found)), found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array([s.view(np.int64) for s in c], longs) for c in columns)],
                    ["doc_id", "classed", "random", "tokens"],
                )

    def sided(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
        return tuple(rows.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in ("a", "b"))

    def enough(both: Column, sizes: Column) -> Column:
        return both * (100 + percent) >= percent * sizes

    left, right = sided(signed, ["n", "sections"])
    most = F.aggregate(F.zip_with("sections_a", "sections_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda sofar, n: sofar + n)
    near = pairs_left = stored(
        pairs.join(left, "a").join(right, "b").where(enough(most, F.col("n_a") + F.col("n_b"))).select("a", "b").distinct(), "near-pairs"
    )
    asked = stored(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "asked-documents")
    tokens = stored(
        reduced(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", asked)
        .mapInArrow(sets, "doc_id long, classed array<long>, random array<long>, tokens array<long>"),
        "candidate-sets",
    )
    left, right = sided(tokens, ["classed", "random"])
    near = near.join(left, "a").join(right, "b").where(
        F.arrays_overlap("classed_a", "classed_b") & F.arrays_overlap("random_a", "random_b")
    ).select("a", "b").distinct()
    left, right = sided(tokens, ["tokens"])
    links = near.join(left, "a").join(right, "b").where(
        enough(F.size(F.array_intersect("tokens_a", "tokens_b")), F.size("tokens_a") + F.size("tokens_b"))
    ).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    links = stored(links, "links")
    discard(tokens, asked, pairs_left)
    return links


def linked_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's
    own included.  A text with fewer than ``size`` words has one shingle, its
    whole word sequence; null, empty and blank texts have none and link with
    nothing.  Rows that repeat a ``doc_id`` count as one document with several
    texts.  A null ``doc_id`` links with nothing and has a null component.
    Other columns are not read, and an empty table gives an empty result.
    """
    counts = docs.sparkSession.sparkContext.broadcast(token_counts(docs, size))
    signed = _signatures(docs, counts, size, percent)
    digest = ["n", "sum_a", "sum_b"]
    classes = stored(signed.where("n > 0").groupBy(digest).agg(F.min("doc_id").alias("head")), "shingle-classes")
    heads = classes.select(F.col("head").alias("doc_id"), *digest)

    # Bucket leaders: the class with the fewest rare tokens is the likeliest
    # original of a group of edited copies.
    near = signed.select("doc_id", *digest, "rarest", "firsts").join(heads, ["doc_id", *digest], "left_semi").select(
        "doc_id", "n", "rarest", F.posexplode("firsts").alias("order", "token")
    )
    leaders = near.groupBy("order", "token").agg(
        F.max(F.struct("rarest", (-F.col("doc_id")).alias("minus"), "n")).alias("top"), F.count("*").alias("members")
    ).where("members > 1").select("order", "token", (-F.col("top.minus")).alias("leader"), F.col("top.n").alias("leader_n"))
    led = (
        near.join(leaders, ["order", "token"])
        .where((F.col("doc_id") != F.col("leader"))
               & (100 * F.least("n", "leader_n") >= percent * F.greatest("n", "leader_n")))
        .select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    )
    links = _verified(led, signed, docs, counts, size, percent)

    # Prefix join over the classes that are still apart: first the tokens that
    # occur in several components, then the rows that hold them.
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    parts = stored(heads.join(found, "doc_id", "left").select("doc_id", *digest, F.coalesce("component", "doc_id").alias("part")), "shingle-parts")
    rare = signed.select("doc_id", *digest, "rare_first").join(parts, ["doc_id", *digest])
    rare = stored(rare.select("doc_id", "part", "n", "rare_first"), "rare-prefixes")
    shared = stored(rare.select("part", F.explode("rare_first").alias("token")).groupBy("token").agg(
        F.min("part").alias("low"), F.max("part").alias("high")
    ).where("low < high").select("token"), "shared-tokens")
    open_rows = stored(
        reduced(rare.select("doc_id", "part", "n", F.posexplode("rare_first").alias("at", "token")), "token", shared), "open-prefixes"
    )
    x, y = open_rows.alias("x"), open_rows.alias("y")
    # If this is the pair's first common token, no more tokens than these follow.
    most = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    pairs = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                   & (F.col("x.part") != F.col("y.part")) & (most * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n"))))
    pairs = pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    links = links.unionByName(_verified(pairs, signed, docs, counts, size, percent))
    discard(rare, shared, open_rows)
    final = connected_components(links).withColumnRenamed("node", "head")
    named = classes.join(final, "head", "left").select(*digest, F.coalesce("component", "head").alias("component"))
    found = stored(signed.select("doc_id", *digest).join(named, digest, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ), "components")
    discard(signed, classes, parts)
    return found


def one_per_component(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component, all columns unchanged.

    The row with the smallest ``doc_id`` stays, one without only if none has
    any; of rows that repeat it, the first.  Texts without words all stay.
    """
    rows = numbered(docs)
    parts = linked_components(rows.select(F.col("place").alias("doc_id"), "row.text"), size, percent)
    parts = parts.select(F.col("doc_id").alias("place"), F.col("component_id").alias("part"))
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "place")
    members = parts.join(rows.select("place", "row.doc_id"), "place")
    kept = members.groupBy("part").agg(F.min(order).alias("least"), F.count("*").alias("size")).where("size > 1").select("part", F.col("least.place").alias("kept"))
    gone = stored(parts.join(kept, "part").where("place != kept").select("place"), "dropped-near-copies")
    return without(rows, "place", gone).select("row.*")
