"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects the unit vectors on a few random normal directions and cuts
every projection into intervals; a vector's intervals are its bucket.  For a
neighbour at a typical distance the projections are normally distributed around
the query's, so each bucket's chance to hold it is a product of interval
probabilities.  A query visits buckets from the likeliest on, its own and
perturbed ones, until the chances add up to the wanted success; the tables'
candidates are merged and ranked by exact cosine.  A query whose neighbours turn
out to be farther away than is typical is searched again with its own distance.

The number of directions follows the number of vectors, so buckets keep their
size as data grow, and buckets that are larger anyway are searched in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sampling import lowest_hashes
from ..session import stored

BLOCK_ROWS = 4096
TABLES = 2
WIDTH = 1.0
SUCCESS = 0.98
SAMPLE = 1_000


def usable(vectors: DataFrame) -> DataFrame:
    """The vectors that can be compared: finite, not zero, of the usual length.

    The usual length is the commonest one, the larger on a tie.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(finite & F.exists("embedding", lambda x: x != 0))
    usual = some.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return some.where(F.size("embedding") == (usual["n"] if usual else 0))


def directions(size: int, functions: int, table: int) -> tuple[np.ndarray, np.ndarray]:
    """A table's random directions and interval offsets, the same in every task."""
    rng = np.random.default_rng([table, functions])
    return rng.normal(size=(size, functions)), rng.uniform(0, WIDTH, functions)


def bucket_number(places: np.ndarray) -> np.ndarray:
    """One number for each row of interval numbers."""
    out = np.zeros(len(places), np.int64)
    for column in places.T:
        out = out * 1_000_003 + column.astype(np.int64) + 500_000
    return out


def probes(at: np.ndarray, shift: np.ndarray, near: float, success: float) -> list[tuple[int, ...]]:
    """Buckets to visit for a query projected to ``at``, likeliest first.

    ``near`` is the cosine of a typical neighbour, so its projections have mean
    ``near * at`` and variance ``1 - near ** 2``.
    """
    spread = math.sqrt(max(1 - near * near, 1e-6))
    choices = []
    for x, b in zip(at, shift):
        middle = math.floor((near * x + b) / WIDTH)
        edge = lambda k: 0.5 * math.erf((k * WIDTH - b - near * x) / spread / math.sqrt(2))
        reach = math.ceil(4 * spread / WIDTH) + 1
        found = [(edge(k + 1) - edge(k), k) for k in range(middle - reach, middle + reach + 1)]
        choices.append(sorted(found, reverse=True))
    start = (0,) * len(choices)
    chance = lambda ranks: math.prod(c[r][0] for c, r in zip(choices, ranks))
    queue, seen, total, out = [(-chance(start), start)], {start}, 0.0, []
    while queue and total < success:
        minus, ranks = heapq.heappop(queue)
        total -= minus
        out.append(tuple(c[r][1] for c, r in zip(choices, ranks)))
        for i in range(len(ranks)):
            further = ranks[:i] + (ranks[i] + 1,) + ranks[i + 1 :]
            if further[i] < len(choices[i]) and further not in seen:
                seen.add(further)
                heapq.heappush(queue, (-chance(further), further))
    return out


def typical_cosine(vectors: DataFrame, k: int) -> float:
    """A cautious cosine of the k-th neighbour, from a bounded sample.

    Neighbours in a sample are farther away than among all vectors, which errs
    towards more probes.
    """
    rows = lowest_hashes(vectors, F.col("vec_id"), 2 * SAMPLE).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").collect()
    unit = np.array([r["embedding"] for r in rows])
    if len(unit) <= k + 1:
        return 0.0
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    return float(np.clip(np.quantile(np.sort(cosines, axis=1)[:, -k], 0.25), 0, 0.99))


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    return rows, rows / np.linalg.norm(rows, axis=1)[:, None]


def _dealt(rows: DataFrame, functions: int, is_query: bool) -> DataFrame:
    """The buckets that each vector lies in, or that each query visits.

    Queries have a third column, the cosine of the neighbours to look for.  They
    visit many buckets, so theirs come without the vector.
    """
    tables = TABLES if functions else 1
    each = 1 - (1 - SUCCESS) ** (1 / tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in pa.Table.from_batches([b]).to_batches(500) if len(part)):
            unit = _unit(batch.column(1))[1]
            for table in range(tables):
                lines, shift = directions(unit.shape[1], functions, table)
                at = unit @ lines
                if is_query:
                    visits = [probes(x, shift, near, each) for x, near in zip(at, batch.column(2).to_pylist())]
                    found = [bucket_number(np.array(v, np.int64).reshape(len(v), functions)) for v in visits]
                    places = np.repeat(np.arange(len(at)), [len(f) for f in found])
                    buckets = np.concatenate(found)
                else:
                    places, buckets = np.arange(len(at)), bucket_number(np.floor((at + shift) / WIDTH))
                n, take = len(places), pa.array(places)
                columns = {"table": pa.array(np.full(n, table, np.int32)), "bucket": pa.array(buckets), "is_query": pa.array(np.full(n, is_query)), "id": batch.column(0).take(take)}
                if not is_query:
                    columns["embedding"] = batch.column(1)
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, "table int, bucket long, is_query boolean, id long" + ("" if is_query else ", embedding array<double>"))


def _searched(dealt: DataFrame, queries: DataFrame, k: int, functions: int) -> DataFrame:
    """``query_id``, ``vec_id``, ``score``: each visited block's k nearest."""
    key = ["table", "bucket"]
    blocks = dealt.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    there = dealt.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # Spark guesses the visits' size from the queries', many times too small, and would broadcast them.
    visits = _dealt(queries, functions, True).hint("merge").join(blocks, key)
    asked = visits.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).hint("merge").join(
        queries.select(F.col("vec_id").alias("id"), "embedding"), "id")
    key = [*key, "block"]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, parts, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            cuts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if b == a:
                    continue
                if here != tuple(keys[:3, a]):
                    here, parts, block = tuple(keys[:3, a]), [], None
                ids, column = batch.column(4).slice(a, b - a).to_numpy(), batch.column(5).slice(a, b - a)
                if not keys[3, a]:
                    parts.append((ids, *_unit(column)))
                    continue
                if block is None and parts:
                    block = [np.concatenate(c) for c in zip(*parts)]
                if block is None:
                    continue
                own, rows, unit = block
                asked, asked_unit = _unit(column)
                for at in range(0, len(ids), 256):
                    cosines = asked_unit[at : at + 256] @ unit.T
                    cosines[ids[at : at + 256, None] == own] = -2
                    last = np.partition(cosines, -min(k, len(own)), axis=1)[:, -min(k, len(own))]
                    # Rounding may put equal vectors apart, so ties come along.
                    i, j = np.nonzero((cosines >= last[:, None] - 1e-9) & (cosines > -1.5))
                    q, v = asked[at + i], rows[j]
                    exact = (q * v).sum(axis=1) / np.sqrt((q * q).sum(axis=1) * (v * v).sum(axis=1))
                    order = np.lexsort((own[j], -exact, i))
                    i, j, exact = i[order], j[order], exact[order]
                    keep = np.arange(len(i)) - np.searchsorted(i, i) < k
                    yield pa.RecordBatch.from_arrays([pa.array(ids[at + i[keep]]), pa.array(own[j[keep]]), pa.array(exact[keep])], ["query_id", "vec_id", "score"])

    rows = [*key, "is_query", "id", "embedding"]
    return (
        there.select(rows).unionByName(asked.select(rows)).repartition(*key).sortWithinPartitions(*key, "is_query")
        .mapInArrow(nearest, "query_id long, vec_id long, score double")
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k nearest by cosine.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``.  A query's own
    ``vec_id`` is no candidate.  Ties go to the smaller ``vec_id``.  Null and
    zero vectors, those with null or non-finite numbers and those of an unusual
    length take no part.  If there are fewer than k candidates a query gets them
    all; a query whose buckets hold fewer than k is compared with every vector.
    Rows that repeat count once, and an empty table gives an empty result.
    """
    vectors = stored(usable(vectors).dropDuplicates(["vec_id"]), "usable-vectors")
    asked = stored(usable(queries).dropDuplicates(["vec_id"]), "usable-queries")
    rows = vectors.count()
    functions = max(math.ceil(math.log(max(rows, 1) / BLOCK_ROWS, 3)), 1)
    near = typical_cosine(vectors, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    dealt = stored(_dealt(vectors, functions, False), "hashed-vectors")
    found = _searched(dealt, asked.withColumn("near", F.lit(near)), k, functions)
    found = stored(ranked(found), "neighbour-candidates").drop("rank")
    last = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("found"), F.min("score").alias("near"))
    full = last.where(F.col("found") >= k)
    # The true neighbours are at least as near as the ones found.
    far = stored(asked.join(full.where(F.col("near") < near), "vec_id").select(*asked.columns, F.greatest("near", F.lit(0.0)).alias("near")), "far-queries")
    short = stored(asked.join(full, "vec_id", "left_anti"), "short-queries")
    if not far.isEmpty():
        found = found.unionByName(_searched(dealt, far, k, functions))
    if not short.isEmpty():
        found = found.unionByName(_searched(_dealt(vectors, 0, False), short.withColumn("near", F.lit(0.0)), k, 0))
    return ranked(found).select("query_id", "rank", "vec_id", "score")
