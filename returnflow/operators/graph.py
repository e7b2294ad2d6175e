"""Connected components of an undirected graph held as an edge DataFrame.

Edge contraction: each round every node joins the neighbour with the smallest
random rank (or stays, if its own is smaller), edges are renamed to the nodes
their ends joined, and edges that became loops or copies go.  The graph shrinks
by a constant factor a round, whatever its shape, and finished components drop
out at once, so all rounds together cost little more than the first.  Each
round is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct edges, smaller end first, without self-loops or NULL ends."""
    a, b = F.col(src), F.col(dst)
    return (
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node of each node's component.

    ``edges`` has ``src`` and ``dst``; it is treated as undirected.  Nodes
    without an edge to another node are not returned; an empty graph gives an
    empty result.
    """
    left = stored(undirected_edges(edges), "edges")
    joined: list[DataFrame] = []
    while not left.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(joined))).alias("rank"), F.col(c).alias("node"))
        ends = left.select(F.col("src").alias("node"), rank("dst").alias("other")).unionByName(
            left.select(F.col("dst").alias("node"), rank("src").alias("other"))
        )
        into = stored(
            ends.groupBy("node").agg(F.min("other").alias("other"))
            .select("node", F.least(F.col("other"), rank("node"))["node"].alias("into")),
            "joined-nodes",
        )
        joined.append(into)
        left = stored(undirected_edges(
            left.join(into.select(F.col("node").alias("src"), F.col("into").alias("a")), "src")
            .join(into.select(F.col("node").alias("dst"), F.col("into").alias("b")), "dst"),
            "a", "b",
        ), "edges")
    if not joined:
        return left.select(F.col("src").alias("node"), F.col("src").alias("component"))
    # Rounds shrink, so following them from the last to the first touches each
    # node about once.
    roots = joined[-1]
    for into in reversed(joined[:-1]):
        later = roots.select(F.col("node").alias("into"), F.col("into").alias("root"))
        roots = into.join(later, "into", "left").select("node", F.coalesce("root", "into").alias("into"))
    roots = stored(roots, "roots")
    smallest = roots.groupBy("into").agg(F.min("node").alias("component"))
    return roots.join(smallest, "into").select("node", "component")
