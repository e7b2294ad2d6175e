"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random but repeatable order.  A
document's virtual finish time is the number of words its source has sent by
then, divided by the source's target.  Taking documents by finish time until
the budget is spent serves all sources in proportion to their targets, which
they reach together at time 1.

Running sums are taken in two levels, over buckets of the order and inside each
bucket, so neither a large source nor the whole mix is summed by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def _key(source: str) -> Column:
    """A source as a key that joins and groups when null, too."""
    return F.when(F.col(source).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(source).cast("string")))


def running_sum(rows: DataFrame, groups: list[str], bucket: str, order: list[str], value: str) -> DataFrame:
    """``rows`` with ``upto``: the sum of ``value`` up to each row of its group.

    ``bucket`` must rise with ``order``.  Only the buckets' sums, one small row
    each, pass through a window over a whole group.
    """
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.groupBy(*groups, bucket).agg(F.sum(value).alias("here")).select(
        *groups, bucket, F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before")
    )
    return rows.withColumn("inside", F.sum(value).over(inside)).join(sums, [*groups, bucket]).withColumn(
        "upto", F.col("inside") + F.col("before")
    ).drop("inside", "before")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: int) -> DataFrame:
    """``key``, ``source_size`` and ``target`` from rows of (key, size).

    The targets split ``share`` times all words by weight.  A target above
    ``repeats`` times its source's size stops there, and its excess is shared
    again by weight among the others, until no target is above.
    """
    known = sizes.groupBy("key").agg(F.sum("size").alias("source_size")).join(
        weights.select(_key("source").alias("key"), F.col("weight").cast("double").alias("weight")), "key"
    ).withColumn("most", repeats * F.col("source_size")).checkpoint()
    budget = share * (known.agg(F.sum("source_size")).first()[0] or 0)
    stopped_before, level = -1, 0.0
    while True:
        stopped = F.col("most") <= level * F.col("weight")
        count, spent, weight = known.agg(
            F.count(F.when(stopped, 1)), F.coalesce(F.sum(F.when(stopped, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~stopped, F.col("weight"))), F.lit(0.0)),
        ).first()
        if count == stopped_before or not weight:
            break
        stopped_before, level = count, (budget - spent) / weight
    target = F.least(F.col("most").cast("double"), level * F.col("weight"))
    return known.select("key", "source_size", target.alias("target"))


def mixing_plan(docs: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = 1, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has each ``source`` (null allowed) once, with a ``weight``; a
    source without one is not mixed in.  The mix holds ``share`` times the
    words of all mixed sources and takes no document more than ``repeats``
    times.  Returns ``doc_id``, ``source``, ``size`` in words (null text: 0),
    ``source_size``, ``target``, ``copies``, and ``finish``, the virtual time at
    which the first copy is through (null if none is taken).

    Rows that share ``doc_id`` and ``source`` are one document of their joint
    size.  A document without words is taken once.  Reruns give the same mix:
    ties in the random order go by ``doc_id``, then source.  An empty table
    gives an empty plan.
    """
    sizes = (
        docs.select("doc_id", "source", _key("source").alias("key"), F.regexp_count("text", F.lit(WORD)).alias("words"))
        .groupBy("doc_id", "key").agg(F.first("source").alias("source"), F.coalesce(F.sum("words"), F.lit(0)).alias("size"))
        .withColumn("at", F.xxhash64("doc_id", F.lit(seed)))
        .checkpoint()
    )
    targets = source_targets(sizes, weights, share, repeats).checkpoint()
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    queued = running_sum(
        sizes.select("doc_id", "key", "size", "at", F.shiftright("at", 52).alias("bucket")), ["key"], "bucket", ["at", "doc_id"], "size"
    )
    laps = F.when(F.col("size") > 0, F.sequence(F.lit(0), F.lit(repeats - 1))).otherwise(F.array(F.lit(0)))
    copies = (
        queued.join(targets.where("target > 0"), "key").withColumn("lap", F.explode(laps))
        .select("doc_id", "key", "size", "at", ((F.col("lap") * F.col("source_size") + F.col("upto")) / F.col("target")).alias("finish"))
        .withColumn("slot", F.floor(BUCKETS * F.col("finish") / (1 + F.col("finish"))))
        .withColumn("mix", F.lit(0))
    )
    taken = running_sum(copies, ["mix"], "slot", ["finish", "at", "doc_id", "key"], "size").where(F.col("upto") <= budget + 0.5)
    taken = taken.groupBy("doc_id", "key").agg(F.count("*").alias("copies"), F.min("finish").alias("finish"))
    same = taken.select(F.col("doc_id").alias("taken_id"), F.col("key").alias("taken_key"), "copies", "finish")
    return (
        sizes.join(targets, "key", "left")
        .join(same, F.col("doc_id").eqNullSafe(F.col("taken_id")) & (F.col("key") == F.col("taken_key")), "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"), "finish")
    )


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = 1, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the plan takes it.

    Rows are range-sorted by each copy's own finish time, so any stretch of the output holds
    the sources near their target shares.  All columns are unchanged.
    """
    plan = mixing_plan(docs, weights, share, repeats, seed).where("copies > 0").select(
        F.struct("doc_id", "source", "copies", "finish", (F.col("source_size") / F.col("target")).alias("lap")).alias("plan")
    )
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["doc_id"], docs["source"]).alias("d").join(
        plan, F.col("d.doc_id").eqNullSafe(F.col("plan.doc_id")) & F.col("d.source").eqNullSafe(F.col("plan.source"))
    )
    laps = F.explode(F.sequence(F.lit(0), F.col("plan.copies").cast("int") - 1))
    return rows.select("row", "plan", laps.alias("copy")).orderBy(F.col("plan.finish") + F.col("copy") * F.col("plan.lap")).select("row.*")


def cycled_weights(docs: DataFrame, pattern: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source``, ``weight``: the pattern dealt to the sources in name order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in pattern)), (place % len(pattern) + 1).cast("int"))
    return docs.select("source").distinct().withColumn("weight", weight)
