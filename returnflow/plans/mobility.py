"""Employer mobility: clusters of employers linked by claimant moves,
and employer suggestions for claimants still looking for work."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.functions.columns import norm
from returnflow.operators.graph import connected_components

TASK_CANDIDATES = 100_000


def _moves(claims: DataFrame) -> DataFrame:
    """Claim rows that link two different employers by name."""
    return claims.where(
        F.col("employer_before").isNotNull() & F.col("employer_after").isNotNull()
        & (F.col("employer_before") != F.col("employer_after"))
    )


def employer_mobility_clusters(claims: DataFrame) -> DataFrame:
    """Each employer name with a move: its cluster (smallest name in the
    connected component), the cluster's size and the moves it is part of."""
    moves = _moves(claims)
    comps = connected_components(moves.select(F.col("employer_before").alias("src"),
                                              F.col("employer_after").alias("dst")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast(T.LongType()).alias("cluster_size"))
    per_name = moves.select(F.explode(F.array("employer_before", "employer_after")).alias("employer_name")).groupBy(
        "employer_name").agg(F.count(F.lit(1)).cast(T.LongType()).alias("moves"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("employer_name"), F.col("component").alias("cluster"), "cluster_size"
    ).join(per_name, "employer_name")


def employer_recommendations(history: DataFrame, open_claims: DataFrame, employers: DataFrame, k: int = 5,
                             prior_weight: float = 200.0) -> DataFrame:
    """Suggest ``k`` employers for each open claim from past claimant moves.

    ``history`` holds claims whose claimant was hired.  An employer ``e`` is
    scored for a claimant who left employer ``p`` and worked in sector ``s``::

        score(e | p, s) = (moves(p -> e) + w * like(e | s)) / (moves(p) + w)
        like(e | s)     = (hires(s -> e) + v * share(e)) / (hires(s) + v)

    where ``share`` is the employer's part of all hires, and ``w`` and ``v`` are
    ``prior_weight`` times the mean moves out of an employer and out of a
    sector, so they mean the same for any number of claims.  Claimants without
    a known employer or sector are scored by what is left.  Nobody is suggested
    the employer they left.

    The default weight was chosen on held-out moves (claims whose id ends in
    0): in the delivered data, where employers hire alike from everywhere,
    a strong pull toward overall popularity predicts best.

    The top ``k`` is exact without scoring every employer: those that never
    hired from ``p`` are ordered by ``like`` alone, so only the ``k + 1`` best of
    the sector can compete with those that did; likewise for a sector and the
    ``k + 1`` most hiring employers overall.  Claims with equal employer and
    sector share one ranking.

    ``basis`` names the closest evidence (``previous_employer``, ``sector`` or
    ``overall``) and ``supporting_moves`` counts its moves.
    """
    count = lambda name: F.sum("moves").alias(name)
    sector = F.coalesce(norm(F.col("industry_sector")), F.lit("")).alias("sector")
    # Everything below derives from these counts, far fewer rows than claims.
    moves = _moves(history).groupBy("employer_before", sector, F.col("employer_after").alias("employer_name")).agg(
        F.count(F.lit(1)).alias("moves")
    ).checkpoint(eager=True)
    hires = moves.groupBy("employer_name").agg(count("hires"))
    from_employer = moves.groupBy("employer_before").agg(count("employer_moves"))
    from_sector = moves.groupBy("sector").agg(count("sector_moves"))
    own = moves.groupBy("employer_before", "employer_name").agg(count("moves"))
    hired = moves.groupBy("sector", "employer_name").agg(count("sector_hires"))
    total = hires.select(F.sum("hires")).scalar()
    w = F.lit(prior_weight) * from_employer.select(F.avg("employer_moves")).scalar()
    v = F.lit(prior_weight) * from_sector.select(F.avg("sector_moves")).scalar()
    none = F.lit(0).cast("long")
    like = (F.col("sector_hires") + v * F.col("hires") / total) / (F.coalesce("sector_moves", none) + v)

    claims = open_claims.select("claim_id", "employer_before", sector)
    cases = claims.select("employer_before", "sector").distinct()
    popular = hires.orderBy(F.desc("hires"), F.asc("employer_name")).limit(k + 1).select(F.collect_list("employer_name")).scalar()
    competing = cases.select("sector").distinct().select("sector", F.explode(popular).alias("employer_name")).union(
        hired.select("sector", "employer_name")).distinct()

    def with_like(rows: DataFrame) -> DataFrame:
        known = rows.join(hires, "employer_name").join(hired, ["sector", "employer_name"], "left").join(from_sector, "sector", "left")
        return known.na.fill(0, ["sector_hires"]).withColumn("like", like)

    best = with_like(competing).withColumn(
        "place", F.row_number().over(Window.partitionBy("sector").orderBy(F.desc("like"), F.asc("employer_name")))
    ).where(F.col("place") <= k + 1).select("sector", "employer_name")
    candidates = cases.join(own, "employer_before").select("employer_before", "sector", "employer_name", "moves").union(
        cases.join(best, "sector").select("employer_before", "sector", "employer_name", none)
    ).where(~F.col("employer_name").eqNullSafe(F.col("employer_before")))
    # Candidates are many more than the counts they come from, so their own number sets how finely they are dealt out.
    tasks = max(math.ceil(candidates.count() / TASK_CANDIDATES), 1)
    candidates = candidates.repartition(tasks, "sector", "employer_name").groupBy("employer_before", "sector", "employer_name").agg(
        F.max("moves").alias("moves"))
    scored = with_like(candidates).join(from_employer, "employer_before", "left").withColumn(
        "score", (F.col("moves") + w * F.col("like")) / (F.coalesce("employer_moves", none) + w)
    ).repartition(tasks, "employer_before", "sector")
    order = Window.partitionBy("employer_before", "sector").orderBy(F.desc("score"), F.desc("moves"), F.asc("employer_name"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    register = employers.where(F.col("employer_name").isNotNull()).groupBy("employer_name").agg(
        F.count(F.lit(1)).alias("entries"), F.min("employer_id").alias("employer_id"), F.min("industry_sector").alias("employer_industry"))
    alone = F.col("entries") == 1
    by_employer, by_sector = F.col("moves") > 0, F.col("sector_hires") > 0
    offers = ranked.join(register, "employer_name", "left").select(
        F.col("employer_before").alias("left_employer"), F.col("sector").alias("left_sector"), F.col("rank").cast(T.IntegerType()), "employer_name",
        F.when(alone, F.col("employer_id")).alias("employer_id"), F.when(alone, F.col("employer_industry")).alias("employer_industry"),
        F.col("score").cast(T.DoubleType()),
        F.when(by_employer, F.col("moves")).when(by_sector, F.col("sector_hires")).otherwise(F.col("hires")).alias("supporting_moves"),
        F.when(by_employer, "previous_employer").when(by_sector, "sector").otherwise("overall").alias("basis"),
    )
    same = F.col("employer_before").eqNullSafe(F.col("left_employer")) & (F.col("sector") == F.col("left_sector"))
    return claims.join(offers, same).drop("employer_before", "sector", "left_employer", "left_sector")
