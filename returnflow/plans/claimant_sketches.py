"""Distinct claimants over any span of months, from stored monthly summaries.

Distinct counts do not add up over months, but sketches merge: the sketch of a
span is the union of its months' sketches, each of a few kilobytes at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnflow.functions.columns import norm

# 2**14 registers: a standard error of 0.8 %.
PRECISION = 14


def monthly_claimants(claims: DataFrame) -> DataFrame:
    """``province``, ``month``, ``claimants``: a sketch of the citizens whose claims start then and there."""
    return claims.where("claim_start_date is not null").groupBy(
        norm(F.col("province")).alias("province"), F.trunc("claim_start_date", "month").alias("month")
    ).agg(F.hll_sketch_agg("bsn", PRECISION).alias("claimants"))


def claimants_by_period(monthly: DataFrame) -> DataFrame:
    """Estimated distinct claimants of every span between two months with claims, per province and nationwide.

    Reads the monthly summaries alone.  For each first month one running union
    serves all last months, so the work follows the calendar, not the claims.
    """
    country = monthly.groupBy("month").agg(F.hll_union_agg("claimants").alias("claimants"))
    scoped = monthly.select(F.lit("province").alias("scope"), "province", "month", "claimants").unionByName(
        country.select(F.lit("country").alias("scope"), F.lit(None).cast("string").alias("province"), "month", "claimants")
    )
    place = Window.partitionBy("scope", "province")
    earlier = F.collect_list("month").over(place.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    spans = scoped.withColumn("earlier", earlier).withColumn("from_month", F.explode("earlier"))
    sofar = Window.partitionBy("scope", "province", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "scope", "province", "from_month", F.col("month").alias("to_month"),
        F.hll_sketch_estimate(F.hll_union_agg("claimants").over(sofar)).alias("approx_claimants"),
    )
