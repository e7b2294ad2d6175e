"""How long claimants stay without a job, open claims counted as unfinished.

A claim that ends without a job, or is still open, says only that its claimant had
found none by then.  Claims are counted once per day of their length; everything
after that works on those counts, whose number the calendar bounds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.plans.silver import claim_category_columns, claim_outcome_columns


def reemployment_curves(claims: DataFrame, as_of: date) -> DataFrame:
    """Share without a job by day since the claim's start, per group of four dimensions.

    ``claims`` holds one row per claim.  Dates after ``as_of`` are not known yet.
    ``without_job`` is the Kaplan-Meier estimate.  ``logrank_chi_square`` compares
    the group's job finding with that of all other claims; large values tell that
    they differ.  It is NULL where nothing can be compared.
    """
    known = lambda c: F.when(F.col(c) <= F.lit(as_of), F.col(c))
    found, end = known("job_found_date"), known("claim_end_date")
    groups = {**{c: claim_category_columns()[c] for c in ("province", "age_group", "education_level_standardized")},
              "reintegration_program": claim_outcome_columns()["reintegration_program"]}
    named = [F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("group_value")) for name, value in groups.items()]
    day = F.datediff(F.coalesce(found, end, F.lit(as_of)), known("claim_start_date"))
    daily = claims.select(day.alias("day"), found.isNotNull().cast("long").alias("job"), F.inline(F.array(*named))).where("day >= 0").groupBy(
        "dimension", "group_value", "day"
    ).agg(F.count("*").alias("claims"), F.sum("job").alias("jobs"))

    longer = Window.orderBy(F.desc("day"))
    whole = daily.groupBy("dimension", "day").agg(F.sum("claims").alias("claims"), F.sum("jobs").alias("all_jobs")).select(
        "dimension", "day", "all_jobs", F.sum("claims").over(longer.partitionBy("dimension")).alias("all_at_risk")
    ).where("all_jobs > 0")
    # Every group needs its claims at risk on all days on which anyone finds a job.
    none = F.lit(0).cast("long")
    days = daily.select("dimension", "group_value").distinct().join(whole, "dimension").select(
        "dimension", "group_value", "day", none.alias("claims"), none.alias("jobs")
    )
    group = Window.partitionBy("dimension", "group_value")
    rows = daily.unionByName(days).groupBy("dimension", "group_value", "day").agg(F.sum("claims").alias("claims"), F.sum("jobs").alias("jobs"))
    rows = rows.withColumn("at_risk", F.sum("claims").over(group.orderBy(F.desc("day")))).join(whole, ["dimension", "day"])
    share = F.col("at_risk") / F.col("all_at_risk")
    others = (F.col("all_at_risk") - F.col("at_risk")) / F.col("all_at_risk")
    spread = F.when(F.col("all_at_risk") > 1, F.col("all_jobs") * share * others * (F.col("all_at_risk") - F.col("all_jobs")) / (F.col("all_at_risk") - 1))
    gap = F.sum(F.col("jobs") - F.col("all_jobs") * share).over(group)
    variance = F.sum(F.coalesce(spread, F.lit(0.0))).over(group)
    stays = F.when(F.col("at_risk") > 0, 1 - F.col("jobs") / F.nullif("at_risk", F.lit(0))).otherwise(1.0)
    return rows.select(
        "dimension", "group_value", "day", "at_risk", "jobs",
        F.product(stays).over(group.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("without_job"),
        F.when(variance > 0, gap * gap / F.nullif(variance, F.lit(0.0))).alias("logrank_chi_square"),
    ).where("jobs > 0").withColumn("day", F.col("day").cast(T.IntegerType()))
