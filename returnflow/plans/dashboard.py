"""Provincial dashboard of current claims, kept as sums that changes add to and take from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.functions.columns import norm, rate_pct

SUMS = ["claims", "open_claims", "jobs_found", "benefit", "with_benefit"]


def claim_measures() -> list[Column]:
    """What one current claim adds to its province."""
    is_open = F.col("claim_end_date").isNull()
    benefit = F.when(is_open, F.col("benefit_duration_weeks").cast(T.DecimalType(10, 0)) * F.col("benefit_amount_weekly"))
    return [
        norm(F.col("province")).alias("province"), F.lit(1).cast("long").alias("claims"), is_open.cast("long").alias("open_claims"),
        F.col("job_found_date").isNotNull().cast("long").alias("jobs_found"),
        F.coalesce(benefit, F.lit(0)).cast(T.DecimalType(38, 2)).alias("benefit"), benefit.isNotNull().cast("long").alias("with_benefit"),
    ]


def province_sums(rows: DataFrame) -> DataFrame:
    """The measures summed per province; rows that a change takes out carry negative ones."""
    return rows.groupBy("province").agg(*(F.sum(c).cast(T.DecimalType(38, 2) if c == "benefit" else T.LongType()).alias(c) for c in SUMS))


def dashboard(sums: DataFrame) -> DataFrame:
    """The provinces with current claims: counts, job finding and committed benefit of open claims."""
    return sums.where("claims > 0").select(
        "province", "claims", "open_claims", "jobs_found",
        rate_pct(F.col("jobs_found"), F.col("claims")).cast(T.DoubleType()).alias("success_rate_pct"),
        F.when(F.col("with_benefit") > 0, F.col("benefit")).alias("committed_benefit"),
    )
