"""The labour market that each claimant looked for work in.

A municipality's figures are summed up month by month.  What a claim saw is then the
sum up to its last month less the sum before its first, so no claim is paired with
the months in between, however long it ran.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnflow.functions.columns import norm

PLACE = ["province", "municipality"]
SUMS = ["figures", "months", "vacancies", "with_vacancies", "inflation", "with_inflation"]


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def claim_labour_market(claims: DataFrame, figures: DataFrame) -> DataFrame:
    """Mean vacancies and inflation of each claim's municipality while its claimant searched.

    Both tables hold each row once.  The search runs from the month in which the
    claim starts through that of the job or the claim's end, whichever comes
    first; without either it goes on.
    """
    placed = lambda df: df.withColumns({c: norm(F.col(c)) for c in PLACE})
    monthly = placed(figures).where("province is not null and municipality is not null and period is not null").groupBy(
        *PLACE, _month(F.col("period")).alias("month")
    ).agg(
        F.count("*").alias("figures"), F.lit(1).cast("long").alias("months"), F.coalesce(F.sum("job_vacancies"), F.lit(0)).alias("vacancies"),
        F.count("job_vacancies").alias("with_vacancies"), F.coalesce(F.sum("inflation_pct"), F.lit(0)).alias("inflation"),
        F.count("inflation_pct").alias("with_inflation"),
    )
    sofar = Window.partitionBy(*PLACE).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    places = monthly.select(*PLACE, "month", *(F.sum(c).over(sofar).alias(c) for c in SUMS)).groupBy(*PLACE).agg(
        F.array_sort(F.collect_list(F.struct("month", *SUMS))).alias("sums")
    )

    def upto(month: Column) -> Column:
        """The sums of the last month with figures at or before ``month``; NULL if there is none."""
        return F.try_element_at(F.filter("sums", lambda s: s["month"] <= month), F.lit(-1))

    first = _month(F.col("claim_start_date"))
    last = F.coalesce(_month(F.least("job_found_date", "claim_end_date")), F.lit(1 << 20))
    searched = placed(claims).select("claim_id", *PLACE, first.alias("first"), last.alias("last")).join(places, PLACE, "left")
    runs = F.col("first") <= F.col("last")
    seen = searched.select("claim_id", F.when(runs, upto(F.col("last"))).alias("end"), upto(F.col("first") - 1).alias("start"))
    part = {c: F.coalesce(F.col(f"end.{c}") - F.coalesce(F.col(f"start.{c}"), F.lit(0)), F.lit(0)) for c in SUMS}
    mean = lambda total, count: (part[total].cast("double") / F.nullif(part[count], F.lit(0))).cast("double")
    return seen.select(
        "claim_id", part["figures"].cast("long").alias("figures"), part["months"].cast("long").alias("months"),
        mean("vacancies", "with_vacancies").alias("avg_job_vacancies"), mean("inflation", "with_inflation").alias("avg_inflation_pct"),
    )
