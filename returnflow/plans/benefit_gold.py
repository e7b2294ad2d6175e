"""Benefit gold: transitions to work per region, benefit type, demographic
group and experience level, over the client-benefit silver table.

``total_recipients`` counts benefit periods (a client with two periods counts
twice); unknown transition outcomes stay in the rate's denominator.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.functions.columns import mean2, rate_pct, run_timestamp
from returnflow.operators.stacking import Analysis, stack_analyses


def benefit_aggregates() -> dict[str, Column]:
    """Every per-group benefit measure, as exact decimals or counts."""
    total = F.count(F.lit(1))
    successes = F.count_if(F.col("transition_to_work") == 1)
    return {
        "total_recipients": total,
        "successful_transitions": successes,
        "transition_success_rate_pct": rate_pct(successes, total),
        "avg_duration_months": mean2(F.col("actual_duration_months")),
        "avg_benefit_amount": mean2(F.col("benefit_amount")),
        "total_benefit_amount": F.sum("benefit_amount"),
        "min_benefit_amount": F.min("benefit_amount"),
        "max_benefit_amount": F.max("benefit_amount"),
        "no_transitions": F.count_if(F.col("transition_to_work") == 0),
        "unknown_transitions": F.count_if(F.col("transition_to_work").isNull()),
    }


BASE = ["total_recipients", "successful_transitions", "transition_success_rate_pct", "avg_duration_months"]


def _summarize(silver: DataFrame, keys: list[str], measures: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    aggs = benefit_aggregates()
    cols = [aggs[m].alias(m) for m in measures]
    cols += [c.alias(n) for n, c in (extra or {}).items()]
    return silver.groupBy(*keys).agg(*cols)


def benefits_by_region(silver: DataFrame) -> DataFrame:
    """Per client region: recipients, clients, transitions by outcome, rate, months and amounts."""
    out = _summarize(
        silver,
        ["region"],
        BASE + ["no_transitions", "unknown_transitions", "avg_benefit_amount", "total_benefit_amount",
                "min_benefit_amount", "max_benefit_amount"],
        {"unique_clients": F.count_distinct("client_id")},
    )
    return out.select(
        "region", "total_recipients", "unique_clients", "successful_transitions", "no_transitions",
        "unknown_transitions", "transition_success_rate_pct", "avg_duration_months", "avg_benefit_amount",
        "total_benefit_amount", "min_benefit_amount", "max_benefit_amount",
    )


def benefits_by_type(silver: DataFrame) -> DataFrame:
    """Per raw benefit type: recipients, transitions, rate, months and mean amount."""
    return _summarize(silver, ["benefit_type"], BASE + ["avg_benefit_amount"])


def benefits_by_demographics(silver: DataFrame) -> DataFrame:
    """Per age group, gender and education label: recipients, transitions, rate and months."""
    return _summarize(silver, ["age_group", "gender", "education_level_standardized"], BASE)


def benefits_by_experience(silver: DataFrame) -> DataFrame:
    """Per experience level and industry: recipients, transitions, rate and months."""
    return _summarize(silver, ["experience_level", "industry"], BASE)


def benefit_analyses() -> list[Analysis]:
    """The four analyses of the stacked benefit table, in output order."""
    analyses = [
        Analysis("regional", ("region",), {
            "avg_benefit_amount": "avg_benefit_amount", "total_benefit_amount": "total_benefit_amount",
            "min_benefit_amount": "min_benefit_amount", "max_benefit_amount": "max_benefit_amount"}),
        Analysis("benefit_type", ("benefit_type",), {"avg_benefit_amount": "avg_benefit_amount"}),
        Analysis("demographics", ("age_group", "gender", "education_level_standardized")),
        Analysis("experience", ("experience_level", "industry")),
    ]
    for a in analyses:
        a.metrics.update({m: m for m in BASE})
    return analyses


GOLD_BENEFIT_TYPES = {
    "total_recipients": T.LongType(),
    "successful_transitions": T.LongType(),
    "transition_success_rate_pct": T.DoubleType(),
    "avg_duration_months": T.DoubleType(),
    "avg_benefit_amount": T.DoubleType(),
    "total_benefit_amount": T.DoubleType(),
    "min_benefit_amount": T.DoubleType(),
    "max_benefit_amount": T.DoubleType(),
}


def gold_benefit_analysis(silver: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The four benefit analyses stacked in one table, computed in one pass."""
    aggs = benefit_aggregates()
    analyses = benefit_analyses()
    needed = {m for a in analyses for m in a.metrics.values()}
    stacked = stack_analyses(
        silver, analyses, {n: c for n, c in aggs.items() if n in needed}, GOLD_BENEFIT_TYPES
    )
    return stacked.withColumn("_calculated_at", run_timestamp(as_of))
