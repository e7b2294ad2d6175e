"""Claims gold: reintegration metrics per province, sector, demographic group,
employer band, claim reason and program participation.

Every analysis reads the silver claim table, so a claim row counts once per
pair of matching previous and new employer rows.  Measures stay decimal
until the final projection: rates are exact half-up roundings and means are
exact decimal means rounded half up to 6 places, which the reports round
further without floating error.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.functions.columns import UNKNOWN, flag_label, mean2, rate_pct, run_timestamp
from returnflow.operators.stacking import Analysis, stack_analyses

PARTICIPATED = "Participated"
NOT_PARTICIPATED = "Did not participate"


def with_program_label(silver: DataFrame) -> DataFrame:
    """``program_participation``: a label for a parsed flag of 1 or 0, NULL otherwise."""
    label = F.when(F.col("reintegration_program").isNotNull(),
                   flag_label(F.col("reintegration_program"), PARTICIPATED, NOT_PARTICIPATED))
    return silver.withColumn("program_participation", label)


def claim_aggregates() -> dict[str, Column]:
    """Every per-group claim measure, as exact decimals or counts."""
    total = F.count(F.lit(1))
    successes = F.count_if(F.col("job_found") == 1)
    return {
        "total_count": total,
        "successful_reintegrations": successes,
        "success_rate_pct": rate_pct(successes, total),
        "avg_claim_duration_weeks": mean2(F.col("actual_claim_duration_weeks")),
        "avg_total_benefit": mean2(F.col("total_benefit_amount")),
        "total_benefit": F.sum("total_benefit_amount").cast(T.DecimalType(38, 2)),
        "min_total_benefit": F.min("total_benefit_amount"),
        "max_total_benefit": F.max("total_benefit_amount"),
        "avg_salary": mean2(F.col("salary_before_unemployment")),
        "participated_in_programs": F.count_if(F.col("reintegration_program") == 1),
        "timely_reintegrations": F.count_if(F.col("reintegration_success") == 1),
        "employers_with_partnerships": F.count_if(F.col("employer_has_reintegration") == 1),
        "avg_annual_layoffs": mean2(F.col("annual_layoffs_2024")),
    }


def _summarize(silver: DataFrame, keys: list[str], measures: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    aggs = claim_aggregates()
    cols = [aggs[m].alias(m) for m in measures]
    cols += [c.alias(n) for n, c in (extra or {}).items()]
    return silver.groupBy(*keys).agg(*cols)


BASE = ["total_count", "successful_reintegrations", "success_rate_pct", "avg_claim_duration_weeks"]


def claims_by_province(silver: DataFrame) -> DataFrame:
    """Per province: claims, distinct claimants, successes, timely and program claims, weeks, cost and salary."""
    out = _summarize(
        silver,
        ["province"],
        BASE + ["avg_total_benefit", "total_benefit", "min_total_benefit", "max_total_benefit",
                "avg_salary", "participated_in_programs", "timely_reintegrations"],
        {"unique_claimants": F.count_distinct("citizen_service_number")},
    )
    return out.select(
        "province", "total_count", "unique_claimants", "successful_reintegrations", "timely_reintegrations",
        "participated_in_programs", "success_rate_pct", "avg_claim_duration_weeks", "avg_total_benefit",
        "total_benefit", "min_total_benefit", "max_total_benefit", "avg_salary",
    )


def claims_by_industry(silver: DataFrame) -> DataFrame:
    """Per sector: claims, successes, rate, weeks, mean total benefit and salary."""
    return _summarize(silver, ["industry_sector"], BASE + ["avg_total_benefit", "avg_salary"])


def claims_by_demographics(silver: DataFrame) -> DataFrame:
    """Per age group, gender and education label: claims, successes, rate, weeks and salary."""
    return _summarize(silver, ["age_group", "gender", "education_level_standardized"], BASE + ["avg_salary"])


def claims_by_employer(silver: DataFrame) -> DataFrame:
    """By previous-employer size band and claim sector, without the ``Unknown`` band.

    ``employers_with_partnerships`` counts claims and the mean layoffs is
    claim-weighted.
    """
    out = _summarize(
        silver.where(F.col("employer_size_category") != UNKNOWN),
        ["employer_size_category", "industry_sector"],
        BASE + ["employers_with_partnerships", "avg_annual_layoffs"],
    )
    return out.withColumnRenamed("total_count", "total_layoffs")


def claims_by_reason(silver: DataFrame) -> DataFrame:
    """Per claim reason: claims, successes, rate, weeks and mean total benefit."""
    return _summarize(silver, ["claim_reason"], BASE + ["avg_total_benefit"])


def claims_by_program(silver: DataFrame) -> DataFrame:
    """Per program participation label (claims with an unreadable flag left out)."""
    labelled = with_program_label(silver).where(F.col("program_participation").isNotNull())
    return _summarize(labelled, ["program_participation"], BASE)


def claim_analyses() -> list[Analysis]:
    """The six analyses of the stacked claims table, in output order."""
    analyses = [
        Analysis("provincial", ("province",), {
            "avg_metric_1": "avg_total_benefit", "total_metric_1": "total_benefit",
            "avg_metric_2": "avg_salary", "additional_metric_1": "participated_in_programs"}),
        Analysis("industry", ("industry_sector",), {
            "avg_metric_1": "avg_total_benefit", "avg_metric_2": "avg_salary"}),
        Analysis("demographics", ("age_group", "gender", "education_level_standardized"), {
            "avg_metric_2": "avg_salary"}),
        Analysis("employer_characteristics", ("employer_size_category", "industry_sector"), {
            "avg_metric_1": "avg_annual_layoffs", "additional_metric_1": "employers_with_partnerships"},
            keep=F.col("employer_size_category") != UNKNOWN),
        Analysis("claim_reasons", ("claim_reason",), {"avg_metric_1": "avg_total_benefit"}),
        Analysis("reintegration_programs", ("program_participation",), {},
                 keep=F.col("program_participation").isNotNull()),
    ]
    for a in analyses:
        a.metrics.update({m: m for m in BASE})
    return analyses


GOLD_ANALYTICS_TYPES = {
    "total_count": T.LongType(),
    "successful_reintegrations": T.LongType(),
    "success_rate_pct": T.DoubleType(),
    "avg_claim_duration_weeks": T.DoubleType(),
    "avg_metric_1": T.DoubleType(),
    "total_metric_1": T.DoubleType(),
    "avg_metric_2": T.DoubleType(),
    "additional_metric_1": T.LongType(),
}


def gold_analytics(silver: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The six claim analyses stacked in one table, computed in one pass."""
    aggs = claim_aggregates()
    analyses = claim_analyses()
    needed = {m for a in analyses for m in a.metrics.values()}
    stacked = stack_analyses(
        with_program_label(silver),
        analyses,
        {name: col for name, col in aggs.items() if name in needed},
        GOLD_ANALYTICS_TYPES,
    )
    return stacked.withColumn("_calculated_at", run_timestamp(as_of))


def quality_flags_by_province(silver: DataFrame) -> DataFrame:
    """Data-quality dashboard: how many silver claim rows per province carry
    each quality flag, and the share of rows with at least one.

    Reads the flags the silver layer sets (invalid weekly amount,
    questionable age, municipality and sector mismatch with the previous
    employer) plus claims whose previous employer matched no register row.
    """
    flags = ["invalid_benefit_amount", "questionable_age", "municipality_mismatch", "industry_mismatch"]
    # The silver row's _last_updated is NULL exactly when no register row matched.
    unmatched = F.col("employer_before").isNotNull() & F.col("_last_updated").isNull()
    any_flag = F.greatest(*[F.col(f) for f in flags], unmatched.cast("int")) == 1
    total = F.count(F.lit(1))
    flagged = F.count_if(any_flag)
    return silver.groupBy("province").agg(
        total.cast(T.LongType()).alias("claim_rows"),
        *[F.count_if(F.col(f) == 1).cast(T.LongType()).alias(f) for f in flags],
        F.count_if(unmatched).cast(T.LongType()).alias("unmatched_previous_employer"),
        flagged.cast(T.LongType()).alias("flagged_rows"),
        rate_pct(flagged, total).cast(T.DoubleType()).alias("flagged_pct"),
    )


def program_effect_by_sector(silver: DataFrame) -> DataFrame:
    """Per claim sector: reintegration success, weeks on benefit and mean total
    benefit of program participants against non-participants, and the
    participants' difference on each (participants minus non-participants).

    One grouped aggregation with conditional measures, so both groups come
    from the same pass and the same rows.
    """
    p = F.col("reintegration_program")
    found = F.col("job_found") == 1
    out = silver.where(p.isNotNull()).groupBy("industry_sector").agg(
        F.count_if(p == 1).cast(T.LongType()).alias("participants"),
        F.count_if(p == 0).cast(T.LongType()).alias("non_participants"),
        rate_pct(F.count_if((p == 1) & found), F.count_if(p == 1)).alias("_rate_p"),
        rate_pct(F.count_if((p == 0) & found), F.count_if(p == 0)).alias("_rate_n"),
        mean2(F.when(p == 1, F.col("actual_claim_duration_weeks"))).alias("_weeks_p"),
        mean2(F.when(p == 0, F.col("actual_claim_duration_weeks"))).alias("_weeks_n"),
        mean2(F.when(p == 1, F.col("total_benefit_amount"))).alias("_cost_p"),
        mean2(F.when(p == 0, F.col("total_benefit_amount"))).alias("_cost_n"),
    )
    both = (F.col("participants") > 0) & (F.col("non_participants") > 0)
    return out.select(
        "industry_sector", "participants", "non_participants",
        F.when(F.col("participants") > 0, F.col("_rate_p")).cast(T.DoubleType()).alias("participant_success_rate_pct"),
        F.when(F.col("non_participants") > 0, F.col("_rate_n")).cast(T.DoubleType())
        .alias("non_participant_success_rate_pct"),
        F.when(both, F.col("_rate_p") - F.col("_rate_n")).cast(T.DoubleType()).alias("success_rate_difference"),
        F.col("_weeks_p").cast(T.DoubleType()).alias("participant_avg_weeks"),
        F.col("_weeks_n").cast(T.DoubleType()).alias("non_participant_avg_weeks"),
        F.when(both, F.col("_weeks_p") - F.col("_weeks_n")).cast(T.DoubleType()).alias("weeks_difference"),
        F.col("_cost_p").cast(T.DoubleType()).alias("participant_avg_total_benefit"),
        F.col("_cost_n").cast(T.DoubleType()).alias("non_participant_avg_total_benefit"),
        F.when(both, F.col("_cost_p") - F.col("_cost_n")).cast(T.DoubleType()).alias("total_benefit_difference"),
    )
